"""What the queries of :mod:`shelfrank.plans.purchases` return, stated for DuckDB."""

from shelfrank.plans.inputs_sql import PURCHASES

PURCHASE_INTERACTIONS = f"""
WITH {PURCHASES}
SELECT customerid, stockcode, bought AS quantity, net = 0 AS net_zero, line_count FROM purchases
"""

PURCHASE_CLEANING_REPORT = """
WITH totals AS (
    SELECT customerid, stockcode, sum(coalesce(quantity, 0)) AS net
    FROM invoice_lines
    WHERE customerid IS NOT NULL AND stockcode IS NOT NULL
    GROUP BY customerid, stockcode
)
SELECT (SELECT count(*) FROM invoice_lines) AS all_lines,
       (SELECT count(*) FROM invoice_lines WHERE customerid IS NULL) AS no_customer,
       (SELECT count(customerid) FROM invoice_lines WHERE stockcode IS NULL) AS no_code,
       count(*) FILTER (net > 0) AS positive_pairs,
       count(*) FILTER (net = 0) AS zero_pairs,
       count(*) FILTER (net < 0) AS negative_pairs,
       count(DISTINCT customerid) FILTER (net >= 0) AS kept_customers,
       count(DISTINCT stockcode) FILTER (net >= 0) AS kept_codes,
       count(DISTINCT customerid) - kept_customers AS lost_customers
FROM totals
"""

ITEM_LOOKUP = """
SELECT DISTINCT stockcode, description,
       coalesce(description = min(description) OVER (PARTITION BY stockcode), false) AS is_label
FROM invoice_lines
WHERE customerid IS NOT NULL AND stockcode IS NOT NULL
"""

PURCHASE_VOCABULARIES = f"""
WITH {PURCHASES}
SELECT 'customer' AS side, customerid::VARCHAR AS raw_id,
       row_number() OVER (ORDER BY customerid) - 1 AS code, count(*) AS pairs
FROM purchases GROUP BY customerid
UNION ALL
SELECT 'product', stockcode, row_number() OVER (ORDER BY min(customerid), stockcode) - 1, count(*)
FROM purchases GROUP BY stockcode
"""

NUMERIC_STOCK_MATRIX = f"""
WITH {PURCHASES}
SELECT trim(stockcode)::BIGINT AS stock_number, customerid,
       sum(bought)::BIGINT AS quantity, count(*) AS spellings
FROM purchases
WHERE regexp_full_match(stockcode, ' *[0-9]{{1,18}} *')
GROUP BY stock_number, customerid
"""

DENSE_PURCHASE_CORE = f"""
WITH RECURSIVE {PURCHASES},
peeled AS (
    SELECT customerid, stockcode, bought, 0 AS step FROM purchases
    UNION ALL
    SELECT customerid, stockcode, bought, step + 1
    FROM (
        SELECT *, count(*) OVER (PARTITION BY customerid) >= 5
                  AND count(*) OVER (PARTITION BY stockcode) >= 3 AS stays
        FROM peeled
    )
    QUALIFY stays AND NOT bool_and(stays) OVER ()
),
core AS (
    SELECT * FROM peeled WHERE step = (SELECT max(step) FROM peeled)
    QUALIFY count(*) OVER (PARTITION BY customerid) >= 5
        AND count(*) OVER (PARTITION BY stockcode) >= 3
)
SELECT customerid, stockcode, bought AS quantity,
       (SELECT 100 * (1 - count(*) / (count(DISTINCT customerid) * count(DISTINCT stockcode)))
        FROM core) AS sparsity_pct
FROM core
"""

PURCHASE_COMPONENTS = f"""
WITH RECURSIVE {PURCHASES},
spread AS (
    SELECT customerid, stockcode, customerid AS component FROM purchases
    UNION ALL
    SELECT customerid, stockcode, lowest
    FROM (
        SELECT *, min(of_code) OVER (PARTITION BY customerid) AS lowest
        FROM (SELECT *, min(component) OVER (PARTITION BY stockcode) AS of_code FROM spread)
    )
    QUALIFY bool_or(lowest < component) OVER ()
),
settled AS (SELECT customerid, stockcode, min(component) AS component FROM spread GROUP BY ALL),
sizes AS (
    SELECT component, count(DISTINCT customerid) AS customers, count(DISTINCT stockcode) AS codes
    FROM settled GROUP BY component
)
SELECT DISTINCT customerid, component, customers, codes FROM settled JOIN sizes USING (component)
"""

BOUGHT_TOGETHER = """
WITH baskets AS (
    SELECT DISTINCT invoiceno, stockcode FROM invoice_lines
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND quantity > 0
),
holders AS (SELECT stockcode, count(*) AS n FROM baskets GROUP BY ALL),
counts AS (
    SELECT a.stockcode, b.stockcode AS companion, count(*) AS together
    FROM baskets a JOIN baskets b ON a.invoiceno = b.invoiceno AND a.stockcode <> b.stockcode
    GROUP BY ALL
)
SELECT c.stockcode,
       (row_number() OVER (PARTITION BY c.stockcode ORDER BY together DESC, companion))::INT AS rank,
       companion, together, together / own.n AS share,
       together / own.n / (other.n / (SELECT count(DISTINCT invoiceno) FROM baskets)) AS lift
FROM counts c JOIN holders own USING (stockcode) JOIN holders other ON other.stockcode = companion
QUALIFY rank <= 5
"""
