"""What the queries of :mod:`shelfrank.plans.preferences` return, stated for DuckDB."""

from shelfrank.plans.inputs_sql import HOLDOUT, PREFERENCE_PAIRS, RATINGS

PREFERENCE_MATRIX = """
WITH cells AS (
    SELECT id_cliente, cod_interno, sum(preferencia) AS weight
    FROM customer_preferences
    WHERE id_cliente IS NOT NULL AND cod_interno IS NOT NULL AND isfinite(preferencia)
    GROUP BY id_cliente, cod_interno
    HAVING weight <> 0
)
SELECT 'customer_product' AS orientation, id_cliente AS row_id, cod_interno AS column_id,
       weight, 1 AS preferred, 40 * weight AS confidence
FROM cells
UNION ALL
SELECT 'product_customer', cod_interno, id_cliente, weight, 1, 40 * weight FROM cells
"""

REQUESTED_CUSTOMER_HISTORY = f"""
WITH {PREFERENCE_PAIRS}
SELECT * FROM pairs SEMI JOIN serving_requests USING (id_cliente)
"""

PRODUCT_POPULARITY = f"""
WITH {PREFERENCE_PAIRS}
SELECT cod_interno, sum(weight) AS popularity, count(*) AS customers,
       row_number() OVER (ORDER BY sum(weight) DESC, cod_interno)::INT AS rank
FROM pairs GROUP BY cod_interno
"""

MATRIX_SPARSITY = f"""
WITH {PREFERENCE_PAIRS}
SELECT count(*) AS pairs,
       count(DISTINCT id_cliente) AS customers,
       count(DISTINCT cod_interno) AS products,
       100 * (1 - count(*) / nullif(customers * products, 0)) AS sparsity_pct,
       (max(id_cliente)::DOUBLE + 1) * (max(cod_interno)::DOUBLE + 1) AS extent_cells,
       100 * (1 - count(*) / nullif(extent_cells, 0)) AS extent_sparsity_pct,
       sparsity_pct <= 99.5 AS usable
FROM pairs
"""

COLUMN_PROFILE = """
WITH described AS (
    SELECT 'visitor_events' AS table_name, column_name, column_type, row_number() OVER () AS ordinal
    FROM (DESCRIBE visitor_events)
    UNION ALL
    SELECT 'invoice_lines', column_name, column_type, row_number() OVER ()
    FROM (DESCRIBE invoice_lines)
),
counted AS (
    FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM visitor_events)
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE total_rows)))
    UNION ALL
    FROM (
        SELECT count(*) AS total_rows, count(COLUMNS(*))
        FROM (SELECT * REPLACE (nullif(unitprice, 'NaN') AS unitprice) FROM invoice_lines)
    )
    UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE total_rows)))
)
SELECT table_name, column_name, ordinal::INT AS ordinal,
       replace(lower(column_type), 'varchar', 'string') AS data_type, total_rows, non_null
FROM described JOIN counted USING (column_name)
"""

DESCRIBE_RATINGS = """
WITH cells AS (
    SELECT 'id_cliente' AS column_name, id_cliente::DOUBLE AS cell FROM customer_ratings
    UNION ALL SELECT 'cod_interno', cod_interno FROM customer_ratings
    UNION ALL SELECT 'preferencia', preferencia FROM customer_ratings WHERE isfinite(preferencia)
    UNION ALL SELECT unnest(['id_cliente', 'cod_interno', 'preferencia']), NULL
)
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean_value,
       stddev_samp(cell) AS std_dev, min(cell) AS min_value, max(cell) AS max_value
FROM cells GROUP BY column_name
"""

CAPPED_PREFERENCE_EXTRACT = """
SELECT * FROM customer_preferences
ORDER BY id_cliente NULLS LAST, cod_interno NULLS LAST, preferencia NULLS LAST
LIMIT 500000
"""

ENCODE_WITH_VOCABULARY = """
SELECT r.*, customer_code, product_code
FROM customer_ratings r
LEFT JOIN (
    SELECT id_cliente, row_number() OVER (ORDER BY id_cliente) - 1 AS customer_code
    FROM customer_factors
) USING (id_cliente)
LEFT JOIN (
    SELECT cod_interno, row_number() OVER (ORDER BY cod_interno) - 1 AS product_code
    FROM product_factors
) USING (cod_interno)
"""

MASK_HOLDOUT = f"""
WITH {HOLDOUT}
SELECT *, if(is_hidden, 0, weight) AS train_weight FROM holdout
"""

ALTERED_CUSTOMERS = f"""
WITH {HOLDOUT}
SELECT id_cliente, count(*) FILTER (is_hidden) AS hidden_pairs,
       count(*) FILTER (NOT is_hidden) AS train_pairs
FROM holdout GROUP BY id_cliente HAVING hidden_pairs > 0
"""

COLD_START_REPORT = f"""
WITH {RATINGS},
split AS (
    SELECT DISTINCT id_cliente, cod_interno,
           md5('0:' || id_cliente || ':' || cod_interno) < 'cccccccd' AS trains
    FROM ratings
),
tested AS (
    SELECT *, if(bool_or(trains) OVER (PARTITION BY id_cliente), 0, 1)
              + if(bool_or(trains) OVER (PARTITION BY cod_interno), 0, 2) AS kind
    FROM split QUALIFY NOT trains
)
SELECT situation, count(id_cliente) AS test_pairs,
       count(DISTINCT id_cliente) AS customers, count(DISTINCT cod_interno) AS products,
       count(id_cliente) / nullif((SELECT count(*) FROM tested), 0) AS share
FROM (VALUES (0, 'warm'), (1, 'new_customer'), (2, 'new_product'), (3, 'both_new')) s(kind, situation)
LEFT JOIN tested USING (kind)
GROUP BY situation
"""
