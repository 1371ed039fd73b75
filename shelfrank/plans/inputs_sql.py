"""Common table expressions shared by the DuckDB reference queries."""

PURCHASES = """
purchases AS (
    SELECT customerid, stockcode,
           sum(coalesce(quantity, 0))::BIGINT AS net,
           greatest(net, 1) AS bought,
           count(*) AS line_count
    FROM invoice_lines
    WHERE customerid IS NOT NULL AND stockcode IS NOT NULL
    GROUP BY customerid, stockcode
    HAVING net >= 0
)"""

DATED_EVENTS = """
dated AS (
    SELECT *, epoch_ms(event_ms)::DATE AS event_date,
           CASE event_name WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END
               AS weight
    FROM visitor_events
)"""

CLICKS = f"""{DATED_EVENTS},
clicks AS (
    SELECT * FROM dated WHERE visitorid IS NOT NULL AND itemid IS NOT NULL AND weight IS NOT NULL
)"""

CLICK_PAIRS = f"""{CLICKS},
click_pairs AS (
    SELECT visitorid, itemid, sum(weight)::BIGINT AS weight
    FROM clicks
    WHERE event_date BETWEEN DATE '2015-05-03' AND DATE '2015-05-18'
    GROUP BY visitorid, itemid
)"""

PREFERENCE_PAIRS = """
pairs AS (
    SELECT id_cliente, cod_interno, sum(preferencia) AS weight
    FROM customer_preferences
    WHERE id_cliente IS NOT NULL AND cod_interno IS NOT NULL AND isfinite(preferencia)
    GROUP BY id_cliente, cod_interno
    HAVING weight > 0
)"""

HOLDOUT = f"""{PREFERENCE_PAIRS},
holdout AS (
    SELECT *, row_number() OVER (ORDER BY md5('0:' || id_cliente || ':' || cod_interno))
                  <= (count(*) OVER () + 4) // 5 AS is_hidden
    FROM pairs
),
train AS (SELECT * FROM holdout WHERE NOT is_hidden),
hidden AS (SELECT * FROM holdout WHERE is_hidden)"""

RATINGS = """
ratings AS (
    SELECT * FROM customer_ratings
    WHERE id_cliente IS NOT NULL AND cod_interno IS NOT NULL AND preferencia BETWEEN 0.1 AND 1
)"""

ALL_SCORES = """
scores AS NOT MATERIALIZED (
    SELECT id_cliente, cod_interno,
           list_dot_product(c.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM customer_factors c, product_factors p
)"""

RATING_ESTIMATES = """
estimates AS (
    SELECT r.*, c.id_cliente IS NOT NULL AS has_customer, p.cod_interno IS NOT NULL AS has_product,
           0.5625::DOUBLE + coalesce(c.rating_bias, 0) + coalesce(p.rating_bias, 0) + coalesce(
               list_dot_product(c.rating_features::DOUBLE[], p.rating_features::DOUBLE[]), 0
           ) AS unclipped,
           least(greatest(unclipped, 0.1), 1) AS estimate,
           r.id_cliente IS NOT NULL AND r.cod_interno IS NOT NULL
               AND preferencia BETWEEN 0.1 AND 1 AS is_rating
    FROM customer_ratings r
    LEFT JOIN customer_factors c ON r.id_cliente = c.id_cliente
    LEFT JOIN product_factors p ON r.cod_interno = p.cod_interno
)"""

RANK_BY_SCORE = (
    "row_number() OVER (PARTITION BY id_cliente ORDER BY score DESC, cod_interno)::INT"
)

TOP_FIVE_UNSEEN = f"""{PREFERENCE_PAIRS}, {ALL_SCORES},
unbought AS (
    SELECT id_cliente, {RANK_BY_SCORE} AS rank, cod_interno, score
    FROM scores ANTI JOIN pairs USING (id_cliente, cod_interno)
    QUALIFY rank <= 5
)"""
