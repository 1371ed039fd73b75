"""What the queries of :mod:`shelfrank.plans.serving` return, stated for DuckDB by brute force."""

from shelfrank.plans.inputs_sql import (
    ALL_SCORES,
    RANK_BY_SCORE,
    TOP_FIVE_UNSEEN,
    PREFERENCE_PAIRS,
    RATING_ESTIMATES,
    RATINGS,
)

SCORE_PAIRS_DROP_COLD = f"""
WITH {ALL_SCORES}
SELECT * FROM customer_ratings JOIN scores USING (id_cliente, cod_interno)
"""

PREDICT_WITH_FALLBACK = f"""
WITH {RATING_ESTIMATES}
SELECT id_cliente, cod_interno, preferencia, estimate,
       CASE WHEN has_customer AND has_product THEN 'both' WHEN has_customer THEN 'customer'
            WHEN has_product THEN 'product' ELSE 'neither' END AS known,
       estimate <> unclipped AS clipped
FROM estimates
"""

TOP_N_RATED_LISTS = f"""
WITH {RATING_ESTIMATES}
SELECT id_cliente, count(*) AS candidates,
       list(cod_interno ORDER BY estimate DESC, cod_interno)[:10] AS products
FROM (SELECT DISTINCT id_cliente, cod_interno, estimate FROM estimates)
WHERE id_cliente IS NOT NULL AND cod_interno IS NOT NULL
GROUP BY id_cliente
"""

RECOMMEND_FOR_REQUESTED = f"""
WITH {ALL_SCORES}
SELECT id_cliente, {RANK_BY_SCORE} AS rank, cod_interno, score
FROM scores SEMI JOIN serving_requests USING (id_cliente)
QUALIFY rank <= 5
"""

RECOMMEND_UNSEEN_FOR_REQUESTED = f"""
WITH {TOP_FIVE_UNSEEN}
SELECT * FROM unbought SEMI JOIN serving_requests USING (id_cliente)
"""

RECOMMEND_ALL_CUSTOMERS = f"""
WITH {ALL_SCORES}
SELECT id_cliente, {RANK_BY_SCORE} AS rank, cod_interno, score FROM scores QUALIFY rank <= 10
"""

RECOMMEND_ALL_UNSEEN = f"""
WITH {TOP_FIVE_UNSEEN}
SELECT * FROM unbought
"""

RECOMMEND_WITH_COLD_FALLBACK = f"""
WITH {PREFERENCE_PAIRS}, {ALL_SCORES},
warm AS (SELECT id_cliente FROM customer_factors WHERE list_dot_product(features, features) > 0),
cold AS (
    (SELECT id_cliente FROM pairs UNION SELECT id_cliente FROM customer_factors) EXCEPT FROM warm
),
candidates AS (
    SELECT *, 'model' AS source FROM scores SEMI JOIN warm USING (id_cliente)
    UNION ALL
    SELECT *, 'popularity' FROM cold, (SELECT cod_interno, sum(weight) FROM pairs GROUP BY ALL)
)
SELECT id_cliente, {RANK_BY_SCORE} AS rank, cod_interno, score, source
FROM candidates ANTI JOIN pairs USING (id_cliente, cod_interno)
QUALIFY rank <= 5
"""

RECOMMEND_BY_ESTIMATED_RATING = f"""
WITH {RATINGS},
scores AS (
    SELECT id_cliente, cod_interno,
           0.5625::DOUBLE + c.rating_bias + p.rating_bias
               + list_dot_product(c.rating_features::DOUBLE[], p.rating_features::DOUBLE[]) AS score
    FROM customer_factors c, product_factors p
)
SELECT id_cliente, {RANK_BY_SCORE} AS rank, cod_interno, score
FROM scores ANTI JOIN ratings USING (id_cliente, cod_interno)
QUALIFY rank <= 10
"""

TOP_CUSTOMERS_PER_PRODUCT = f"""
WITH {ALL_SCORES}
SELECT cod_interno,
       row_number() OVER (PARTITION BY cod_interno ORDER BY score DESC, id_cliente)::INT AS rank,
       id_cliente, score
FROM scores QUALIFY rank <= 10
"""

SIMILAR_PRODUCTS = """
WITH vectors AS (
    SELECT cod_interno, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS size
    FROM product_factors WHERE size > 0
),
cosines AS (
    SELECT a.cod_interno, b.cod_interno AS neighbour,
           if(a.cod_interno = neighbour, 1, list_dot_product(a.v, b.v) / (a.size * b.size)) AS cosine
    FROM vectors a, vectors b
)
SELECT cod_interno,
       row_number() OVER (
           PARTITION BY cod_interno
           ORDER BY cod_interno <> neighbour, round(cosine, 9) DESC, neighbour
       )::INT AS rank,
       neighbour, cosine
FROM cosines QUALIFY rank <= 5
"""
