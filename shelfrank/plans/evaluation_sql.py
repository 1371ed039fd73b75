"""What the queries of :mod:`shelfrank.plans.evaluation` return, stated for DuckDB by brute force."""

from shelfrank.plans.inputs_sql import (
    ALL_SCORES,
    RANK_BY_SCORE,
    HOLDOUT,
    PREFERENCE_PAIRS,
    RATING_ESTIMATES,
)

_CANDIDATES = f"""{HOLDOUT}, {ALL_SCORES},
candidates AS (
    SELECT id_cliente, cod_interno, score, is_hidden IS NOT NULL AS is_positive
    FROM scores
    SEMI JOIN hidden USING (id_cliente)
    LEFT JOIN holdout USING (id_cliente, cod_interno)
    WHERE is_hidden IS NOT false
)"""

# AUC from the Mann-Whitney U statistic. Input rows must have a mid-rank, assigned in ascending order of score.
_AUC = """
       count(*) FILTER (is_positive) AS positives,
       count(*) FILTER (NOT is_positive) AS negatives,
       (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc"""

RATING_ERRORS = f"""
WITH {RATING_ESTIMATES},
errors AS (
    SELECT 'fallback' AS policy, estimate - preferencia AS miss FROM estimates WHERE is_rating
    UNION ALL
    SELECT 'drop', estimate - preferencia FROM estimates
    WHERE is_rating AND has_customer AND has_product
    UNION ALL
    SELECT unnest(['fallback', 'drop']), NULL
)
SELECT policy, count(miss) AS ratings, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM errors GROUP BY policy
"""

LABELLED_CANDIDATES = f"""
WITH {HOLDOUT},
offered AS (
    FROM (SELECT DISTINCT id_cliente FROM hidden SEMI JOIN serving_requests USING (id_cliente)),
         (SELECT cod_interno, sum(weight) AS popularity FROM pairs GROUP BY cod_interno)
)
SELECT id_cliente, cod_interno, coalesce(weight, 0) AS test_weight,
       (weight IS NOT NULL)::INT AS label, popularity
FROM offered LEFT JOIN holdout USING (id_cliente, cod_interno)
WHERE is_hidden IS NOT false
"""

POOLED_ROC_AUC = f"""
WITH {_CANDIDATES}
SELECT {_AUC}
FROM (
    SELECT is_positive, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM candidates WINDOW by_score AS (ORDER BY score)
)
"""

CUSTOMER_AUC = f"""
WITH {_CANDIDATES}
SELECT id_cliente, {_AUC}
FROM (SELECT id_cliente FROM customer_factors SEMI JOIN hidden USING (id_cliente))
LEFT JOIN (
    SELECT id_cliente, is_positive, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM candidates WINDOW by_score AS (PARTITION BY id_cliente ORDER BY score)
) USING (id_cliente)
GROUP BY id_cliente
"""

MEAN_AUC_AGAINST_POPULARITY = f"""
WITH {_CANDIDATES},
popularity AS (
    SELECT cod_interno, sum(weight) AS in_full, sum(weight) FILTER (NOT is_hidden) AS in_train
    FROM holdout GROUP BY cod_interno
),
scored AS (
    SELECT id_cliente, is_positive,
           unnest(['model', 'popularity_full', 'popularity_train']) AS scorer,
           unnest([score, coalesce(in_full, 0), coalesce(in_train, 0)]) AS merit
    FROM candidates LEFT JOIN popularity USING (cod_interno)
),
per_customer AS (
    SELECT scorer, {_AUC}
    FROM (
        SELECT *, (rank() OVER by_merit + count(*) OVER by_merit) / 2 AS mid_rank
        FROM scored WINDOW by_merit AS (PARTITION BY scorer, id_cliente ORDER BY merit)
    )
    GROUP BY scorer, id_cliente
)
SELECT scorer, count(auc) AS customers, round(avg(auc), 3) AS mean_auc
FROM (SELECT unnest(['model', 'popularity_full', 'popularity_train']) AS scorer)
LEFT JOIN per_customer USING (scorer)
GROUP BY scorer
"""

PRECISION_AT_FIVE = f"""
WITH {HOLDOUT}, {ALL_SCORES},
lists AS (
    SELECT id_cliente, cod_interno FROM scores ANTI JOIN train USING (id_cliente, cod_interno)
    QUALIFY {RANK_BY_SCORE} <= 5
),
served AS (
    SELECT least(count(*) FILTER (is_hidden), 5) AS of_hidden, least(count(*), 5) AS of_all
    FROM holdout SEMI JOIN customer_factors USING (id_cliente) GROUP BY id_cliente
),
counts AS (
    SELECT count(*) AS customers,
           (SELECT count(*) FROM lists JOIN hidden USING (id_cliente, cod_interno)) AS hits,
           coalesce(sum(of_hidden), 0)::BIGINT AS possible_hidden,
           coalesce(sum(of_all), 0)::BIGINT AS possible_full
    FROM served
)
SELECT *, hits / nullif(possible_hidden, 0) AS precision_hidden,
       hits / nullif(possible_full, 0) AS precision_full
FROM counts
"""

RANKING_QUALITY_AT_TEN = f"""
WITH {HOLDOUT}, {ALL_SCORES},
lists AS (
    SELECT id_cliente, cod_interno, {RANK_BY_SCORE} AS rank
    FROM scores ANTI JOIN train USING (id_cliente, cod_interno) QUALIFY rank <= 10
),
hits AS (
    SELECT id_cliente, rank, row_number() OVER (PARTITION BY id_cliente ORDER BY rank) AS so_far
    FROM lists JOIN hidden USING (id_cliente, cod_interno)
),
tested AS (
    SELECT id_cliente, count(*) AS held, least(held, 10) AS reachable
    FROM hidden SEMI JOIN customer_factors USING (id_cliente) GROUP BY id_cliente
),
per_customer AS (
    SELECT held, reachable, count(rank) AS found, coalesce(sum(so_far / rank), 0) AS precisions,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain,
           list_sum([1 / log2(place + 1) FOR place IN generate_series(1, reachable)]) AS best_gain
    FROM tested LEFT JOIN hits USING (id_cliente) GROUP BY id_cliente, held, reachable
)
SELECT count(*) AS customers, avg(least(found, 1)) AS hit_rate, avg(found / held) AS recall,
       avg(precisions / reachable) AS average_precision, avg(gain / best_gain) AS ndcg
FROM per_customer
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {PREFERENCE_PAIRS}, {ALL_SCORES},
lists AS (SELECT cod_interno, {RANK_BY_SCORE} AS rank FROM scores QUALIFY rank <= 10),
popularity AS (SELECT cod_interno, sum(weight) AS weight FROM pairs GROUP BY cod_interno)
SELECT cod_interno, count(rank) AS list_count,
       count(rank) / nullif((SELECT count(*) FROM lists), 0) AS exposure_share,
       avg(rank) AS mean_rank,
       coalesce(any_value(weight), 0) / (SELECT sum(weight) FROM pairs) AS popularity_share
FROM product_factors LEFT JOIN lists USING (cod_interno) LEFT JOIN popularity USING (cod_interno)
GROUP BY cod_interno
"""
