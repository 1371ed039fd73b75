"""The one result of :mod:`shelfrank.plans.training` that SQL can state, for DuckDB."""

from shelfrank.plans.inputs_sql import RATINGS

RATING_BASELINE_BIASES = f"""
WITH RECURSIVE {RATINGS},
fitted AS (
    SELECT id_cliente, cod_interno, preferencia - avg(preferencia) OVER () AS excess,
           0::DOUBLE AS of_product, 0::DOUBLE AS of_customer, 0 AS step
    FROM ratings
    UNION ALL
    SELECT id_cliente, cod_interno, excess, refitted,
           avg(excess - refitted) OVER (PARTITION BY id_cliente) / 1.02, step + 1
    FROM (
        SELECT *, avg(excess - of_customer) OVER (PARTITION BY cod_interno) / 1.02 AS refitted
        FROM fitted WHERE step < 20
    )
),
biases AS (
    SELECT unnest(['customer', 'product']) AS side, unnest([id_cliente, cod_interno]) AS entity_id,
           unnest([of_customer, of_product]) AS bias
    FROM fitted WHERE step = 20
)
SELECT side, entity_id, count(*) AS ratings, (SELECT avg(preferencia) FROM ratings) AS global_mean,
       any_value(bias) AS bias
FROM biases GROUP BY side, entity_id
"""
