"""What the queries of :mod:`shelfrank.plans.upkeep` return, stated for DuckDB in one go."""

from shelfrank.plans.inputs_sql import (
    RANK_BY_SCORE,
    CLICKS,
    DATED_EVENTS,
    TOP_FIVE_UNSEEN,
)

APPEND_TEXT_EXPORT = "SELECT *, 2 * count(*) AS copies FROM invoice_lines GROUP BY ALL"

STORE_EVENTS_BY_DATE = f"""
WITH {DATED_EVENTS}
SELECT event_date, count(*) AS events, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
       count(*) FILTER (delivered_on > event_date) AS late_events,
       (sum(count(*)) OVER (ORDER BY event_date NULLS LAST) - count(*))::BIGINT AS first_position
FROM dated GROUP BY event_date
"""

MERGE_DAILY_INTERACTIONS = f"""
WITH {CLICKS}
SELECT visitorid, itemid, sum(weight)::BIGINT AS weight, count(*) AS events,
       max(event_ms) AS last_event_ms, max(delivered_on) AS last_delivery
FROM clicks GROUP BY visitorid, itemid
"""

EXTEND_VISITOR_DICTIONARY = """
SELECT visitorid, min(delivered_on) AS first_delivery,
       row_number() OVER (ORDER BY min(delivered_on), visitorid) - 1 AS visitor_code
FROM visitor_events WHERE visitorid IS NOT NULL GROUP BY visitorid
"""

UPSERT_RECOMMENDATION_LISTS = f"""
WITH {TOP_FIVE_UNSEEN},
stale AS (SELECT id_cliente FROM unbought SEMI JOIN customer_ratings USING (id_cliente, cod_interno)),
fresh AS (
    SELECT id_cliente, cod_interno, {RANK_BY_SCORE} AS rank
    FROM scores
    ANTI JOIN pairs USING (id_cliente, cod_interno)
    ANTI JOIN customer_ratings USING (id_cliente, cod_interno)
    QUALIFY rank <= 5
),
lists AS (SELECT id_cliente, list(cod_interno ORDER BY rank) AS listed FROM fresh GROUP BY ALL)
SELECT id_cliente, coalesce(listed, []) AS products, if(id_cliente IN (FROM stale), 2, 1) AS revision
FROM customer_factors LEFT JOIN lists USING (id_cliente)
"""
