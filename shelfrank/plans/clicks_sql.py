"""What the queries of :mod:`shelfrank.plans.clicks` return, stated for DuckDB."""

from shelfrank.plans.inputs_sql import CLICK_PAIRS, CLICKS, DATED_EVENTS

EVENT_WINDOW_LOCAL = f"""
WITH {DATED_EVENTS},
shifted AS (SELECT *, (epoch_ms(event_ms) - INTERVAL 3 HOUR)::DATE AS local_date FROM dated)
SELECT local_date AS event_date, visitorid, itemid, event_name, weight
FROM shifted
WHERE local_date BETWEEN DATE '2015-05-03' AND DATE '2015-05-18'
"""

EVENT_INTERACTIONS = f"""
WITH {CLICK_PAIRS}
SELECT visitorid, itemid,
       dense_rank() OVER (ORDER BY visitorid) - 1 AS visitor_code,
       dense_rank() OVER (ORDER BY itemid) - 1 AS item_code,
       weight, 40 * weight::DOUBLE AS confidence
FROM click_pairs
"""

ENCODE_EVENT_TYPES = f"""
WITH {DATED_EVENTS}
SELECT event_name, (row_number() OVER (ORDER BY event_name) - 1)::INT AS code, count(*) AS events
FROM dated
WHERE event_name IS NOT NULL AND event_date BETWEEN DATE '2015-05-03' AND DATE '2015-05-18'
GROUP BY event_name
"""

POPULAR_UNSEEN_ITEMS = f"""
WITH {CLICK_PAIRS},
chart AS (
    SELECT itemid, sum(weight)::BIGINT AS popularity,
           row_number() OVER (ORDER BY sum(weight) DESC, itemid) AS place
    FROM click_pairs GROUP BY itemid
),
visitors AS (SELECT visitorid, count(*) AS seen FROM click_pairs GROUP BY visitorid)
SELECT visitorid, row_number() OVER (PARTITION BY visitorid ORDER BY place)::INT AS rank,
       itemid, popularity
FROM visitors JOIN chart ON place <= seen + 10
ANTI JOIN click_pairs USING (visitorid, itemid)
QUALIFY rank <= 10
"""

_ANCESTOR_PATHS = """
walks AS (
    SELECT categoryid, [categoryid] AS lineage, parentid AS above FROM category_tree
    UNION ALL
    SELECT w.categoryid, list_prepend(t.categoryid, w.lineage), t.parentid
    FROM walks w JOIN category_tree t ON t.categoryid = w.above
    WHERE NOT list_contains(w.lineage, t.categoryid)
)"""

CATEGORY_PATHS = f"""
WITH RECURSIVE {_ANCESTOR_PATHS}
SELECT categoryid,
       CASE WHEN above IS NULL THEN 'rooted'
            WHEN list_contains(walks.lineage, above) THEN 'looped' ELSE 'orphaned' END AS status,
       if(above IS NULL, walks.lineage[1], NULL) AS root_id,
       if(above IS NULL, len(walks.lineage) - 1, NULL)::INT AS depth,
       if(above IS NULL, walks.lineage, NULL) AS lineage
FROM walks
QUALIFY len(walks.lineage) = max(len(walks.lineage)) OVER (PARTITION BY categoryid)
"""

CATEGORY_POPULARITY_ROLLUP = f"""
WITH RECURSIVE {_ANCESTOR_PATHS}, {CLICKS},
covers AS (
    SELECT DISTINCT lineage[1] AS categoryid, itemid
    FROM walks JOIN item_categories USING (categoryid)
)
SELECT categoryid, coalesce(sum(weight), 0)::BIGINT AS weight,
       count(DISTINCT itemid) AS active_items, count(DISTINCT visitorid) AS visitors
FROM category_tree LEFT JOIN (covers JOIN clicks USING (itemid)) USING (categoryid)
GROUP BY categoryid
"""
