"""Plain SQL statements of the feed landing, run audit and snapshot star, for DuckDB over ``feed_pages``."""

from __future__ import annotations

_RECORD_TYPE = (
    '[{"animal_id":"VARCHAR","name":"VARCHAR","datetime":"VARCHAR","monthyear":"VARCHAR",'
    '"date_of_birth":"VARCHAR","outcome_type":"VARCHAR","animal_type":"VARCHAR",'
    '"sex_upon_outcome":"VARCHAR","age_upon_outcome":"VARCHAR","breed":"VARCHAR","color":"VARCHAR"}]'
)

SERVED_CTE = f"""
WITH served AS (
  SELECT feed, run_date, attempt, page_offset, arg_max(page_limit, fetched_at) AS L,
    from_json(arg_max(body, fetched_at), '{_RECORD_TYPE}') AS recs
  FROM feed_pages WHERE http_status = 200 GROUP BY 1, 2, 3, 4),
status AS (
  SELECT feed, run_date, attempt, sum(len(recs)) AS records,
    min(page_offset) = 0 AND min(L) = max(L) AND count(*) FILTER (WHERE page_offset % L <> 0) = 0
      AND count(*) = max(page_offset) // max(L) + 1 AND arg_max(len(recs), page_offset) < max(L) AS complete
  FROM served GROUP BY 1, 2, 3),
top AS (SELECT feed, run_date, max(attempt) AS attempt FROM feed_pages GROUP BY 1, 2),
landed AS (
  SELECT s.run_date AS snapshot_date, s.feed, s.page_offset, CAST(i - 1 AS INTEGER) AS position,
    s.recs[i].animal_id AS animal_id, s.recs[i].name AS name, s.recs[i].datetime AS datetime,
    s.recs[i].monthyear AS monthyear, s.recs[i].date_of_birth AS date_of_birth,
    s.recs[i].outcome_type AS outcome_type, s.recs[i].animal_type AS animal_type,
    s.recs[i].sex_upon_outcome AS sex_upon_outcome, s.recs[i].age_upon_outcome AS age_upon_outcome,
    s.recs[i].breed AS breed, s.recs[i].color AS color
  FROM served s JOIN top USING (feed, run_date, attempt) JOIN status USING (feed, run_date, attempt),
    LATERAL (SELECT unnest(range(1, len(s.recs) + 1)) AS i)
  WHERE status.complete),
clean AS (
  SELECT snapshot_date, feed, page_offset, position, animal_id, COALESCE(name, 'Name_less') AS name,
    CAST(datetime AS TIMESTAMP) AS datetime, CAST(CAST(date_of_birth AS TIMESTAMP) AS DATE) AS date_of_birth,
    outcome_type, animal_type, breed, color,
    CAST(month(CAST(monthyear AS TIMESTAMP)) AS SMALLINT) AS month_recorded,
    CAST(year(CAST(monthyear AS TIMESTAMP)) AS SMALLINT) AS year_recorded,
    string_split(sex_upon_outcome, ' ')[1] AS reprod, string_split(sex_upon_outcome, ' ')[2] AS gender,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY feed, page_offset, position) AS rec
  FROM landed)
"""

FEED_SNAPSHOT_LAND_SQL = SERVED_CTE + "SELECT * FROM landed"

CLEAN_SNAPSHOT_ROWS_SQL = SERVED_CTE + "SELECT * EXCLUDE (rec) FROM clean"

FEED_RUN_AUDIT_SQL = SERVED_CTE + """
, base AS (
  SELECT feed, run_date, attempt, count(*) AS requests, count(*) FILTER (WHERE http_status <> 200) AS failed,
    CAST(timezone('US/Mountain', min(fetched_at)) AS DATE) AS f,
    CAST(timezone('US/Mountain', max(fetched_at)) AS DATE) AS l
  FROM feed_pages GROUP BY 1, 2, 3)
SELECT b.feed, b.run_date, b.attempt, requests, failed, CAST(COALESCE(records, 0) AS BIGINT) AS records,
  COALESCE(complete, false) AS complete, f AS first_local_date, l AS last_local_date, f <> l AS crosses_midnight
FROM base b LEFT JOIN status USING (feed, run_date, attempt)"""

DIM_ANIMAL_VERSIONS_SQL = SERVED_CTE + """
SELECT snapshot_date, dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_rec) AS animal_key,
  animal_id, name, date_of_birth, reprod, gender, animal_type, breed, color, datetime
FROM (SELECT snapshot_date, animal_id, name, date_of_birth, reprod, gender, animal_type, breed, color, datetime,
        min(rec) AS first_rec
      FROM clean GROUP BY ALL)"""

DIM_MONTHS_SQL = SERVED_CTE + """
SELECT snapshot_date, dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_rec) AS date_key,
  year_recorded, month_recorded
FROM (SELECT snapshot_date, year_recorded, month_recorded, min(rec) AS first_rec FROM clean GROUP BY ALL)"""

DIM_OBSERVED_OUTCOMES_SQL = SERVED_CTE + """
SELECT snapshot_date, dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_rec) AS outcome_type_key,
  outcome_type
FROM (SELECT snapshot_date, outcome_type, min(rec) AS first_rec FROM clean GROUP BY ALL)"""

FCT_KEYED_SQL = SERVED_CTE + """
, a AS (SELECT *, dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_rec) AS animal_key FROM (
          SELECT snapshot_date, animal_id, name, date_of_birth, reprod, gender, animal_type, breed, color, datetime,
            min(rec) AS first_rec FROM clean GROUP BY ALL)),
m AS (SELECT *, dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_rec) AS date_key FROM (
        SELECT snapshot_date, year_recorded, month_recorded, min(rec) AS first_rec FROM clean GROUP BY ALL)),
o AS (SELECT *, dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_rec) AS outcome_type_key FROM (
        SELECT snapshot_date, outcome_type, min(rec) AS first_rec FROM clean GROUP BY ALL))
SELECT c.snapshot_date, c.rec AS outcome_id, a.animal_key, m.date_key, o.outcome_type_key
FROM clean c
JOIN a ON c.snapshot_date = a.snapshot_date AND c.animal_id IS NOT DISTINCT FROM a.animal_id
  AND c.name IS NOT DISTINCT FROM a.name AND c.date_of_birth IS NOT DISTINCT FROM a.date_of_birth
  AND c.reprod IS NOT DISTINCT FROM a.reprod AND c.gender IS NOT DISTINCT FROM a.gender
  AND c.animal_type IS NOT DISTINCT FROM a.animal_type AND c.breed IS NOT DISTINCT FROM a.breed
  AND c.color IS NOT DISTINCT FROM a.color AND c.datetime IS NOT DISTINCT FROM a.datetime
JOIN m ON c.snapshot_date = m.snapshot_date AND c.year_recorded IS NOT DISTINCT FROM m.year_recorded
  AND c.month_recorded IS NOT DISTINCT FROM m.month_recorded
JOIN o ON c.snapshot_date = o.snapshot_date AND c.outcome_type IS NOT DISTINCT FROM o.outcome_type"""

_KEYS = "SELECT c.snapshot_date, c.rec AS outcome_id, a.animal_key, m.date_key, o.outcome_type_key"
LIVE_FEED_STAR_LOAD_SQL = (
    FCT_KEYED_SQL.replace(
        _KEYS,
        _KEYS + ", c.animal_id, c.name, c.date_of_birth, c.reprod, c.gender, c.animal_type, c.breed, c.color, c.datetime,"
        " c.year_recorded, c.month_recorded, c.outcome_type",
    )
    + " WHERE c.snapshot_date = (SELECT max(snapshot_date) FROM clean)"
)

SNAPSHOT_STAR_REFRESH_SQL = SERVED_CTE + """
SELECT snapshot_date AS run_date, 'animaldimension' AS table_name, count(*) AS rows FROM (
  SELECT DISTINCT snapshot_date, animal_id, name, date_of_birth, reprod, gender, animal_type, breed, color, datetime
  FROM clean) GROUP BY 1
UNION ALL SELECT snapshot_date, 'datedimension', count(*) FROM (
  SELECT DISTINCT snapshot_date, year_recorded, month_recorded FROM clean) GROUP BY 1
UNION ALL SELECT snapshot_date, 'outcomedimension', count(*) FROM (
  SELECT DISTINCT snapshot_date, outcome_type FROM clean) GROUP BY 1
UNION ALL SELECT snapshot_date, 'outcomesfact', count(*) FROM clean GROUP BY 1"""

STREAM_FEED_LANDING_SQL = FEED_SNAPSHOT_LAND_SQL
