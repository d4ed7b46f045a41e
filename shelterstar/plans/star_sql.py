"""Plain SQL statements of the star reports, for DuckDB over the raw ``outcome_rows`` table.

These statements restate what each report returns in plain SQL, independently of the Spark
code, and the tests compare the two.  ``CLEAN_STAR_ROWS_CTE`` derives the cleaned good rows
from the raw table the same way the cleaning job does.
"""

from __future__ import annotations

CLEAN_STAR_ROWS_CTE = r"""
WITH tok AS (
  SELECT *,
    CASE WHEN name IN ('NULL','N/A','NA','None','') THEN NULL ELSE name END AS m_name,
    CASE WHEN date_of_birth IN ('NULL','N/A','NA','None','') THEN NULL ELSE date_of_birth END AS m_dob,
    CASE WHEN outcome_type IN ('NULL','N/A','NA','None','') THEN NULL ELSE outcome_type END AS m_type,
    CASE WHEN outcome_subtype IN ('NULL','N/A','NA','None','') THEN NULL ELSE outcome_subtype END AS m_subtype,
    CASE WHEN sex_upon_outcome IN ('NULL','N/A','NA','None','') THEN NULL ELSE sex_upon_outcome END AS m_sex,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
           THEN try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
           THEN try_strptime(datetime, '%Y-%m-%d %H:%M') END) AS TIMESTAMP) AS p_ts
  FROM outcome_rows
),
clean_star_rows AS (
  SELECT src_row,
    CASE WHEN animal_id IN ('NULL','N/A','NA','None','') THEN NULL ELSE animal_id END AS animal_id,
    replace(m_name, '*', '') AS name,
    CASE WHEN regexp_full_match(m_dob, '\d{2}/\d{2}/\d{4}')
         THEN CAST(try_strptime(m_dob, '%m/%d/%Y') AS DATE) END AS dob,
    CASE m_sex WHEN 'Neutered Male' THEN 'M' WHEN 'Intact Male' THEN 'M'
               WHEN 'Spayed Female' THEN 'F' WHEN 'Intact Female' THEN 'F' END AS sex,
    CASE m_sex WHEN 'Neutered Male' THEN true WHEN 'Spayed Female' THEN true
               WHEN 'Intact Male' THEN false WHEN 'Intact Female' THEN false END AS is_fixed,
    CASE WHEN animal_type IN ('NULL','N/A','NA','None','') THEN NULL ELSE animal_type END AS animal_type,
    CASE WHEN breed IN ('NULL','N/A','NA','None','') THEN NULL ELSE breed END AS breed,
    CASE WHEN color IN ('NULL','N/A','NA','None','') THEN NULL ELSE color END AS color,
    p_ts AS ts,
    strftime(p_ts, '%Y%m%d') AS date_id,
    strftime(p_ts, '%H:%M:%S') AS time,
    CAST(CASE COALESCE(m_type, 'NA')
      WHEN 'Rto-Adopt' THEN 1 WHEN 'Adoption' THEN 2 WHEN 'Euthanasia' THEN 3 WHEN 'Transfer' THEN 4
      WHEN 'Return to Owner' THEN 5 WHEN 'Died' THEN 6 WHEN 'Disposal' THEN 7 WHEN 'Missing' THEN 8
      WHEN 'Relocate' THEN 9 WHEN 'NA' THEN 10 WHEN 'Stolen' THEN 11 END AS INTEGER) AS outcome_type_id,
    m_subtype AS outcome_subtype
  FROM tok
  WHERE p_ts IS NOT NULL
    AND (m_type IS NULL OR m_type IN ('Adoption','Transfer','Return to Owner','Euthanasia','Died',
                                      'Rto-Adopt','Disposal','Missing','Relocate','Stolen'))
),
banded AS (
  SELECT *,
    CASE WHEN dob IS NULL THEN 'Adult'
         WHEN trunc((CAST(ts AS DATE) - dob) / 365) < 1 THEN 'Kitten'
         WHEN trunc((CAST(ts AS DATE) - dob) / 365) > 10 THEN 'Senior'
         ELSE 'Adult' END AS age
  FROM clean_star_rows
)
"""

CLEAN_STAR_ROWS_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT src_row, animal_id, name, dob, sex, is_fixed, animal_type, breed, color, ts, date_id, time,
  outcome_type_id, outcome_subtype
FROM clean_star_rows"""

DIM_ANIMALS_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT DISTINCT animal_id, name, dob, sex, animal_type, breed, color FROM clean_star_rows"""

DIM_DATES_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT DISTINCT strftime(CAST(ts AS DATE), '%Y%m%d') AS date_id, CAST(ts AS DATE) AS date,
  CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month,
  CAST(day(ts) AS SMALLINT) AS day
FROM clean_star_rows"""

FCT_OUTCOMES_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT row_number() OVER (ORDER BY src_row) AS outcome_id, animal_id, date_id, time,
  outcome_type_id, outcome_subtype, is_fixed
FROM clean_star_rows"""

ANIMALS_BY_TYPE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT animal_type, count(DISTINCT animal_id) AS n_animals FROM clean_star_rows GROUP BY animal_type"""

REPEAT_ANIMALS_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT animal_id, count(*) AS ct FROM clean_star_rows GROUP BY animal_id HAVING count(*) > 1"""

REPEAT_ANIMAL_COUNT_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT count(*) AS n_animals FROM (
  SELECT animal_id FROM clean_star_rows GROUP BY animal_id HAVING count(*) > 1)"""

TOP_MONTHS_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT CAST(month(ts) AS SMALLINT) AS month, count(*) AS ct FROM clean_star_rows
GROUP BY 1 ORDER BY ct DESC, month LIMIT 5"""

ADOPTIONS_BY_AGE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT age, count(*) AS ct_adopted FROM banded WHERE outcome_type_id = 2 GROUP BY age"""

ADOPTION_RATE_BY_AGE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT age, count(*) AS ttl, count(*) FILTER (WHERE outcome_type_id = 2) AS adopted,
  count(*) FILTER (WHERE outcome_type_id = 2) / count(*) AS pct_adopted
FROM banded GROUP BY age HAVING count(*) FILTER (WHERE outcome_type_id = 2) > 0"""

CAT_ADOPTION_RATE_BY_AGE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT age, count(*) AS ttl, count(*) FILTER (WHERE outcome_type_id = 2) AS adopted,
  count(*) FILTER (WHERE outcome_type_id = 2) / count(*) AS pct_adopted
FROM banded WHERE animal_type = 'Cat'
GROUP BY age HAVING count(*) FILTER (WHERE outcome_type_id = 2) > 0"""

ADOPTION_RATE_BY_TYPE_AND_AGE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT animal_type, age, count(*) AS ttl, count(*) FILTER (WHERE outcome_type_id = 2) AS adopted,
  count(*) FILTER (WHERE outcome_type_id = 2) / count(*) AS pct_adopted
FROM banded GROUP BY animal_type, age"""

ADOPTION_SHARE_BY_AGE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT age, count(*) AS age_ct, sum(count(*)) OVER () AS ttl,
  count(*) / sum(count(*)) OVER () AS age_pct
FROM banded WHERE outcome_type_id = 2 GROUP BY age"""

CUMULATIVE_OUTCOMES_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT date, CAST(sum(n) OVER (ORDER BY date) AS BIGINT) AS cumulative_total FROM (
  SELECT CAST(ts AS DATE) AS date, count(*) AS n FROM clean_star_rows GROUP BY 1) ORDER BY date"""

OUTCOME_TYPE_SHARES_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT outcome_type_id, CASE outcome_type_id WHEN 1 THEN 'Rto-Adopt' WHEN 2 THEN 'Adoption'
  WHEN 3 THEN 'Euthanasia' WHEN 4 THEN 'Transfer' WHEN 5 THEN 'Return to Owner' WHEN 6 THEN 'Died'
  WHEN 7 THEN 'Disposal' WHEN 8 THEN 'Missing' WHEN 9 THEN 'Relocate' WHEN 10 THEN 'NA'
  WHEN 11 THEN 'Stolen' END AS outcome_type,
  count(*) AS ct, count(*) / sum(count(*)) OVER () AS share
FROM clean_star_rows GROUP BY outcome_type_id"""

OUTCOMES_BY_WEEKDAY_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT dayname(ts) AS weekday, count(*) AS ct FROM clean_star_rows GROUP BY 1"""

OUTCOMES_BY_MONTH_AND_TYPE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month, outcome_type_id,
  count(*) AS ct FROM clean_star_rows GROUP BY 1, 2, 3"""

ADOPTION_RATE_BY_MONTH_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month, count(*) AS ttl,
  count(*) FILTER (WHERE outcome_type_id = 2) AS adopted,
  count(*) FILTER (WHERE outcome_type_id = 2) / count(*) AS pct_adopted
FROM clean_star_rows GROUP BY 1, 2"""

REPEAT_ANIMALS_BY_TYPE_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT animal_type, count(DISTINCT animal_id) AS n_animals FROM clean_star_rows
WHERE animal_id IN (SELECT animal_id FROM clean_star_rows GROUP BY animal_id HAVING count(*) > 1)
GROUP BY animal_type"""

DIM_ANIMALS_LATEST_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT animal_id, name, dob, sex, animal_type, breed, color, n_outcomes FROM (
  SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY ts DESC, src_row DESC) AS rn,
    count(*) OVER (PARTITION BY animal_id) AS n_outcomes
  FROM clean_star_rows) WHERE rn = 1"""

OUTCOME_KEY_CONFLICTS_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT animal_id, ts, count(*) AS n_rows,
  count(DISTINCT (name, dob, sex, is_fixed, animal_type, breed, color, date_id, time,
                  outcome_type_id, outcome_subtype)) AS n_versions,
  min(src_row) AS first_src_row
FROM clean_star_rows GROUP BY animal_id, ts HAVING count(*) > 1"""

CHECK_SUBTYPE_DEPENDENCY_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT outcome_subtype, count(DISTINCT outcome_type_id) AS n_types, count(*) AS n_rows
FROM clean_star_rows WHERE outcome_subtype IS NOT NULL GROUP BY 1
HAVING count(DISTINCT outcome_type_id) > 1"""

CHECK_BREED_DEPENDENCY_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT breed, count(DISTINCT animal_type) AS n_types, count(*) AS n_rows
FROM clean_star_rows WHERE breed IS NOT NULL GROUP BY 1 HAVING count(DISTINCT animal_type) > 1"""

DIM_ANIMAL_HISTORY_SQL = CLEAN_STAR_ROWS_CTE + """
, ordered AS (
  SELECT animal_id, ts, src_row, is_fixed,
    lag(is_fixed) OVER (PARTITION BY animal_id ORDER BY ts, src_row) AS prev,
    row_number() OVER (PARTITION BY animal_id ORDER BY ts, src_row) AS rn
  FROM clean_star_rows),
starts AS (
  SELECT animal_id, ts, src_row, is_fixed FROM ordered
  WHERE rn = 1 OR prev IS DISTINCT FROM is_fixed)
SELECT animal_id,
  CAST(row_number() OVER (PARTITION BY animal_id ORDER BY ts, src_row) AS INTEGER) AS version,
  is_fixed, ts AS valid_from,
  lead(ts) OVER (PARTITION BY animal_id ORDER BY ts, src_row) AS valid_to,
  row_number() OVER (PARTITION BY animal_id ORDER BY ts, src_row)
    = count(*) OVER (PARTITION BY animal_id) AS is_current
FROM starts"""

_DIM_ANIMALS = "(SELECT DISTINCT animal_id, name, dob, sex, animal_type, breed, color FROM clean_star_rows)"
_DIM_DATES = "(SELECT DISTINCT date_id, CAST(ts AS DATE) AS date, year(ts) AS year, month(ts) AS month, day(ts) AS day FROM clean_star_rows)"
_FACT = "(SELECT row_number() OVER (ORDER BY src_row) AS outcome_id, * FROM clean_star_rows)"
_TYPE_IDS = "(SELECT unnest(range(1, 12)) AS outcome_type_id, 'x' AS outcome_type)"

CHECK_UNIQUE_KEY_SQL = CLEAN_STAR_ROWS_CTE + f"""
SELECT animal_id, count(*) AS n_rows FROM {_DIM_ANIMALS}
GROUP BY animal_id HAVING count(*) > 1 OR animal_id IS NULL"""

CHECK_FOREIGN_KEY_SQL = CLEAN_STAR_ROWS_CTE + f"""
SELECT outcome_id, 'animal_id' AS column_name, animal_id AS value FROM {_FACT} f
WHERE animal_id IS NOT NULL AND animal_id NOT IN (SELECT animal_id FROM {_DIM_ANIMALS} WHERE animal_id IS NOT NULL)
UNION ALL
SELECT outcome_id, 'date_id', date_id FROM {_FACT} f
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM {_DIM_DATES})
UNION ALL
SELECT outcome_id, 'outcome_type_id', CAST(outcome_type_id AS VARCHAR) FROM {_FACT} f
WHERE outcome_type_id IS NOT NULL AND outcome_type_id NOT IN (SELECT outcome_type_id FROM {_TYPE_IDS})"""

CHECK_NOT_NULL_SQL = CLEAN_STAR_ROWS_CTE + f"""
SELECT 'dim_animals' AS table_name, 'animal_id' AS column_name, count(*) FILTER (WHERE animal_id IS NULL) AS null_rows FROM {_DIM_ANIMALS}
UNION ALL SELECT 'dim_animals', 'animal_type', count(*) FILTER (WHERE animal_type IS NULL) FROM {_DIM_ANIMALS}
UNION ALL SELECT 'dim_outcome_types', 'outcome_type_id', 0
UNION ALL SELECT 'dim_outcome_types', 'outcome_type', 0
UNION ALL SELECT 'dim_dates', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM {_DIM_DATES}
UNION ALL SELECT 'dim_dates', 'date', count(*) FILTER (WHERE date IS NULL) FROM {_DIM_DATES}
UNION ALL SELECT 'dim_dates', 'year', count(*) FILTER (WHERE year IS NULL) FROM {_DIM_DATES}
UNION ALL SELECT 'dim_dates', 'month', count(*) FILTER (WHERE month IS NULL) FROM {_DIM_DATES}
UNION ALL SELECT 'dim_dates', 'day', count(*) FILTER (WHERE day IS NULL) FROM {_DIM_DATES}
UNION ALL SELECT 'fct_outcomes', 'animal_id', count(*) FILTER (WHERE animal_id IS NULL) FROM clean_star_rows
UNION ALL SELECT 'fct_outcomes', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM clean_star_rows
UNION ALL SELECT 'fct_outcomes', 'time', count(*) FILTER (WHERE time IS NULL) FROM clean_star_rows
UNION ALL SELECT 'fct_outcomes', 'outcome_type_id', count(*) FILTER (WHERE outcome_type_id IS NULL) FROM clean_star_rows"""

CHECK_MAX_LENGTH_SQL = CLEAN_STAR_ROWS_CTE + f"""
SELECT 'dim_animals' AS table_name, 'animal_id' AS column_name, animal_id AS value,
  CAST(length(animal_id) AS INTEGER) AS length, count(*) AS n_rows
FROM {_DIM_ANIMALS} WHERE length(animal_id) > 7 GROUP BY animal_id
UNION ALL SELECT 'dim_animals', 'sex', sex, CAST(length(sex) AS INTEGER), count(*)
FROM {_DIM_ANIMALS} WHERE length(sex) > 1 GROUP BY sex
UNION ALL SELECT 'dim_dates', 'date_id', date_id, CAST(length(date_id) AS INTEGER), count(*)
FROM {_DIM_DATES} WHERE length(date_id) > 8 GROUP BY date_id
UNION ALL SELECT 'fct_outcomes', 'animal_id', animal_id, CAST(length(animal_id) AS INTEGER), count(*)
FROM clean_star_rows WHERE length(animal_id) > 7 GROUP BY animal_id
UNION ALL SELECT 'fct_outcomes', 'date_id', date_id, CAST(length(date_id) AS INTEGER), count(*)
FROM clean_star_rows WHERE length(date_id) > 8 GROUP BY date_id"""

CHECK_CODE_LISTS_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT 'outcome_type' AS column_name, m_type AS value, count(*) AS n_rows FROM tok
WHERE m_type IS NOT NULL AND m_type NOT IN ('Adoption','Transfer','Return to Owner','Euthanasia','Died',
  'Rto-Adopt','Disposal','Missing','Relocate','Stolen') GROUP BY m_type
UNION ALL
SELECT 'sex_upon_outcome', m_sex, count(*) FROM tok
WHERE m_sex IS NOT NULL AND m_sex NOT IN ('Neutered Male','Spayed Female','Intact Male','Intact Female','Unknown')
GROUP BY m_sex"""

OUTCOME_ROW_VALIDATION_SQL = CLEAN_STAR_ROWS_CTE + """
, v AS (
  SELECT src_row, p_ts, m_type, m_sex, animal_id, m_dob,
    CASE WHEN regexp_full_match(m_dob, '\\d{2}/\\d{2}/\\d{4}') THEN CAST(try_strptime(m_dob, '%m/%d/%Y') AS DATE) END AS p_dob
  FROM tok)
SELECT src_row, 'bad_datetime' AS reason FROM v WHERE p_ts IS NULL
UNION ALL SELECT src_row, 'bad_outcome_type' FROM v WHERE m_type IS NOT NULL AND m_type NOT IN
  ('Adoption','Transfer','Return to Owner','Euthanasia','Died','Rto-Adopt','Disposal','Missing','Relocate','Stolen')
UNION ALL SELECT src_row, 'bad_sex' FROM v WHERE m_sex IS NOT NULL AND m_sex NOT IN
  ('Neutered Male','Spayed Female','Intact Male','Intact Female','Unknown')
UNION ALL SELECT src_row, 'long_animal_id' FROM v WHERE length(animal_id) > 7
UNION ALL SELECT src_row, 'bad_birth_date' FROM v WHERE m_dob IS NOT NULL AND p_dob IS NULL
UNION ALL SELECT src_row, 'birth_after_outcome' FROM v WHERE p_dob > CAST(p_ts AS DATE)"""

REPEATED_EXPORT_LINES_SQL = """
SELECT min(src_row) AS first_src_row, count(*) AS n_rows, count(DISTINCT export_file) AS n_files
FROM outcome_rows
GROUP BY animal_id, name, datetime, monthyear, date_of_birth, outcome_type, outcome_subtype,
  animal_type, sex_upon_outcome, age_upon_outcome, breed, color
HAVING count(*) > 1"""

STAR_BUILD_LOAD_SQL = CLEAN_STAR_ROWS_CTE + f"""
, dac AS (SELECT *, count(*) OVER (PARTITION BY animal_id) AS n FROM {_DIM_ANIMALS}),
v AS (
  SELECT 'dim_animals' AS t, count(*) AS r,
    count(*) FILTER (WHERE animal_id IS NULL OR n > 1 OR length(animal_id) > 7 OR animal_type IS NULL) AS b
  FROM dac
  UNION ALL SELECT 'dim_dates', count(*), 0 FROM (SELECT DISTINCT date_id FROM clean_star_rows)
  UNION ALL SELECT 'dim_outcome_types', 11, 0
  UNION ALL SELECT 'fct_outcomes', count(*), count(*) FILTER (WHERE animal_id IS NULL OR date_id IS NULL
    OR time IS NULL OR outcome_type_id IS NULL OR length(animal_id) > 7) FROM clean_star_rows)
SELECT t AS table_name, r AS rows, b AS violations, (SELECT max(b) FROM v) = 0 AS published FROM v"""

STAR_APPEND_EXPORTS_SQL = r"""
WITH files AS (SELECT src_row AS s, export_file FROM outcome_rows)
""".replace("WITH files", "WITH files") + CLEAN_STAR_ROWS_CTE.replace("WITH tok AS", ", tok AS", 1) + """
SELECT row_number() OVER (ORDER BY f.export_file, c.src_row) AS outcome_id, animal_id, date_id, time,
  outcome_type_id, outcome_subtype, is_fixed
FROM clean_star_rows c JOIN files f ON f.s = c.src_row"""

ANIMAL_DIM_UPSERT_SQL = CLEAN_STAR_ROWS_CTE + """
SELECT animal_id, name, dob, sex, animal_type, breed, color, ts AS last_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY ts DESC, src_row DESC) AS rn
  FROM clean_star_rows) WHERE rn = 1"""

STREAM_EXPORT_INGEST_SQL = CLEAN_STAR_ROWS_CTE + """
, raw AS (SELECT * FROM outcome_rows),
firsts AS (
  SELECT min(src_row) AS src_row FROM raw JOIN clean_star_rows c USING (src_row)
  GROUP BY raw.animal_id, raw.name, raw.datetime, raw.monthyear, raw.date_of_birth, raw.outcome_type,
    raw.outcome_subtype, raw.animal_type, raw.sex_upon_outcome, raw.age_upon_outcome, raw.breed, raw.color)
SELECT c.src_row, animal_id, name, dob, sex, is_fixed, animal_type, breed, color, ts, date_id, time,
  outcome_type_id, outcome_subtype
FROM clean_star_rows c JOIN firsts USING (src_row)"""

STREAM_DAILY_COUNTS_SQL = STREAM_EXPORT_INGEST_SQL.replace(
    """SELECT c.src_row, animal_id, name, dob, sex, is_fixed, animal_type, breed, color, ts, date_id, time,
  outcome_type_id, outcome_subtype
FROM clean_star_rows c JOIN firsts USING (src_row)""",
    """SELECT CAST(c.ts AS DATE) AS date, outcome_type_id, count(*) AS ct
FROM clean_star_rows c JOIN firsts USING (src_row) GROUP BY 1, 2""",
)

STREAM_WEEKLY_COUNTS_WATERMARKED_SQL = CLEAN_STAR_ROWS_CTE + r"""
, g AS (
  SELECT c.ts, CAST(regexp_extract(o.export_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS export_date
  FROM clean_star_rows c JOIN outcome_rows o USING (src_row)),
em AS (SELECT export_date, max(ts) AS m FROM g GROUP BY 1),
wm AS (SELECT export_date, max(m) OVER (ORDER BY export_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 28 DAY AS wm FROM em)
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start,
  count(*) FILTER (WHERE NOT late) AS ct, count(*) FILTER (WHERE late) AS late_rows
FROM (SELECT g.ts, COALESCE(g.ts < wm.wm, false) AS late FROM g JOIN wm USING (export_date))
GROUP BY 1"""

_WITH_EXPORT = r"""
, g AS (
  SELECT c.ts, CAST(regexp_extract(o.export_file, '(\d{4}-\d{2}-\d{2})\.csv$', 1) AS DATE) AS export_date,
    regexp_extract(o.export_file, '^(site\d+)_', 1) AS site
  FROM clean_star_rows c JOIN outcome_rows o USING (src_row))
"""

EXPORT_ARRIVAL_LAG_SQL = CLEAN_STAR_ROWS_CTE + _WITH_EXPORT + """
SELECT lag_weeks, n_rows, sum(n_rows) OVER (ORDER BY lag_weeks) / sum(n_rows) OVER () AS share_arrived
FROM (SELECT CAST(floor((export_date - CAST(ts AS DATE)) / 7) AS INTEGER) AS lag_weeks, count(*) AS n_rows
      FROM g GROUP BY 1) ORDER BY lag_weeks"""

OUTCOMES_BY_SITE_AND_WEEK_SQL = CLEAN_STAR_ROWS_CTE + _WITH_EXPORT + """
SELECT site, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS ct,
  count(*) FILTER (WHERE export_date > CAST(date_trunc('week', ts) AS DATE) + 13) AS arrived_later
FROM g GROUP BY 1, 2"""

OUTCOME_CUBE_SQL = CLEAN_STAR_ROWS_CTE + r"""
, located AS (
  SELECT regexp_extract(o.export_file, '^(site\d+)_', 1) AS site, c.animal_type, c.outcome_type_id, CAST(year(c.ts) AS SMALLINT) AS year
  FROM clean_star_rows c JOIN outcome_rows o USING (src_row))
SELECT site, animal_type, outcome_type_id, year, grouping(site, animal_type, outcome_type_id, year) AS totalled, count(*) AS ct
FROM located GROUP BY CUBE (site, animal_type, outcome_type_id, year)"""
