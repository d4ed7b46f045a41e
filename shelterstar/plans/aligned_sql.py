"""Plain SQL statements of the aligned model and its reports, for DuckDB over raw ``outcome_rows``."""

from __future__ import annotations

ALIGNED_CTE = r"""
WITH aligned AS (
  SELECT src_row + 1 AS row_key, animal_id, name,
    CAST(try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS datetime,
    date_of_birth, outcome_type, outcome_subtype, animal_type, age_upon_outcome, breed, color,
    string_split(monthyear, ' ')[1] AS month, string_split(monthyear, ' ')[2] AS year,
    CASE WHEN sex_upon_outcome = 'Unknown' THEN NULL ELSE sex_upon_outcome END AS sex
  FROM outcome_rows
  WHERE COALESCE(animal_id, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(name, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(datetime, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(monthyear, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(date_of_birth, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(outcome_type, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(outcome_subtype, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(animal_type, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(sex_upon_outcome, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(age_upon_outcome, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(breed, '') NOT IN ('NULL','N/A','NA','None','')
    AND COALESCE(color, '') NOT IN ('NULL','N/A','NA','None','')
    AND regexp_full_match(datetime, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
    AND try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
),
aged AS (
  SELECT *, CASE WHEN regexp_full_match(date_of_birth, '\d{2}/\d{2}/\d{4}')
                 THEN CAST(try_strptime(date_of_birth, '%m/%d/%Y') AS DATE) END AS dob
  FROM aligned
)
"""

ALIGNED_OUTCOMES_LOAD_SQL = ALIGNED_CTE + "SELECT * FROM aligned"

ALIGNED_FCT_ANIMAL_SQL = ALIGNED_CTE + """
SELECT row_key AS breed_id, animal_id, row_key AS date_id, row_key AS outcome_id, month,
  TRY_CAST(year AS INTEGER) AS year, outcome_type FROM aligned"""

REGISTERED_ANIMALS_BY_TYPE_SQL = ALIGNED_CTE + """
SELECT animal_type, count(DISTINCT animal_id) AS number_of_animals FROM aligned GROUP BY 1"""

REPEAT_COUNT_FROM_FACT_SQL = ALIGNED_CTE + """
SELECT count(*) AS number_of_animals_with_more_than_one_outcome FROM (
  SELECT animal_id FROM aligned GROUP BY 1 HAVING count(*) > 1)"""

TOP_MONTH_NAMES_SQL = ALIGNED_CTE + """
SELECT rpad(monthname(datetime), 9, ' ') AS calendar_month, count(*) AS outcome_count
FROM aligned GROUP BY 1, month(datetime) ORDER BY outcome_count DESC, month(datetime) LIMIT 5"""

CAT_ADOPTION_PERCENT_SQL = ALIGNED_CTE + """
SELECT category, count(*) * 100.0 / sum(count(*)) OVER () AS percentage FROM (
  SELECT CASE WHEN dob IS NULL THEN NULL
              WHEN trunc((CAST(datetime AS DATE) - dob) / 365) < 1 THEN 'Kitten'
              WHEN trunc((CAST(datetime AS DATE) - dob) / 365) > 10 THEN 'Senior'
              ELSE 'Adult' END AS category
  FROM aged WHERE animal_type = 'Cat' AND outcome_type = 'Adoption') GROUP BY category"""

ADOPTED_CATS_BY_CURRENT_AGE_SQL = ALIGNED_CTE + """
SELECT age_category, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage FROM (
  SELECT CASE WHEN dob IS NULL THEN 'Unknown'
              WHEN date_part('year', age(TIMESTAMP '2024-01-10', CAST(dob AS TIMESTAMP))) < 1 THEN 'Kitten'
              WHEN date_part('year', age(TIMESTAMP '2024-01-10', CAST(dob AS TIMESTAMP))) > 10 THEN 'Senior'
              ELSE 'Adult' END AS age_category
  FROM aged WHERE animal_type = 'Cat'
    AND animal_id IN (SELECT animal_id FROM aligned WHERE outcome_type = 'Adoption'))
GROUP BY age_category"""

CUMULATIVE_BY_OUTCOME_TYPE_SQL = ALIGNED_CTE + """
SELECT datetime, outcome_type,
  count(*) OVER (PARTITION BY outcome_type ORDER BY datetime
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_total
FROM aligned ORDER BY datetime"""

FLAT_CLEAN_EXPORT_SQL = """
WITH t AS (
  SELECT src_row,
    CASE WHEN animal_id IN ('NULL','N/A','NA','None','') THEN NULL ELSE animal_id END AS animal_id,
    CASE WHEN name IN ('NULL','N/A','NA','None','') THEN NULL ELSE name END AS name,
    CASE WHEN datetime IN ('NULL','N/A','NA','None','') THEN NULL ELSE datetime END AS datetime,
    CASE WHEN monthyear IN ('NULL','N/A','NA','None','') THEN NULL ELSE monthyear END AS monthyear,
    CASE WHEN date_of_birth IN ('NULL','N/A','NA','None','') THEN NULL ELSE date_of_birth END AS date_of_birth,
    CASE WHEN outcome_type IN ('NULL','N/A','NA','None','') THEN NULL ELSE outcome_type END AS outcome_type,
    CASE WHEN outcome_subtype IN ('NULL','N/A','NA','None','') THEN NULL ELSE outcome_subtype END AS outcome_subtype,
    CASE WHEN animal_type IN ('NULL','N/A','NA','None','') THEN NULL ELSE animal_type END AS animal_type,
    CASE WHEN sex_upon_outcome IN ('NULL','N/A','NA','None','') THEN NULL ELSE sex_upon_outcome END AS sex_upon_outcome,
    CASE WHEN age_upon_outcome IN ('NULL','N/A','NA','None','') THEN NULL ELSE age_upon_outcome END AS age_upon_outcome,
    CASE WHEN breed IN ('NULL','N/A','NA','None','') THEN NULL ELSE breed END AS breed,
    CASE WHEN color IN ('NULL','N/A','NA','None','') THEN NULL ELSE color END AS color
  FROM outcome_rows)
SELECT src_row, animal_id, name, datetime, date_of_birth, outcome_type, outcome_subtype, animal_type,
  age_upon_outcome, breed, color, string_split(monthyear, ' ')[1] AS month, string_split(monthyear, ' ')[2] AS year,
  CASE WHEN sex_upon_outcome = 'Unknown' THEN NULL ELSE sex_upon_outcome END AS sex
FROM t"""
