"""DuckDB reference SQL for the person queries."""

_TYPED_RECORDS_CTE = """
WITH typed AS (
    SELECT * EXCLUDE (age), age AS raw_age,
        if(regexp_full_match(age, ' *[+-]?[0-9]+ *'), try_cast(age AS INT), NULL) AS age
    FROM person_records)"""

INGESTED_PEOPLE = f"{_TYPED_RECORDS_CTE} SELECT id, name, sex, age FROM typed"

LOAD_OUTCOMES = f"""{_TYPED_RECORDS_CTE}
SELECT seq, id, name, sex, age,
    CASE WHEN id IS NULL THEN 'missing_id' WHEN age IS NULL THEN 'bad_age' ELSE 'loaded' END AS outcome
FROM typed"""

LATEST_PEOPLE = f"""{_TYPED_RECORDS_CTE}
SELECT id, seq, name, sex, age FROM typed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, seq DESC) = 1"""

PEOPLE_AGED_18 = f"""{_TYPED_RECORDS_CTE}
SELECT id, count(*) AS n_records, count(DISTINCT name) AS n_names, count(DISTINCT sex) AS n_sexes
FROM typed WHERE age = 18 GROUP BY id"""

PARTITION_CONTENTS = f"{_TYPED_RECORDS_CTE} SELECT age, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM typed GROUP BY age"

AGE_SEX_REPORT = f"""{_TYPED_RECORDS_CTE}
SELECT CASE grouping(age, sex) WHEN 0 THEN 'age_sex' WHEN 1 THEN 'age' ELSE 'all' END AS grain, age, sex,
    count(*) AS n_records, count(DISTINCT id) AS n_ids
FROM typed GROUP BY ROLLUP (age, sex)"""

CONFORMED_RECORDS = f"""{_TYPED_RECORDS_CTE}
SELECT seq, id, try_cast(age AS TINYINT) AS age, if(length(name) <= 64, name, NULL) AS name, CASE
    WHEN id IS NULL THEN 'id'
    WHEN raw_age IS NOT NULL AND try_cast(typed.age AS TINYINT) IS NULL THEN 'age'
    WHEN length(typed.name) > 64 THEN 'name' END AS bad_column
FROM typed"""
