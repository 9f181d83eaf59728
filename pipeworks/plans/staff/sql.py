"""DuckDB reference queries for the staff and address jobs."""

from pipeworks.plans.sql_fragments import parse_iso_date, rounded_quotient

_HIRED_BEFORE_CUTOFF = "coalesce(hired_on < DATE '2022-01-01', false)"
_PAYROLL = "id, name, age, salary, nullif(dept, '') AS dept"
_GEOGRAPHY = """
SELECT ['city_country', 'city', 'country', 'total'][grouping(city, country) + 1] AS level, city, country,
       count(*) AS headcount, CAST(sum(age) AS BIGINT) AS age_sum
FROM staff GROUP BY {} (city, country) HAVING count(*) > 0
"""

STAFF_PAY_STATISTICS = """
SELECT dept, count(*) AS n_rows, count(salary) AS n_salaries, count(DISTINCT salary) AS n_distinct,
       CAST(sum(salary) AS BIGINT) AS total, CAST(sum(DISTINCT salary) AS BIGINT) AS distinct_total,
       min(salary) AS min_salary, max(salary) AS max_salary, avg(salary) AS mean_salary,
       var_samp(salary) AS variance, stddev_samp(salary) AS stddev,
       CASE WHEN min(salary) < max(salary) THEN avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN min(salary) < max(salary) THEN avg(deviation ^ 4) / avg(deviation ^ 2) ^ 2 - 3 END AS kurtosis
FROM (SELECT *, salary - avg(salary) OVER (PARTITION BY dept) AS deviation FROM staff) GROUP BY dept
"""

STAFF_COLUMN_SUMMARY = """
SELECT 'age' AS col_name, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS stddev,
       min(age) AS min_value, max(age) AS max_value
FROM staff
UNION ALL
SELECT 'salary', count(salary), avg(salary), stddev_samp(salary), min(salary), max(salary) FROM staff
"""

STAFF_GEOGRAPHY_ROLLUP = _GEOGRAPHY.format("ROLLUP")

STAFF_GEOGRAPHY_CUBE = _GEOGRAPHY.format("CUBE")

DEPT_COUNTRY_GRID = """
SELECT dept, country, count(id) AS headcount
FROM (SELECT DISTINCT dept FROM staff WHERE dept IS NOT NULL)
CROSS JOIN (SELECT DISTINCT country FROM staff WHERE country IS NOT NULL)
LEFT JOIN staff USING (dept, country) GROUP BY 1, 2
"""

STAFF_PAY_TOP_BOTTOM = """
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY if(side = 'top', -salary, salary), id) AS INT) AS place,
       id, name, salary
FROM (SELECT unnest(['top', 'bottom']) AS side, * FROM staff WHERE salary IS NOT NULL) QUALIFY place <= 3
"""

STAFF_INCOMPLETE_ROW_RULES = """
SELECT * FROM (SELECT unnest(['any', 'all', 'subset']) AS rule, id, name, age, salary FROM staff)
WHERE NOT CASE rule WHEN 'any' THEN name IS NULL OR age IS NULL OR salary IS NULL
                    WHEN 'all' THEN name IS NULL AND age IS NULL AND salary IS NULL
                    ELSE name IS NULL OR age IS NULL END
"""

STAFF_UNPIVOT = "SELECT id, name, unnest(['age', 'salary']) AS col_name, unnest([age, salary]) AS col_value FROM staff"

# DuckDB's case mapping is one-to-one, so expand the sharp s (U+00DF) to "ss" before uppercasing.
STAFF_DERIVED_FIELDS = f"""
SELECT id, CAST(length(name) AS INT) AS name_length, upper(replace(name, 'ß', 'ss')) AS name_upper,
       lower(name) AS name_lower, replace(name, 'k', 'x') AS name_swapped, string_split(name, ' ')[2] AS second_word,
       concat_ws('  ', name, dob) AS label, {rounded_quotient("salary", "age")} AS pay_per_age
FROM staff
"""

STAFF_BIRTH_DATE_FIELDS = f"""
SELECT *, strftime(birth_date, '%Y-%d-%m') AS birth_text, strftime(birth_date, '%a') AS weekday,
       birth_date + 15 AS plus_15_days, birth_date - 15 AS minus_15_days,
       CAST(birth_date + INTERVAL 6 MONTH AS DATE) AS plus_6_months
FROM (SELECT id, {parse_iso_date("dob")} AS birth_date FROM staff)
"""

STAFF_SQL_VIEWS = """
SELECT id, name, age, salary, CAST(age * 1.25 AS DECIMAL(24, 2)) AS new_age FROM staff
WHERE salary > 5100 AND (starts_with(name, 'S') OR ends_with(name, 'n') OR contains(name, 'th'))
  AND name IN (SELECT name FROM staff WHERE age > 31)
"""

STAFF_ADDRESS_OUTER_JOIN = """
SELECT id AS staff_id, row_no,
       CASE WHEN row_no IS NULL THEN 'staff_only' WHEN id IS NULL THEN 'address_only' ELSE 'both' END AS side,
       coalesce(s.name, a.name) AS name, salary, a.city
FROM staff s FULL JOIN addresses a ON s.name = a.name
"""

STAFF_ADDRESS_PRESENCE = """
SELECT id, name, salary, EXISTS (FROM addresses WHERE addresses.name = staff.name) AS has_address FROM staff
"""

NAME_CITY_SET_OPERATIONS = """
WITH l AS (SELECT name, city FROM staff), r AS (SELECT name, city FROM addresses)
SELECT operation, name, city, count(*) AS copies
FROM (
    SELECT 'union_all' AS operation, * FROM (FROM l UNION ALL FROM r)
    UNION ALL SELECT 'union_distinct', * FROM (FROM l UNION FROM r)
    UNION ALL SELECT 'intersect', * FROM (FROM l INTERSECT FROM r)
    UNION ALL SELECT 'except', * FROM (FROM l EXCEPT FROM r)
    UNION ALL SELECT 'subtract', * FROM l ANTI JOIN r
              ON l.name IS NOT DISTINCT FROM r.name AND l.city IS NOT DISTINCT FROM r.city
)
GROUP BY 1, 2, 3
"""

ADDRESS_ROWS_MERGE = """
SELECT name, age, first(city ORDER BY row_no) FILTER (city IS NOT NULL) AS city,
       first(state ORDER BY row_no) FILTER (state IS NOT NULL) AS state,
       first(country ORDER BY row_no) FILTER (country IS NOT NULL) AS country
FROM addresses GROUP BY name, age
"""

ADDRESS_CITY_LISTS = """
SELECT name, coalesce(string_agg(city, '|' ORDER BY city), '') AS city_list,
       coalesce(string_agg(DISTINCT city, '|' ORDER BY city), '') AS city_set,
       count(city) AS n_cities, count(DISTINCT city) AS n_distinct
FROM addresses GROUP BY name
"""

SINGLE_CSV_FILE_EXPORT = """
SELECT country, state, count(*) AS n_rows, count(DISTINCT city) AS n_cities FROM addresses GROUP BY country, state
"""

STAFF_MASKED_EXPORT = """
SELECT sha256('demo:' || id) AS id_hash, left(name, 1) || repeat('*', length(name) - 1) AS name_masked,
       CASE WHEN dob IS NOT NULL THEN 'REDACTED' END AS dob, dept, country
FROM staff
"""

STAFF_SCD2_INITIAL_LOAD = """
SELECT id, name, city, DATE '2024-03-02' AS s_dt, DATE '9999-12-31' AS e_dt, 'Y' AS is_active FROM staff
"""

STAFF_SAVE_MODES = f"""
SELECT step_no, save_mode, step_no = 4 AS refused, count(id) AS n_rows,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS salary_sum,
       CAST(coalesce(sum(length(name)), 0) AS BIGINT) AS name_chars
FROM (VALUES (1, 'error'), (2, 'append'), (3, 'ignore'), (4, 'error'), (5, 'overwrite')) AS steps(step_no, save_mode)
LEFT JOIN staff ON if({_HIRED_BEFORE_CUTOFF}, step_no < 5, step_no > 1) GROUP BY 1, 2
"""

VERSIONED_STAFF_TIME_TRAVEL = f"SELECT unnest(if({_HIRED_BEFORE_CUTOFF}, [0, 1], [1, 2])) AS version, {_PAYROLL} FROM staff"

VERSIONED_STAFF_RESTORE = f"SELECT unnest(if({_HIRED_BEFORE_CUTOFF}, [1, 2], [1])) AS version, {_PAYROLL} FROM staff"

VERSIONED_STAFF_VACUUM = f"""
SELECT unnest([0, 1, 2, 3]) AS version, unnest([true, true, false, false]) AS expired,
       unnest([early, later, 0, 0]) AS rows_removed, unnest([NULL, NULL, later, early + later]) AS rows_readable
FROM (SELECT count(*) FILTER ({_HIRED_BEFORE_CUTOFF}) AS early, count(*) FILTER (NOT {_HIRED_BEFORE_CUTOFF}) AS later FROM staff)
"""

VERSIONED_STAFF_SQL_AUDIT = f"""
WITH presence AS (
    SELECT version, nullif(dept, '') AS dept, {_HIRED_BEFORE_CUTOFF} AS is_then, [true, NOT is_then, is_then][version] AS is_now
    FROM staff, (VALUES (1), (2), (3)) versions(version)
)
SELECT version, dept, count(*) FILTER (is_now) AS n_rows, count(*) FILTER (NOT is_then) AS n_added,
       count(*) FILTER (NOT is_now) AS n_removed
FROM presence WHERE is_now OR is_then GROUP BY ALL
"""
