"""DuckDB SQL reference queries for the case report jobs."""

from pipeworks.plans.sql_fragments import (
    parse_timestamp_strict,
    parse_integer,
    rounded_quotient,
    window_start,
)

_TIME = "%m/%d/%Y %H:%M:%S"
_MEAN = f"avg(confirmed) AS avg_confirmed, {rounded_quotient('sum(confirmed)', 'count(confirmed)')} AS cases"

CASE_REPORTS_TYPED_LOAD = f"""
SELECT {parse_integer("sno")} AS sno, {parse_timestamp_strict("report_date", _TIME)} AS report_date, city, country,
       {parse_timestamp_strict("last_update", _TIME)} AS last_update, {parse_integer("confirmed", "INT")} AS confirmed,
       {parse_integer("deaths", "INT")} AS deaths, {parse_integer("recovered", "INT")} AS recovered
FROM case_reports
"""

CASE_WEEKLY_AVERAGE = f"""
SELECT {window_start("report_date", "7 DAY")} AS window_start, window_start + INTERVAL 7 DAY AS window_end, {_MEAN}
FROM ({CASE_REPORTS_TYPED_LOAD}) WHERE report_date IS NOT NULL GROUP BY 1
"""

CASE_SLIDING_AVERAGE = f"""
SELECT window_start, window_start + INTERVAL 14 DAY AS window_end, {_MEAN}
FROM (
    SELECT *, {window_start("report_date", "3 DAY")} - to_days(3 * unnest([0, 1, 2, 3, 4])) AS window_start
    FROM ({CASE_REPORTS_TYPED_LOAD})
)
WHERE report_date < window_start + INTERVAL 14 DAY GROUP BY 1
"""

CASE_WEEKLY_TOP_COUNTRIES = f"""
SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY avg_confirmed DESC) AS INT) AS country_rank
FROM (
    SELECT CAST({window_start("report_date", "7 DAY")} AS DATE) AS week_start, country, avg(confirmed) AS avg_confirmed
    FROM ({CASE_REPORTS_TYPED_LOAD})
    WHERE report_date IS NOT NULL AND country IS NOT NULL AND confirmed IS NOT NULL GROUP BY 1, 2
)
QUALIFY country_rank <= 3
"""
