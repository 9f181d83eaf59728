"""DuckDB reference queries for the appliance jobs."""

from pipeworks.plans.sql_fragments import parse_iso_date, window_start

_READINGS = f"(SELECT item, {parse_iso_date('reading_date')} AS day, temperature FROM appliance_readings)"
_TEMPERATURE_ASC_WINDOW = (
    "PARTITION BY item ORDER BY temperature NULLS FIRST, day NULLS FIRST"
)

TEMPERATURE_WEEKLY_AVERAGE = f"""
SELECT CASE grouping(item) WHEN 1 THEN 'all' ELSE 'item' END AS scope, week_start, week_start + 7 AS week_end, item,
       CAST(sum(temperature) // count(temperature) AS INT) AS weekly_average
FROM (SELECT *, CAST({window_start("CAST(day AS TIMESTAMP)", "7 DAY")} AS DATE) AS week_start FROM {_READINGS})
WHERE day IS NOT NULL GROUP BY GROUPING SETS ((week_start, item), (week_start))
"""

TEMPERATURE_WEEKDAY_PIVOT = f"""
SELECT item,
       avg(temperature) FILTER (isodow(day) = 1) AS mon, avg(temperature) FILTER (isodow(day) = 2) AS tue,
       avg(temperature) FILTER (isodow(day) = 3) AS wed, avg(temperature) FILTER (isodow(day) = 4) AS thu,
       avg(temperature) FILTER (isodow(day) = 5) AS fri, avg(temperature) FILTER (isodow(day) = 6) AS sat,
       avg(temperature) FILTER (isodow(day) = 7) AS sun
FROM {_READINGS} GROUP BY item
"""

TEMPERATURE_NTH_LOWEST = f"""
SELECT item, CAST(row_number() OVER ({_TEMPERATURE_ASC_WINDOW}) AS INT) AS place, temperature, day
FROM {_READINGS} WHERE temperature IS NOT NULL QUALIFY place <= 3
"""

TEMPERATURE_RANKS = f"""
SELECT *, rank() OVER (PARTITION BY item ORDER BY temperature NULLS FIRST) AS temp_rank,
       row_number() OVER ({_TEMPERATURE_ASC_WINDOW}) AS temp_row,
       min(temperature) OVER (PARTITION BY item) AS min_temp, max(temperature) OVER (PARTITION BY item) AS max_temp
FROM {_READINGS}
"""

TEMPERATURE_LAG_LEAD = f"""
SELECT *, row_number() OVER sorted AS temp_row,
       lag(temperature, 2, -1) OVER sorted AS temp_lag, lead(temperature, 2, -1) OVER sorted AS temp_lead
FROM {_READINGS} WINDOW sorted AS ({_TEMPERATURE_ASC_WINDOW})
"""

TEMPERATURE_RANGE_COUNTS = f"""
SELECT *, count(temperature) OVER (sorted RANGE BETWEEN 10 PRECEDING AND 20 FOLLOWING) AS n_in_range,
       count(temperature) OVER (sorted RANGE BETWEEN UNBOUNDED PRECEDING AND 20 FOLLOWING) AS n_up_to
FROM {_READINGS} WINDOW sorted AS (PARTITION BY item, temperature IS NULL ORDER BY CAST(temperature AS BIGINT))
"""
