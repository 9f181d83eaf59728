"""DuckDB reference queries for the account jobs."""

from pipeworks.plans.sql_fragments import rounded_quotient, to_utc

_LOG = f"(SELECT * REPLACE ({to_utc('op_time')} AS op_time) FROM account_ops)"
_OPERATIONS = f"(SELECT DISTINCT * FROM {_LOG})"
_PAYMENTS = f"""(
    SELECT op_id, accno, op_time, amount FROM {_OPERATIONS} WHERE operation = 'credit' AND accno IS NOT NULL
)"""
_PURCHASES = f"(SELECT * FROM {_LOG} WHERE operation = 'debit' AND accno IS NOT NULL AND amount IS NOT NULL)"
_OP_TYPE = """
CASE WHEN operation IN ('debit', 'credit') THEN 'transactional' WHEN operation = 'view' THEN 'non-transctional' END
"""

ACCOUNT_HOLDER_SKEWED_JOIN = """
SELECT op_id, accno, holder_id, amount, name, city
FROM account_ops JOIN person_dim ON holder_id = id AND is_active = 'Y'
"""

ACCOUNT_LAST_OPERATION = f"""
SELECT accno, op_id, operation, amount, op_time FROM {_LOG} WHERE accno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY accno ORDER BY op_time DESC NULLS LAST, op_id DESC) = 1
"""

ACCOUNT_OP_LOCAL_TIMES = f"""
SELECT op_id, epoch_us(date_trunc('second', op_time)) // 1000000 AS epoch_seconds,
       date_trunc('hour', op_time) AS utc_hour,
       strftime(local, '%Y-%m-%d %H:%M:%S') AS local_time, CAST(local AS DATE) AS local_date
FROM (SELECT *, timezone('America/New_York', timezone('UTC', op_time)) AS local FROM {_OPERATIONS})
"""

ACCOUNT_OPERATION_TYPES = (
    f"SELECT op_id, accno, operation, amount, {_OP_TYPE} AS op_type FROM account_ops"
)

ACCOUNT_WEEKEND_PIVOT = f"""
SELECT accno,
       CAST(sum(amount) FILTER (isodow(op_time) = 6 AND operation = 'debit') AS BIGINT) AS sat_debit,
       CAST(sum(amount) FILTER (isodow(op_time) = 6 AND operation = 'credit') AS BIGINT) AS sat_credit,
       CAST(sum(amount) FILTER (isodow(op_time) = 7 AND operation = 'debit') AS BIGINT) AS sun_debit,
       CAST(sum(amount) FILTER (isodow(op_time) = 7 AND operation = 'credit') AS BIGINT) AS sun_credit
FROM {_OPERATIONS} GROUP BY accno
"""

AMOUNT_PARITY_CUSTOM_FUNCTION = """
SELECT op_id, amount, CASE abs(amount % 2) WHEN 0 THEN 'even' WHEN 1 THEN 'odd' END AS parity, parity AS parity_sql
FROM account_ops
"""

BUSY_ACCOUNT_STATEMENTS = f"""
SELECT op_id, accno, operation, amount, op_time, count(*) OVER (PARTITION BY accno) AS n_operations
FROM {_OPERATIONS} WHERE accno IS NOT NULL QUALIFY n_operations >= 50
"""

CITY_ACTIVITY_REPORT = f"""
WITH cities AS (
    SELECT id, city FROM person_dim WHERE is_active = 'Y'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY s_dt DESC) = 1
)
SELECT CASE grouping(city, op_type) WHEN 0 THEN 'city_type' WHEN 1 THEN 'city' ELSE 'total' END AS level,
       city, op_type, count(*) AS n_operations, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM (SELECT *, {_OP_TYPE} AS op_type FROM {_OPERATIONS}) LEFT JOIN cities ON holder_id = id
GROUP BY ROLLUP (city, op_type) HAVING count(*) > 0
"""

PAY_GAP_TO_MAX = f"SELECT *, max(amount) OVER (PARTITION BY accno) - amount AS gap_to_max FROM {_PAYMENTS}"

PAY_MOVING_AVERAGE = f"""
SELECT *, {rounded_quotient("sum(amount) OVER three", "count(amount) OVER three")} AS moving_avg FROM {_PAYMENTS}
WINDOW three AS (PARTITION BY accno ORDER BY op_time NULLS FIRST, op_id ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""

ACCOUNT_OPS_INCREMENTAL_LOAD = f"""
WITH after_first AS (
    SELECT *, 1 AS load_no FROM {_OPERATIONS} WHERE posted_on <= DATE '2024-02-15'
), after_second AS (
    FROM after_first UNION ALL
    SELECT *, 2 FROM {_OPERATIONS}
    WHERE posted_on <= DATE '2024-02-29' AND coalesce(op_id > (SELECT max(op_id) FROM after_first), true)
)
SELECT * FROM after_second UNION ALL
SELECT *, 3 FROM {_OPERATIONS} WHERE coalesce(op_id > (SELECT max(op_id) FROM after_second), true)
"""

ACCOUNT_OPS_PARTITIONED_ARCHIVE = f"""
SELECT posted_on, count(*) AS n_rows, count(DISTINCT op_id) AS n_operations, count(DISTINCT accno) AS n_accounts,
       CAST(sum(amount) AS BIGINT) AS amount_sum, max(op_time) AS last_op_time
FROM {_LOG} GROUP BY posted_on
"""

ACCOUNT_OPS_SORTED_TEXT_EXPORT = """
SELECT row_number() OVER (ORDER BY accno NULLS FIRST, op_time NULLS FIRST, op_id) AS line_no,
       translate(concat(op_id, '|', accno, '|', operation, '|', amount), chr(13) || chr(10), '  ') AS line
FROM account_ops
"""

ACCOUNT_OPS_FORMAT_CONVERSION = """
SELECT unnest(['avro', 'csv', 'json', 'orc', 'parquet']) AS file_format, count(*) AS n_rows, true AS intact
FROM account_ops
"""

SPENDING_RUNNING_TOTALS = f"""
SELECT accno, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n_purchases FROM {_PURCHASES} GROUP BY accno
"""

SPENDING_TRAILING_WEEK = f"""
WITH dated AS (SELECT accno, amount, CAST(op_time AS DATE) AS day FROM {_PURCHASES})
SELECT accno, CAST(sum(amount) AS BIGINT) AS total, max(day) AS last_shopped
FROM dated WHERE day > (SELECT max(day) - 7 FROM dated) GROUP BY accno
"""

ACCOUNT_BALANCE_STREAM_RETENTION = f"""
WITH versions AS (
    SELECT CAST(row_number() OVER by_day - 1 AS INT) AS version, posted_on
    FROM (SELECT DISTINCT posted_on FROM account_ops) WINDOW by_day AS (ORDER BY posted_on)
    QUALIFY coalesce(max(posted_on) OVER () - lead(posted_on) OVER by_day, 0) <= 7
)
SELECT version, versions.posted_on, accno, CAST(sum(if(operation = 'credit', amount, -amount)) AS BIGINT) AS balance
FROM versions JOIN {_OPERATIONS} AS posted ON posted.posted_on <= versions.posted_on
WHERE operation IN ('credit', 'debit') AND accno IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""

ACCOUNT_OPS_FACT_LOAD = f"""
SELECT op_id, holder_id, amount, op_time, person_key, s_dt, name, city
FROM {_OPERATIONS} LEFT JOIN (SELECT *, row_number() OVER (ORDER BY id, s_dt) AS person_key FROM person_dim)
  ON id = holder_id AND s_dt <= CAST(op_time AS DATE) AND CAST(op_time AS DATE) < e_dt
QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY s_dt DESC) = 1
"""

DATABASE_LOAD_UNKNOWN_RULE = """
SELECT DISTINCT op_id, accno, amount, if(amount NOT BETWEEN 0 AND 1000000, 'rejected', 'written') AS status
FROM account_ops
"""
