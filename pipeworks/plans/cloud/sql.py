"""DuckDB SQL reference queries for the login jobs."""

from pipeworks.plans.sql_fragments import (
    parse_json,
    json_text,
    max_time_in_prior_batches,
    parse_message_time,
    to_utc,
)

_WITH_MESSAGES = f"""
WITH parsed AS MATERIALIZED (
    SELECT msg_id, batch_no, topic, {parse_json("payload")} AS doc FROM cloud_messages
), timed AS (
    SELECT *, CASE topic WHEN 'hosts' THEN {json_text("doc", "id")} ELSE {json_text("doc", "host_id")} END AS host_id,
           CASE topic WHEN 'hosts' THEN {parse_message_time("doc", "start_time")}
                      WHEN 'logins' THEN {parse_message_time("doc", "login")} END AS sent_at
    FROM parsed
), complete AS (
    FROM timed WHERE host_id IS NOT NULL AND sent_at IS NOT NULL
), usable AS (
    SELECT *, {max_time_in_prior_batches("complete", "sent_at", "topic = 'hosts'")} AS hosts_seen,
           {max_time_in_prior_batches("complete", "sent_at", "topic = 'logins'")} AS logins_seen
    FROM complete
), kept AS (
    FROM usable
    WHERE hosts_seen IS NULL OR logins_seen IS NULL OR sent_at > least(hosts_seen, logins_seen) - INTERVAL 30 MINUTE
), hosts AS (
    SELECT msg_id AS host_msg_id, host_id, {json_text("doc", "type")} AS host_type,
           {json_text("doc", "service")} AS service, sent_at AS start_time
    FROM kept WHERE topic = 'hosts'
), logins AS (
    SELECT msg_id AS login_msg_id, host_id, {json_text("doc", "id")} AS user_id,
           {json_text("doc", "user")} AS user_name, sent_at AS login_time
    FROM kept WHERE topic = 'logins'
), last_watermark AS (
    SELECT min(latest) - INTERVAL 30 MINUTE FROM (SELECT max(sent_at) AS latest FROM usable GROUP BY topic)
    HAVING count(*) = 2
)
"""
_JOIN_OUTPUT_COLUMNS = """
host_msg_id, login_msg_id, coalesce(hosts.host_id, logins.host_id) AS host_id, host_type, service, start_time,
user_id, user_name, login_time
"""
_INTERVAL_JOIN_CONDITION = """
hosts.host_id = logins.host_id AND login_time BETWEEN start_time AND start_time + INTERVAL 15 MINUTE
"""

HOST_LOGIN_STREAM_JOIN = f"{_WITH_MESSAGES} SELECT {_JOIN_OUTPUT_COLUMNS} FROM hosts JOIN logins ON hosts.host_id = logins.host_id"

HOST_LOGIN_OUTER_JOIN = f"""{_WITH_MESSAGES}
SELECT {_JOIN_OUTPUT_COLUMNS} FROM hosts LEFT JOIN logins ON {_INTERVAL_JOIN_CONDITION}
WHERE login_msg_id IS NOT NULL OR start_time + INTERVAL 15 MINUTE < (FROM last_watermark)
"""

HOST_LOGIN_FULL_OUTER_JOIN = f"""{_WITH_MESSAGES}
SELECT {_JOIN_OUTPUT_COLUMNS} FROM hosts FULL JOIN logins ON {_INTERVAL_JOIN_CONDITION}
WHERE host_msg_id IS NOT NULL AND login_msg_id IS NOT NULL
   OR coalesce(start_time + INTERVAL 15 MINUTE, login_time) < (FROM last_watermark)
"""

LAST_LOGIN_UPSERT = f"""{_WITH_MESSAGES}
SELECT id, name, greatest({to_utc("last_login")}, latest) AS last_login
FROM staff LEFT JOIN (
    SELECT {json_text("doc", "id")} AS id, max(sent_at) AS latest FROM timed WHERE topic = 'logins' GROUP BY 1
) USING (id)
"""

SERVICE_USAGE_STREAM_REPORT = f"""{_WITH_MESSAGES}, per_start AS (
    SELECT hosts.host_id, service, start_time, count(login_time) AS n_logins
    FROM (SELECT DISTINCT host_id, service, start_time FROM hosts) hosts
    LEFT JOIN (SELECT DISTINCT host_id, user_id, login_time FROM logins) logins ON {_INTERVAL_JOIN_CONDITION} GROUP BY ALL
)
SELECT date_trunc('hour', start_time) AS window_start, service, count(*) AS n_starts,
       count(*) FILTER (per_start.n_logins = 0) AS n_unused, CAST(sum(per_start.n_logins) AS BIGINT) AS n_logins
FROM per_start WHERE date_trunc('hour', start_time) + INTERVAL 75 MINUTE < (FROM last_watermark) GROUP BY 1, 2
"""
