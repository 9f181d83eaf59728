"""DuckDB reference queries for the phone jobs."""

from pipeworks.plans.sql_fragments import (
    max_time_in_prior_batches,
    to_utc,
    window_start,
)

_EVENTS = f"(SELECT * REPLACE ({to_utc('ts')} AS ts) FROM phone_events)"
_ACTIONS = f"(FROM {_EVENTS} WHERE feed = 'actions')"
_HEALTH = f"(FROM {_EVENTS} WHERE feed = 'health')"
_JOIN_OUTPUT_COLUMNS = (
    "a.phone_id, a.action, a.ts AS action_ts, h.health, h.ts AS health_ts"
)

PHONE_ACTION_WINDOW_COUNTS = f"""
SELECT window_kind, {window_start("ts", "5 MINUTE")} - to_minutes(earlier) AS window_start,
       window_start + to_minutes(size) AS window_end, action, count(*) AS n
FROM {_ACTIONS},
     (VALUES ('tumbling', 0, 5), ('sliding', 0, 10), ('sliding', 5, 10)) AS kinds(window_kind, earlier, size)
WHERE ts IS NOT NULL GROUP BY 1, 2, size, action
"""

PHONE_SESSIONS = f"""
WITH moments AS (
    SELECT phone_id, ts, count(*) AS n,
           ts > lag(ts) OVER (PARTITION BY phone_id ORDER BY ts) + INTERVAL 10 MINUTE AS opens
    FROM {_ACTIONS} WHERE phone_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phone_id ORDER BY ts) AS session_no FROM moments
)
SELECT phone_id, min(ts) AS session_start, max(ts) + INTERVAL 10 MINUTE AS session_end,
       CAST(sum(n) AS BIGINT) AS n_actions
FROM numbered GROUP BY phone_id, session_no
"""

PHONE_OPEN_ACTIONS_STREAM = (
    f"SELECT phone_id, action, ts FROM {_ACTIONS} WHERE action = 'open'"
)

PHONE_HEALTH_STREAM_JOIN = f"""
WITH complete AS (
    FROM {_EVENTS} WHERE phone_id IS NOT NULL AND ts IS NOT NULL
), usable AS (
    SELECT *, {max_time_in_prior_batches("complete", "ts", "feed = 'actions'")} AS actions_seen,
           {max_time_in_prior_batches("complete", "ts", "feed = 'health'")} AS health_seen
    FROM complete
), kept AS (
    FROM usable
    WHERE actions_seen IS NULL OR health_seen IS NULL OR ts > least(actions_seen, health_seen) - INTERVAL 1 HOUR
)
SELECT {_JOIN_OUTPUT_COLUMNS} FROM kept a JOIN kept h ON a.phone_id = h.phone_id WHERE a.feed = 'actions' AND h.feed = 'health'
"""

PHONE_HEALTH_STATIC_JOIN = f"""
SELECT {_JOIN_OUTPUT_COLUMNS}, h.feed IS NOT NULL AS matched FROM {_ACTIONS} a LEFT JOIN {_HEALTH} h ON a.phone_id = h.phone_id
"""

PHONE_HEALTH_AFTER_ACTION = f"""
SELECT {_JOIN_OUTPUT_COLUMNS} FROM {_ACTIONS} a
LEFT JOIN {_HEALTH} h ON a.phone_id = h.phone_id AND h.ts BETWEEN a.ts AND a.ts + INTERVAL 15 MINUTE
"""
