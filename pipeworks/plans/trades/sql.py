"""DuckDB reference queries for the trade jobs."""

from pipeworks.plans.sql_fragments import (
    parse_json,
    json_integer,
    json_text,
    max_time_in_prior_batches,
    parse_message_time,
    window_start,
)

_WITH_TRADES = f"""
WITH parsed AS MATERIALIZED (
    SELECT batch_no, {parse_json("payload")} AS doc FROM trade_messages
), fields AS (
    SELECT batch_no, {json_text("doc", "id")} AS symbol, {json_text("doc", "type")} AS kind,
           {json_integer("doc", "amount", "INT")} AS amount, {parse_message_time("doc", "time")} AS traded_at
    FROM parsed
), trades AS (
    SELECT *, CASE WHEN kind = 'sell' THEN -CAST(amount AS BIGINT) ELSE amount END AS signed,
           {window_start("traded_at", "5 MINUTE")} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
           {max_time_in_prior_batches("fields", "traded_at")} AS seen_before
    FROM fields WHERE traded_at IS NOT NULL
), kept AS (
    FROM trades WHERE coalesce(window_end > seen_before - INTERVAL 15 MINUTE, true)
)
"""

TRADE_PROFIT_CLOSED_WINDOWS = f"""{_WITH_TRADES}
SELECT window_start, window_end, CAST(sum(signed) AS BIGINT) AS profit
FROM kept WHERE window_end <= (SELECT max(traded_at) - INTERVAL 15 MINUTE FROM trades) GROUP BY 1, 2
"""

TRADE_PROFIT_WINDOW_UPDATES = f"""{_WITH_TRADES}
SELECT batch_no, window_start, window_end,
       CAST(sum(sum(signed)) OVER (PARTITION BY window_start ORDER BY batch_no) AS BIGINT) AS profit
FROM kept GROUP BY 1, 2, 3
"""

TRADE_MAX_SLIDING_WINDOWS = f"""{_WITH_TRADES}
SELECT opens AS window_start, opens + INTERVAL 15 MINUTE AS window_end, max(amount) AS max_trade
FROM (SELECT amount, seen_before, window_start - to_minutes(unnest([0, 5, 10])) AS opens FROM trades)
WHERE coalesce(opens + INTERVAL 15 MINUTE > seen_before - INTERVAL 30 MINUTE, true) GROUP BY opens
"""

TRADE_PROFIT_BY_SYMBOL = f"""{_WITH_TRADES}
SELECT window_start, window_end, symbol, CAST(sum(signed) AS BIGINT) AS profit FROM trades GROUP BY 1, 2, 3
"""

TRADE_PROFIT_RUNNING_RANKS = f"""{_WITH_TRADES}
SELECT *, CAST(sum(profit) OVER (ORDER BY window_start) AS BIGINT) AS running_profit,
       CASE WHEN profit IS NOT NULL THEN rank() OVER (ORDER BY profit DESC NULLS LAST) END AS profit_rank
FROM (SELECT window_start, CAST(sum(signed) AS BIGINT) AS profit FROM trades GROUP BY 1)
"""

CONTINUOUS_MESSAGE_RELAY = "SELECT msg_id, msg_key, payload FROM trade_messages"
