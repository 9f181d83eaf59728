"""DuckDB SQL expression builders shared by the ``sql`` modules."""

from __future__ import annotations

_JSON_TOKENS = r"""("(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|["''])"""


def is_blank(text: str) -> str:
    return rf"regexp_full_match({text}, '[\s\x0B\x85\pZ]*')"


def parse_json(text: str) -> str:
    """Build SQL that parses ``text`` as JSON, accepting single-quoted strings. Malformed input yields null."""
    escaped = (
        r"""replace(replace(replace(token[2:-2], '\''', ''''), '\"', '"'), '"', '\"')"""
    )
    token = (
        f"""CASE WHEN token LIKE '''%''' THEN '"' || {escaped} || '"' ELSE token END"""
    )
    tokens = f"regexp_extract_all({text}, '{_JSON_TOKENS}')"
    normalized = f"array_to_string(list_transform({tokens}, lambda token: {token}), '')"
    return f"TRY_CAST({normalized} AS JSON)"


def json_text(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def json_integer(document: str, path: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({json_text(document, path)} AS {sql_type}) END"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS {sql_type}) END"


def parse_timestamp_strict(text: str, pattern: str) -> str:
    """Build SQL that parses ``text`` as a timestamp, yielding null unless it matches ``pattern`` exactly."""
    parsed = f"try_strptime({text}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def parse_iso_date(text: str) -> str:
    return f"CAST({parse_timestamp_strict(text, '%Y-%m-%d')} AS DATE)"


def parse_message_time(document: str, path: str) -> str:
    return parse_timestamp_strict(json_text(document, path), "%d-%m-%Y-%H-%M")


def to_utc(timestamp: str) -> str:
    """Build SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def window_start(timestamp: str, size: str) -> str:
    return f"time_bucket(INTERVAL {size}, {timestamp}, TIMESTAMP '1970-01-01')"


def rounded_quotient(dividend: str, divisor: str) -> str:
    numerator = f"CAST({dividend} AS HUGEINT)"
    denominator = f"CAST(nullif({divisor}, 0) AS HUGEINT)"
    return f"CAST(sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))) AS BIGINT)"


def max_time_in_prior_batches(
    table: str, time_col: str, condition: str = "true"
) -> str:
    """Build a correlated subquery for the maximum ``time_col`` among rows in earlier batches that match ``condition``."""
    return f"(SELECT max(e.{time_col}) FROM {table} e WHERE e.batch_no < {table}.batch_no AND {condition})"
