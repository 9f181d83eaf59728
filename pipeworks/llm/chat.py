"""Conversations as training windows of a bounded number of tokens, in built-in functions only.

Prefix sums of the turns' tokens cut a conversation between turns. Every later window starts with the system turn and a
little history. These repeats are context only: each assistant text lies under the loss mask in exactly one window.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. Within roles and texts, ``&``, ``<`` and ``>`` are
escaped as in XML, so no text can pass for a marker and every text can be restored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipeworks.functions.numbers import floor_quotient
from pipeworks.llm.frames import let

SYSTEM, ASSISTANT = "system", "assistant"

_OPEN = "<turn "
_ROLE_END = ">"
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_MARKER_TOKENS, _BYTES_PER_TOKEN = 4, 4


@dataclass(frozen=True)
class WindowBudget:
    """The size of a window, and how much of it may repeat the turns just before it.

    A conversation is handled in chapters of ``chapter_turns`` turn numbers, so a very long one is shared among tasks. A
    chapter always starts a new window, with the system turn and history like any other.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    chapter_turns: int = 256

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.chapter_turns
        ):
            raise ValueError(
                "The budget must be positive, and history must be shorter than a chapter"
            )


def estimate_tokens(text: Column | str) -> Column:
    """A turn's tokens by rule of thumb: one for every four bytes, and four for its markers."""
    return (
        F.ceil(F.zeroifnull(F.octet_length(text)) / _BYTES_PER_TOKEN) + _MARKER_TOKENS
    )


def build_chat_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    *,
    tokens: Column | None = None,
) -> DataFrame:
    """Format a table of conv_id, turn, role and text. ``tokens`` is each turn's true count, if it is known.

    Returns one row per window: conv_id; chapter and window, which order them; text; loss_spans, the ``start`` and
    exclusive ``end`` in code points of each assistant text to learn; n_repeated, the leading turns that are only
    context; n_tokens; and over_budget. No turn is cut or dropped: one that does not fit beside the system turn gets a
    window of its own, marked over_budget. The system turn is a conversation's first with that role.

    A null role or text is empty, and the rows with a null conv_id form one conversation. Null turn numbers come last,
    in a null chapter that repeats only the system turn. Equal turn numbers are ordered by role and text, and a repeated
    row is a further turn. Other columns are ignored, and an empty table gives no windows.
    """
    rows = turns.select(
        "conv_id",
        floor_quotient(F.col("turn").cast("bigint"), budget.chapter_turns).alias(
            "chapter"
        ),
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            F.col("turn").cast("bigint").alias("number"),
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
            F.zeroifnull(estimate_tokens("text") if tokens is None else tokens)
            .cast("bigint")
            .alias("tokens"),
        ).alias("turn"),
    )
    chapters = _group_by_chapter(
        _with_history(rows, budget).unionByName(_replicate_system_turn(rows))
    )
    windows = let(
        _compute_window_spans(budget),
        lambda spans: F.transform(
            spans, lambda span, i: _render_window(span, F.get(spans, i + 1))
        ),
    )
    listed = chapters.select(
        "conv_id", "chapter", F.posexplode(windows).alias("window", "rendered")
    )
    result = listed.select("conv_id", "chapter", "window", "rendered.*")
    return result.withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def parse_turns(text: Column | str) -> Column:
    """The turns of a window's text, as structs of the original role and text."""

    def parse(written: Column) -> Column:
        parts = F.split(F.substr(written, F.lit(len(_OPEN) + 1)), _ROLE_END, 2)
        return let(
            parts,
            lambda part: F.struct(
                unescape(part[0]).alias("role"), unescape(part[1]).alias("text")
            ),
        )

    return F.transform(F.array_remove(F.split(text, _CLOSE), ""), parse)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The original texts under a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _with_history(rows: DataFrame, budget: WindowBudget) -> DataFrame:
    """Lend the last turns of each chapter to the next."""
    is_last = (
        F.pmod("turn.number", budget.chapter_turns)
        >= budget.chapter_turns - budget.history_turns
    )
    lent = rows.withColumn(
        "borrowed",
        F.explode(F.when(is_last, F.lit([False, True])).otherwise(F.lit([False]))),
    )
    return lent.withColumns(
        {
            "chapter": F.col("chapter") + F.col("borrowed").cast("int"),
            "is_system": F.lit(False),
        }
    )


def _replicate_system_turn(rows: DataFrame) -> DataFrame:
    """The system turn once more for each later chapter of its conversation."""
    first = rows.filter(F.col("turn.role") == SYSTEM).groupBy(
        F.col("conv_id").alias("owner")
    )
    first = first.agg(F.min("turn").alias("turn"), F.min("chapter").alias("home"))
    is_later = (F.col("chapter") > F.col("home")) | (
        F.isnull("chapter") & F.isnotnull("home")
    )
    chapters = rows.select("conv_id", "chapter").distinct()
    copies = chapters.join(
        first, F.col("conv_id").eqNullSafe(F.col("owner")) & is_later
    )
    return copies.select(
        *rows.columns, F.lit(True).alias("borrowed"), F.lit(True).alias("is_system")
    )


def _group_by_chapter(rows: DataFrame) -> DataFrame:
    """One row per chapter: its ``turns`` with their prefix sums, and the places of its system and first own turn."""
    in_order = Window.partitionBy("conv_id", "chapter").orderBy(
        "turn", F.desc("is_system")
    )
    # A system turn at the very end of a chapter reaches the next one twice: as itself and as history.
    arrived_twice = F.lag("is_system").over(in_order) & (
        F.lag("turn").over(in_order) == F.col("turn")
    )
    rows = rows.withColumn("twice", F.coalesce(arrived_twice, F.lit(False))).filter(
        ~F.col("twice")
    )
    through = F.sum("turn.tokens").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumns(
        {"place": F.row_number().over(in_order) - 1, "through": through}
    )
    turn = F.struct(
        "place",
        (F.col("through") - F.col("turn.tokens")).alias("before"),
        "through",
        (F.col("turn.role") == ASSISTANT).alias("is_target"),
        F.concat(F.lit(_OPEN), escape(F.col("turn.role")), F.lit(_ROLE_END)).alias(
            "header"
        ),
        escape(F.col("turn.text")).alias("body"),
    )
    chapters = rows.groupBy("conv_id", "chapter").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.min(F.when(F.col("turn.role") == SYSTEM, F.col("place"))).alias("system"),
        F.min(F.when(~F.col("borrowed"), F.col("place"))).alias("first_own"),
    )
    return chapters.filter(F.isnotnull("first_own"))


def _get_turn(place: Column) -> Column:
    return F.get("turns", place)


def _count_window_tokens(start: Column, last: Column) -> Column:
    """The tokens of the turns from ``start`` to ``last``, and of the system turn if it lies before them."""
    system = F.col("system")
    retained = F.when(
        system < start, _get_turn(system)["through"] - _get_turn(system)["before"]
    ).otherwise(0)
    return _get_turn(last)["through"] - _get_turn(start)["before"] + retained


def _compute_window_spans(budget: WindowBudget) -> Column:
    """For each window of a chapter, the place at which its history starts and that of its first fresh turn."""

    def opened_at(fresh: Column) -> Column:
        def fits(start: Column) -> Column:
            history = _get_turn(fresh)["before"] - _get_turn(start)["before"]
            return (history <= budget.history_tokens) & (
                _count_window_tokens(start, fresh) <= budget.tokens
            )

        starts = F.filter(
            F.sequence(F.greatest(fresh - budget.history_turns, F.lit(0)), fresh), fits
        )
        return F.struct(
            F.coalesce(F.array_min(starts), fresh).alias("start"), fresh.alias("fresh")
        )

    def add(spans: Column, place: Column) -> Column:
        still_fits = (
            _count_window_tokens(F.try_element_at(spans, F.lit(-1))["start"], place)
            <= budget.tokens
        )
        return F.when(still_fits, spans).otherwise(
            F.concat(spans, F.array(opened_at(place)))
        )

    own_places = F.sequence("first_own", F.size("turns") - 1)
    return F.aggregate(
        own_places, F.array().cast("array<struct<start int, fresh int>>"), add
    )


def _render_window(span: Column, following: Column) -> Column:
    last = F.coalesce(following["fresh"], F.size("turns")) - 1
    retained = F.filter(F.array("system"), lambda system: system < span["start"])
    turns = F.transform(F.concat(retained, F.sequence(span["start"], last)), _get_turn)

    def mask(so_far: Column, turn: Column) -> Column:
        start = so_far["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        extended = F.concat(
            so_far["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(
            turn["is_target"] & (turn["place"] >= span["fresh"]), extended
        ).otherwise(so_far["spans"])
        return F.struct((end + len(_CLOSE)).alias("length"), spans.alias("spans"))

    nothing = F.struct(F.lit(0), F.array()).cast(
        "struct<length int, spans array<struct<start int, end int>>>"
    )
    written = F.transform(
        turns, lambda turn: F.concat(turn["header"], turn["body"], F.lit(_CLOSE))
    )
    return F.struct(
        F.array_join(written, "").alias("text"),
        F.aggregate(turns, nothing, mask)["spans"].alias("loss_spans"),
        (F.size(retained) + span["fresh"] - span["start"]).alias("n_repeated"),
        _count_window_tokens(span["start"], last).alias("n_tokens"),
    )
