"""Pack documents into sequences that each match the target source proportions, using deficit round-robin.

Each source is a queue of tokens. In every round a queue is credited with its quantum, a share of one window. It emits
as many whole tokens as its credit allows and carries the remainder into the next round as its deficit (Shreedhar and
Varghese, 1996). Emitted tokens fill consecutive windows, so only the last one needs padding. When a queue is exhausted,
its quantum is redistributed to the others.

Until then, a queue's cumulative credit after ``r`` rounds is ``r`` quanta. Each task can therefore compute the deficits
for the round in which its documents start, and the result equals a single sequential pass over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipeworks.functions.numbers import uniform_draw
from pipeworks.llm.batches import (
    Batches,
    to_binary_array,
    slice_by_bytes,
    get_bytes_and_offsets,
    rebatch_by_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
)
from pipeworks.llm.frames import literal_array, literal_table, stored
from pipeworks.llm.tokenizing import TokenEncoder
from pipeworks.operators.skew import join_key_metadata
from pipeworks.session import get_shuffle_partitions

# Credit is a fixed-point integer with this many units per token, which allows 10 ** 14 tokens per queue.
CREDIT_PER_TOKEN = 1 << 16
ID_TYPE = np.dtype("<u4")

_BLOCKS_PER_TASK = 16
_PIECE_COLUMNS = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Pieces(NamedTuple):
    """Parallel arrays of each piece's token span index, offset within that span, length and output position."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


class RoundRobinSchedule:
    """A precomputed schedule with one row of credits and quanta per phase. A phase ends when a queue is exhausted.

    The minimum quantum is one token, so a very small queue is exhausted early instead of being spread over all rounds.
    """

    def __init__(
        self, queue_tokens: Sequence[int], weights: Sequence[float], window: int
    ):
        self.queue_tokens = np.array(queue_tokens, np.int64)
        self.window = window
        required_credit = self.queue_tokens * CREDIT_PER_TOKEN
        first_rounds = [0]
        credits = [np.zeros_like(required_credit)]
        quanta = []
        while (is_active := credits[-1] < required_credit).any():
            active_weights = np.where(is_active, weights, 0.0)
            exact_quanta = (
                np.maximum(window * active_weights / active_weights.sum(), 1)
                * CREDIT_PER_TOKEN
            )
            quanta.append(np.rint(exact_quanta).astype(np.int64) * is_active)
            rounds = int(
                _ceil_div(
                    (required_credit - credits[-1])[is_active], quanta[-1][is_active]
                ).min()
            )
            first_rounds.append(first_rounds[-1] + rounds)
            credits.append(credits[-1] + rounds * quanta[-1])
        self._first_rounds = np.array(first_rounds)
        self._credits = np.array(credits)
        self._quanta = np.array([*quanta, np.zeros_like(required_credit)])

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before each round. Unused credit is its deficit."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        credit = (
            self._credits[phase]
            + (rounds - self._first_rounds[phase])[:, None] * self._quanta[phase]
        )
        return np.minimum(credit // CREDIT_PER_TOKEN, self.queue_tokens)

    def round_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the round that emits the token at each (queue, offset) pair."""
        required_credit = (offsets + 1) * CREDIT_PER_TOKEN
        phase = (self._credits[:, queues] < required_credit).sum(axis=0) - 1
        rounds = _ceil_div(
            required_credit - self._credits[phase, queues], self._quanta[phase, queues]
        )
        return self._first_rounds[phase] + rounds - 1

    def cut(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Pieces:
        """Split spans of queued tokens at round and window boundaries."""
        first_round = self.round_of(queues, starts)
        last_round = self.round_of(queues, starts + lengths - 1)
        span_ids = np.repeat(np.arange(len(queues)), last_round - first_round + 1)
        rounds = concat_ranges(first_round, last_round - first_round + 1)
        sent_before = self.sent_before(rounds)
        sent_after = self.sent_before(rounds + 1)
        queue_index = (np.arange(len(span_ids)), queues[span_ids])
        low = np.maximum(sent_before[queue_index], starts[span_ids])
        high = np.minimum(sent_after[queue_index], (starts + lengths)[span_ids])
        is_earlier_queue = np.arange(len(self.queue_tokens)) < queues[span_ids, None]
        output_starts = (
            np.where(is_earlier_queue, sent_after, sent_before).sum(axis=1)
            + low
            - sent_before[queue_index]
        )
        output_ends = output_starts + high - low

        n_windows = (output_ends - 1) // self.window - output_starts // self.window + 1
        segment_ids = np.repeat(np.arange(len(span_ids)), n_windows)
        windows = concat_ranges(output_starts // self.window, n_windows)
        position = np.maximum(output_starts[segment_ids], windows * self.window)
        length = (
            np.minimum(output_ends[segment_ids], (windows + 1) * self.window) - position
        )
        return Pieces(
            span_ids[segment_ids],
            (low - starts[span_ids] - output_starts)[segment_ids] + position,
            length,
            position,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    max_queues: int = 64,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: doc_id; source; start, its offset in the document; length; doc_tokens; sequence_id and
    offset, both contiguous from 0; and ids, as little-endian 32-bit integers. Each token belongs to exactly one piece.

    Without ``weights``, a source's target is its share of all tokens, so every window has the same mixture. With
    ``weights``, unlisted sources default to 1. The ``max_queues`` largest sources each get a queue, and the rest share
    one overflow queue. Each queue is ordered by hash and split into a number of blocks proportional to its size, so it
    can be processed in parallel.

    A null or empty text produces only ``end_id``, and a long text spans as many windows as needed. Null is a valid id
    and source. Duplicate rows are treated as separate documents; consecutive duplicates, such as the copies in a
    mixture, are spread across their queue. Other columns are ignored, and an empty table produces no pieces.
    """
    if window < 1 or max_queues < 1 or min((weights or {}).values(), default=1) <= 0:
        raise ValueError(
            "The window, the number of queues and all weights must be positive"
        )
    limit_arrow_batch_size(docs.sparkSession)
    encoder = TokenEncoder(docs.sparkSession, tokenizer_path, end_id)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.col(text),
    )
    encoded = stored(
        _tokenize_documents(rows.toDF("doc_id", "source", "text"), encoder)
    )

    sources_by_size = (
        encoded.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .orderBy(F.desc("tokens"), "source")
    )
    source_tokens = dict(sources_by_size.limit(max_queues).collect())
    queue_tokens = [
        *source_tokens.values(),
        (encoded.agg(F.sum("doc_tokens")).first()[0] or 0)
        - sum(source_tokens.values()),
    ]
    queue_weights = (
        queue_tokens
        if weights is None
        else [*(weights.get(name, 1) for name in source_tokens), 1]
    )
    schedule = RoundRobinSchedule(queue_tokens, queue_weights, window)

    records = [
        {"source": name, "queue": queue} for queue, name in enumerate(source_tokens)
    ]
    queue_lookup = F.broadcast(
        literal_table(docs.sparkSession, records, "source string, queue int")
    )
    queued = join_key_metadata(encoded, queue_lookup, ["source"]).fillna(
        len(source_tokens), ["queue"]
    )
    return _split_into_pieces(
        _with_queue_end_offset(queued, queue_tokens), schedule, encoder.dtype
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, ids padded to ``window``, n_tokens and each piece's start offset."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        window * ID_TYPE.itemsize,
        F.lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def _tokenize_documents(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        previous_hash, copy_index = None, 0
        for batch in rebatch_by_bytes(batches, "text"):
            copy_indices = []
            for doc_hash in batch["identity"].to_pylist():
                previous_hash, copy_index = doc_hash, (
                    copy_index + 1 if doc_hash == previous_hash else 0
                )
                copy_indices.append(copy_index)
            result = batch.drop_columns("text").append_column(
                "copy", pa.array(copy_indices, pa.int64())
            )
            yield result.append_column(
                "ids", encoder.token_ids(batch["text"].fill_null(""))
            )

    docs = docs.withColumn("identity", F.xxhash64("doc_id", "text"))
    encoded = docs.mapInArrow(
        encode, _extend_schema(docs.drop("text"), "copy bigint, ids binary")
    )
    return encoded.select(
        "doc_id",
        "source",
        "ids",
        (F.length("ids") / encoder.dtype.itemsize).cast("bigint").alias("doc_tokens"),
        uniform_draw(0, "identity", "copy").alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )


def _with_queue_end_offset(queued: DataFrame, queue_tokens: Sequence[int]) -> DataFrame:
    """Add ``queue_end``, the queue's cumulative token count at the end of each document.

    ``draw`` is uniformly distributed, so equal-width ranges split a queue into evenly sized blocks. There are a few
    blocks per task and at least one per queue, which bounds the size of the broadcast table of block totals.
    """
    target_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(queued.sparkSession)
    total_tokens = max(sum(queue_tokens), 1)
    n_blocks = F.get(
        literal_array(
            [tokens * target_blocks // total_tokens + 1 for tokens in queue_tokens],
            "int",
        ),
        "queue",
    )
    rows = queued.withColumn("block", F.floor(F.col("draw") * n_blocks))
    block_totals = rows.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    block_offset = F.sum("tokens").over(
        Window.partitionBy("queue").orderBy("block")
    ) - F.col("tokens")
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("queue", "block").orderBy("draw", "row")
    )
    rows = rows.join(
        F.broadcast(
            block_totals.select("queue", "block", block_offset.alias("earlier"))
        ),
        ["queue", "block"],
    )
    return rows.withColumn("queue_end", F.col("earlier") + running_total)


def _split_into_pieces(
    queued: DataFrame, schedule: RoundRobinSchedule, token_dtype: np.dtype
) -> DataFrame:
    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["ids"])
            ):
                queues, ends, lengths = (
                    chunk[name].to_numpy()
                    for name in ("queue", "queue_end", "doc_tokens")
                )
                pieces = schedule.cut(queues, ends - lengths, lengths)
                ids = (
                    get_bytes_and_offsets(chunk["ids"])[0]
                    .view(token_dtype)
                    .astype(ID_TYPE)
                )
                columns = {
                    "doc_id": chunk["doc_id"].take(pieces.owner),
                    "source": chunk["source"].take(pieces.owner),
                    "start": pieces.start,
                    "length": pieces.length,
                    "doc_tokens": lengths[pieces.owner],
                    "sequence_id": pieces.position // schedule.window,
                    "offset": pieces.position % schedule.window,
                    "ids": to_binary_array(ids, lengths_to_offsets(pieces.length)),
                }
                yield pa.record_batch(columns)

    return queued.mapInArrow(
        split_documents,
        _extend_schema(queued.select("doc_id", "source"), _PIECE_COLUMNS),
    )


def _extend_schema(df: DataFrame, extra_columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return -(-dividend // divisor)
