"""Running numpy code over Arrow batches of text within a bounded amount of memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import pipeworks

Batches = Iterator[pa.RecordBatch]

# The text that a Python worker handles at once, and what it may remember about words.
SLICE_BYTES, MEMO_BYTES = 3 << 20, 24 << 20

_SLICES_PER_BATCH = 3
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# This package's functions travel with the task, so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(pipeworks)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the size of Arrow batches has been chosen, keep them small for the rest of the session.

    By default one may hold 64 MB of text, and both the executor and its workers keep several copies outside the heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def text_function(
    function: Callable[[pa.Array], Sequence], result_type: str
) -> Callable[[Column | str], Column]:
    """Make a column function of one that takes an array of texts, none null, and returns a value for each."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def in_slices(texts):
        parts = (function(texts[part].fill_null("")) for part in slice_by_bytes(texts))
        return pa.concat_arrays(
            [pa.array(part, arrow_type) for part in parts] or [pa.array([], arrow_type)]
        )

    in_slices.__name__ = getattr(function, "__name__", "text_function")
    return F.arrow_udf(in_slices, result_type)


def slice_by_bytes(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array of texts into runs of about ``size`` bytes. No text is cut, however long it is.

    A worker serves many tasks, so after the last run the memory that it has freed is handed back to the system.
    """
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size, prepend=-1))
    yield from (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(values)])
    )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_by_bytes(batches: Batches, column: str) -> Batches:
    """Recut batches into runs of several slices' worth of ``column``, which share each pass through a memo."""
    for batch in map(pa.concat_batches, batched(batches, _SLICES_PER_BATCH)):
        yield from (
            batch[rows]
            for rows in slice_by_bytes(
                batch[column], (_SLICES_PER_BATCH + 1) * SLICE_BYTES
            )
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some runs laid end to end starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array laid end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The elements of ``data`` between neighbouring offsets, as one binary value each."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers, by the golden-ratio multiplier."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


class WorkerCache:
    """Remembers a costly function from words to bytes for as long as a Python worker lives, within a bounded size.

    Entries are held as Arrow arrays, the most recently used first. A lookup goes through all of them, so it pays to ask
    for many words at once.
    """

    def __init__(self, spark: SparkSession):
        # A worker keeps its copy of a broadcast value from one task to the next.
        nothing = pa.array([], pa.binary())
        self._state = spark.sparkContext.broadcast(
            SimpleNamespace(words=nothing, values=nothing)
        )

    def lookup(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        state = self._state.value
        keys = words.cast(pa.binary())
        asked_at = pc.index_in(state.words, keys).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked_at[asked_at >= 0]] = np.flatnonzero(asked_at >= 0)
        missing = np.flatnonzero(places < 0)
        places[missing] = len(state.values) + np.arange(len(missing))
        values = pa.concat_arrays([state.values, compute(words.take(missing))]).take(
            places
        )

        unused = np.flatnonzero(asked_at < 0)
        sizes = sum(
            pc.binary_length(part).to_numpy()[unused] + 4
            for part in (state.words, state.values)
        )
        kept = unused[np.cumsum(sizes) <= MEMO_BYTES - keys.nbytes - values.nbytes]
        state.words = pa.concat_arrays([keys, state.words.take(kept)])
        state.values = pa.concat_arrays([values, state.values.take(kept)])
        return values
