"""Exact substring deduplication of a corpus (Lee et al., 2022) using a partitioned suffix array.

Equal windows always have the same anchor (see ``suffix_buckets``), so the suffix array splits into one independent
partition per anchor:

1. Split texts into segments and shuffle only their hashes. An anchor that occurs once cannot be part of a duplicate.
2. Deduplicate the remaining segments, keeping their occurrence counts, and fetch the bytes of each.
3. Sort each anchor's suffixes within one task by bucket-pointer refinement, and compare adjacent suffixes.
4. Handle skewed anchors separately. An anchor with too many distinct segments, such as the edge of common boilerplate,
   is not sent to a single task. Its segments are processed recursively with longer anchors, which split them further;
   an anchor as long as the window has only one distinct segment.

Anchors and segments are identified by two 64-bit hashes. All other comparisons use the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pipeworks.llm.batches import (
    Batches,
    to_binary_array,
    slice_by_bytes,
    get_bytes_and_offsets,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from pipeworks.llm.frames import (
    ROW,
    ROW_KEY,
    ScratchDirectory,
    pack_columns,
    row_key,
    stored,
    unpack_columns,
)
from pipeworks.llm.suffix_buckets import split_into_segments, find_repeated_windows

# Target bytes per suffix sort; a single large anchor may exceed it. Sorting takes about 80 times as much memory.
SORT_BYTES = 1 << 18
# Each pass divides the gap between the anchor length and the window length by this factor.
_NARROWING = 12

_TEXT = list(ROW_KEY)
_SEGMENT = ["anchor", "digest"]


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    window: int = 200,
    max_variants: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once, within or across texts.

    Adds ``removed``, the maximal removed byte ranges as ``start`` and exclusive ``end``, and ``kept``, the remaining
    bytes; a range may split a multi-byte character. Existing columns with these names are replaced. All occurrences are
    removed, including overlapping ones, and matches never cross text boundaries. ``max_variants`` limits the distinct
    segments per anchor that one task sorts; it does not affect the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Duplicate rows match each other,
    so the text is removed from both. IDs may be null or non-unique, and empty input returns an empty DataFrame.
    """
    if not 1 <= window <= 1 << 14 or max_variants < 1:
        raise ValueError(
            "The window must have 1 to 16,384 bytes, and max_variants must be positive"
        )
    limit_arrow_batch_size(docs.sparkSession)
    packed_df = pack_columns(docs, **row_key(doc_id, text))
    text_bytes = F.coalesce(F.col(ROW)[text].cast("binary"), F.lit(b""))
    texts = packed_df.select(
        *_TEXT, text_bytes.alias("data"), F.lit(1).cast("bigint").alias("copies")
    )
    with ScratchDirectory(docs.sparkSession, "repeats") as scratch:
        runs_df = _find_repeated_runs(
            scratch, texts, window, max(window // 3, 1), max_variants
        )
        span_col = F.struct(
            F.col("first").alias("start"), (F.col("last") + window).alias("end")
        )
        spans_df = stored(
            runs_df.groupBy(*_TEXT).agg(F.collect_set(span_col).alias("covers"))
        )
    result_col = F.arrow_udf(
        _remove_spans, "removed array<struct<start int, end int>>, kept binary"
    )(text_bytes, "covers")
    result_df = (
        packed_df.join(spans_df, _TEXT, "left")
        .select(ROW, result_col.alias("cut"))
        .select(ROW, "cut.*")
    )
    return unpack_columns(result_df, "removed", "kept")


def _find_repeated_runs(
    scratch: ScratchDirectory,
    texts: DataFrame,
    window: int,
    anchor_length: int,
    max_variants: int,
) -> DataFrame:
    """Return each text's runs of repeated-window start offsets, as inclusive ``first`` to ``last`` ranges."""
    hashed_df = scratch.store(_hash_segments(texts, window, anchor_length))
    repeated_anchors_df = (
        hashed_df.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    # Materialise aggregates first: Spark can only split a skewed join if neither side is an aggregate on the join key.
    occurrences_df = scratch.store(
        hashed_df.join(scratch.store(repeated_anchors_df), "anchor", "semi")
    )
    segments_df = scratch.store(
        _fetch_bytes(
            _deduplicate_segments(scratch, occurrences_df, max_variants), texts
        )
    )

    runs_df = scratch.store(
        _sort_and_compare(segments_df.filter(~F.col("crowded")), window)
    )
    skewed_df = segments_df.filter("crowded").select(*_SEGMENT, "data", "copies")
    if not skewed_df.isEmpty():
        next_anchor_length = window - (window - anchor_length) // _NARROWING
        # Different windows can collide on the anchor hash, so the limit is disabled on the last pass.
        limit = max_variants if next_anchor_length < window else np.iinfo(np.int64).max
        skewed_runs_df = _find_repeated_runs(
            scratch, skewed_df.toDF(*texts.columns), window, next_anchor_length, limit
        )
        runs_df = runs_df.unionByName(skewed_runs_df.toDF(*runs_df.columns))
    text_offset_cols = [
        (F.col("start") + F.col(name)).alias(name) for name in ("first", "last")
    ]
    return occurrences_df.join(runs_df, _SEGMENT).select(*_TEXT, *text_offset_cols)


def _hash_segments(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    def hash_slices(data: bytes, starts: np.ndarray, lengths) -> np.ndarray:
        slices = map(
            data.__getitem__, map(slice, starts.tolist(), (starts + lengths).tolist())
        )
        return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts)).view(
            np.int64
        )

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_bytes(batch["data"])):
                data, offsets = get_bytes_and_offsets(chunk["data"])
                segments, raw_bytes = (
                    split_into_segments(data, offsets, window, anchor_length),
                    data.tobytes(),
                )
                lengths = segments.windows + window - 1
                columns = {
                    name: chunk[name].take(segments.owner)
                    for name in (*_TEXT, "copies")
                } | {
                    "anchor": hash_slices(
                        raw_bytes,
                        segments.start + segments.anchor_offset,
                        anchor_length,
                    ),
                    "digest": hash_slices(raw_bytes, segments.start, lengths),
                    "start": (segments.start - offsets[segments.owner]).astype(
                        np.int32
                    ),
                    "length": lengths.astype(np.int32),
                    "anchor_offset": segments.anchor_offset.astype(np.int32),
                }
                yield pa.record_batch(columns)

    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*_TEXT, "copies", *_SEGMENT)
    )
    return texts.mapInArrow(
        segment_batches, f"{bigint_fields}, start int, length int, anchor_offset int"
    )


def _deduplicate_segments(
    scratch: ScratchDirectory, occurrences_df: DataFrame, max_variants: int
) -> DataFrame:
    """Return one occurrence of each distinct segment, grouped by source text."""
    representative = F.min(F.struct(*_TEXT, "start", "length", "anchor_offset")).alias(
        "example"
    )
    distinct_df = scratch.store(
        occurrences_df.groupBy(*_SEGMENT).agg(
            representative, F.sum("copies").alias("copies")
        )
    )
    skewed_anchors_df = (
        distinct_df.groupBy("anchor")
        .agg((F.count("*") > max_variants).alias("crowded"))
        .filter("crowded")
    )
    flagged_df = (
        distinct_df.join(scratch.store(skewed_anchors_df), "anchor", "left")
        .fillna(False, ["crowded"])
        .select("*", "example.*")
    )
    segment_ref = F.struct(
        "start", "length", *_SEGMENT, "anchor_offset", "copies", "crowded"
    )
    return flagged_df.groupBy(*_TEXT).agg(
        F.sort_array(F.collect_list(segment_ref)).alias("wanted")
    )


def _fetch_bytes(segment_refs_df: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_segments(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_bytes(batch["data"])):
                data, offsets = get_bytes_and_offsets(chunk["data"])
                segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
                starts = (
                    np.repeat(offsets[:-1], chunk["wanted"].value_lengths())
                    + segments["start"].to_numpy()
                )
                bounds = map(
                    slice,
                    starts.tolist(),
                    (starts + segments["length"].to_numpy()).tolist(),
                )
                segment_bytes = pa.array(
                    list(map(data.tobytes().__getitem__, bounds)), pa.binary()
                )
                yield segments.drop_columns(["start", "length"]).append_column(
                    "data", segment_bytes
                )

    source_df = (
        texts.dropDuplicates(_TEXT)
        .join(segment_refs_df, _TEXT)
        .select("data", "wanted")
    )
    schema = "anchor bigint, digest bigint, anchor_offset int, copies bigint, crowded boolean, data binary"
    return source_df.mapInArrow(extract_segments, schema)


def _sort_and_compare(segments_df: DataFrame, window: int) -> DataFrame:
    def find_runs(batches: Batches) -> Batches:
        for chunk in _rebatch_by_anchor(batches):
            anchors, anchor_offsets, copies = (
                chunk[name].to_numpy() for name in ("anchor", "anchor_offset", "copies")
            )
            group_ids = lengths_to_offsets(anchors[1:] != anchors[:-1])
            segment_indices, first, last = find_repeated_windows(
                *get_bytes_and_offsets(chunk["data"]),
                group_ids,
                window - anchor_offsets,
                copies,
                window,
            )
            runs = {"first": first.astype(np.int32), "last": last.astype(np.int32)}
            yield pa.record_batch(
                {name: chunk[name].take(segment_indices) for name in _SEGMENT} | runs
            )

    partitioned_df = (
        segments_df.drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    )
    return partitioned_df.mapInArrow(
        find_runs, "anchor bigint, digest bigint, first int, last int"
    )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor into chunks of about ``SORT_BYTES``, keeping each anchor's rows together."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        group_starts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(buffer["data"]).to_numpy())[
                group_starts
            ]
            // SORT_BYTES
        )
        start = 0
        for end in group_starts[np.diff(chunk_ids, prepend=0) > 0].tolist():
            yield buffer[start:end]
            start = end
        buffer = buffer[start:]
    if buffer:
        yield buffer


def _remove_spans(texts, covers):
    removed, kept = [], []
    for rows in slice_by_bytes(texts):
        data, offsets = get_bytes_and_offsets(texts[rows])
        doc_indices, starts, ends = _merge_intervals(covers[rows], offsets)
        list_offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(offsets) - 1)
        )
        bounds = [
            (bound - offsets[doc_indices]).astype(np.int32) for bound in (starts, ends)
        ]
        removed.append(
            pa.ListArray.from_arrays(
                list_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
            )
        )

        run_lengths = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        kept.append(
            to_binary_array(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[list_offsets],
            )
        )
    return pa.StructArray.from_arrays(
        [pa.concat_arrays(removed), pa.concat_arrays(kept)], ["removed", "kept"]
    )


def _merge_intervals(
    covers: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each text. Returned offsets index into the concatenated texts."""
    doc_indices = np.repeat(np.arange(len(covers)), covers.value_lengths().fill_null(0))
    intervals = covers.flatten()
    starts, ends = (
        np.sort(offsets[doc_indices] + intervals.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_group_start = np.ones(len(doc_indices), bool)
    is_group_start[1:] = (starts[1:] > ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return (
        doc_indices[is_group_start],
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
    )
