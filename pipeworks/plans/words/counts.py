"""Streaming word counts and token aggregation with user-defined functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipeworks.functions.text import split_on_chars
from pipeworks.operators.custom import Combiner, reduce_by_key
from pipeworks.plans import job
from pipeworks.sources.keyed import KeyedTable
from pipeworks.sources.tables import read_table
from pipeworks.storage import checkpoint_to_parquet
from pipeworks.streaming.replay import drain
from pipeworks.streaming.runs import RunConfig
from pipeworks.streaming.sinks import overwrite_table, upsert_into
from pipeworks.streaming.sources import stream_table


def word_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["word"])


def start_word_count(
    texts: DataFrame, output: str, run: RunConfig, *, changes_only: bool = False
) -> StreamingQuery:
    """Count the words in a stream's ``text`` column, writing all counts or only the updated ones per micro-batch.

    Only spaces and line feeds are delimiters. Consecutive delimiters produce an empty token.
    """
    words = texts.select(
        F.explode(split_on_chars(F.col("text"), " ", "\n")).alias("word")
    )
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    table = word_table(texts.sparkSession, output)
    return (
        upsert_into(counts, table, run)
        if changes_only
        else overwrite_table(counts, table.versions, run)
    )


def aggregate_tokens(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    map_tokens: Callable[[pa.Array], Mapping[str, pa.Array]],
    combine: Combiner,
    keys: Sequence[str],
    schema: str,
) -> DataFrame:
    """Tokenize ``text``, map the tokens to the columns of ``schema``, reduce by key and add a grand total row.

    The grand total row has null keys. It is computed from the per-key results, so the input is scanned only once.
    """

    def map_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(dict(map_tokens(tokenize(batch["text"]))))

    per_key_df = checkpoint_to_parquet(
        reduce_by_key(
            texts.select("text"), keys, combine, flat_map=map_batch, schema=schema
        )
    )
    total_df = reduce_by_key(per_key_df.drop(*keys), [], combine)
    single_row_total_df = total_df.agg(
        *(F.first(column).alias(column) for column in total_df.columns)
    )
    return per_key_df.unionByName(single_row_total_df, allowMissingColumns=True)


@job
def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents and return the count of each word."""
    texts = stream_table(spark, data_dir, "documents")
    return word_table(
        spark, drain(partial(start_word_count, changes_only=True), texts)
    ).read()


@job
def word_length_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count, character count and lexicographically last word, per word length and overall."""

    def tokenize(texts: pa.Array) -> pa.Array:
        tokens = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ").flatten()
        return tokens.filter(pc.not_equal(tokens, ""))

    def compute_stats(tokens: pa.Array) -> dict[str, pa.Array]:
        # Most words in a batch are duplicates, and counting them up front is far cheaper than reducing them.
        words, counts = pc.value_counts(tokens).flatten()
        lengths = pc.utf8_length(words)
        return {
            "word_length": lengths.cast(pa.int32()),
            "n_words": counts,
            "n_chars": pc.multiply(lengths, counts),
            "last_word": words,
        }

    def combine(left: pa.Table, right: pa.Table) -> dict[str, pa.ChunkedArray]:
        return {
            "n_words": pc.add(left["n_words"], right["n_words"]),
            "n_chars": pc.add(left["n_chars"], right["n_chars"]),
            "last_word": pc.max_element_wise(left["last_word"], right["last_word"]),
        }

    texts = read_table(spark, data_dir, "documents")
    schema = "word_length int, n_words bigint, n_chars bigint, last_word string"
    return aggregate_tokens(
        texts, tokenize, compute_stats, combine, ["word_length"], schema
    ).fillna(0, ["n_words", "n_chars"])
