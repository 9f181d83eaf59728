"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema. Null and empty
texts pass the toxicity filter, are deduplicated against each other, and are left unchanged by the remaining stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.llm import jobs
from pipeworks.llm.frames import ROW, pack_columns, stored, unpack_columns
from pipeworks.llm.near_duplicates import drop_near_duplicates
from pipeworks.llm.pii import default_tagger
from pipeworks.llm.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return jobs.fit_on_training_folds(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the texts that changed."""
    redacted_df = default_tagger().redact(pack_columns(docs, text=F.col("text")))
    n_chars = F.when(F.col("text") != F.col(ROW)["text"], F.length("text")).otherwise(
        F.col(ROW)["n_chars"]
    )
    return unpack_columns(redacted_df.withColumn("n_chars", n_chars), "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document is dropped, kept once or repeated with the same id."""
    return jobs.plan_training_mix(docs).take(docs, jobs.MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks with token ids, packed into sequences that each contain the full source mixture."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
