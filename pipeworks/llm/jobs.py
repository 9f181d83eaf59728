"""Predefined jobs that each run one operator on a full table with production settings and return row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.llm.frames import stored
from pipeworks.llm.mixing import MixturePlan, cyclic_weights, plan_mixture, word_count
from pipeworks.llm.near_duplicates import find_duplicate_clusters
from pipeworks.llm.packing import pack_documents
from pipeworks.llm.pii import default_tagger
from pipeworks.llm.pii_patterns import KINDS
from pipeworks.llm.repeats import remove_repeated_substrings
from pipeworks.llm.sharding import assign_shards
from pipeworks.llm.tables import read_table
from pipeworks.llm.tokenizing import get_tokenizer_path
from pipeworks.llm.toxicity import ToxicityModel, fit_toxicity
from pipeworks.llm.vector_search import build_approximation_file

SHARDS = 8
NEIGHBOURS, QUERY_STRIDE = 10, 100
LABEL_FOLDS = 5
VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_PASSES = 2


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    tagged = default_tagger().with_spans(read_table(spark, data_dir, "documents"))
    return tagged.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(_text_as_utf8()).cast("bigint") + 1).alias("size"),
        F.crc32(_text_as_utf8()).alias("text_crc32"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        *docs.columns, balance_strategy, "shard", "slot", grown_shard
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the smallest document id in the cluster."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other vectors by inner product for every vector whose id is divisible by 100."""
    index = build_approximation_file(read_table(spark, data_dir, "embeddings"))
    return index.neighbours(F.col("id") % QUERY_STRIDE == 0, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one of the five label folds from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_on_training_folds(
        docs, read_table(spark, data_dir, "labels")
    ).with_score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences that preserve the corpus's source proportions."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    n_bytes = F.octet_length(_text_as_utf8()).cast("bigint")
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mixture of 150% of the corpus, with at most two passes per source."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stored(
        docs.select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            F.xxhash64("text").alias("hash"),
        )
    )
    mixture = plan_training_mix(
        doc_sizes, size=F.col("size"), identity=("doc_id", "hash")
    ).with_copies(doc_sizes, MIX_SHARE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def fit_on_training_folds(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def plan_training_mix(docs: DataFrame, **kwargs) -> MixturePlan:
    return plan_mixture(
        docs,
        cyclic_weights(MIX_WEIGHTS),
        [MIX_SHARE],
        max_passes=MIX_MAX_PASSES,
        **kwargs,
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs,
        get_tokenizer_path(VOCABULARY, tokenizer_dir),
        end_id=END_ID,
        window=SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)


def _text_as_utf8() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")
