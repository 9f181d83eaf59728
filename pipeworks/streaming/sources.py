"""File-based streaming sources."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pipeworks import storage
from pipeworks.session import core_count
from pipeworks.sources.files import resolve_provider, read_files
from pipeworks.sources.tables import SCHEMAS, table_path
from pipeworks.streaming.runs import RunConfig, QueryStarter

# Limit the batch size when processing a backlog, so a failure loses at most this much work per core.
BATCH_BYTES_PER_CORE = 512 << 20
# By default Spark silently ignores a new file whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Stream files as they arrive in a directory. If ``schema`` is omitted, infer it from the existing files."""
    if schema is None:
        schema = read_files(spark, path, file_format, **options).schema
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", core_count(spark) * BATCH_BYTES_PER_CORE
        )
    options.setdefault("maxFileAge", _MAX_FILE_AGE)
    return spark.readStream.load(path, resolve_provider(file_format), schema, **options)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream one of the standard tables directly from ``data_dir``."""
    if not storage.exists(spark, table_path(data_dir, table_name)):
        raise FileNotFoundError(table_path(data_dir, table_name))
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return stream_files(
        spark, table_path(data_dir, f"{{{table_name}}}"), schema=SCHEMAS[table_name]
    )


def start_on_landing_folder(
    start: QueryStarter,
    spark: SparkSession,
    output: str,
    run: RunConfig,
    *,
    source: str,
    archive: str | None = None,
) -> StreamingQuery:
    """Start a job on text files arriving in ``source``, one line per ``value``. Move processed files to ``archive``.

    Spark archives a batch's files only when the next batch starts. An ``availableNow`` run would leave its last files
    unarchived, so this function waits for it to finish and then moves the files that were present at startup.
    """

    def start_query(**options) -> StreamingQuery:
        return start(
            stream_files(
                spark, source, "text", "value string", lineSep="\n", **options
            ),
            output,
            run,
        )

    if not archive:
        return start_query()
    if run.interval:
        return start_query(cleanSource="archive", sourceArchiveDir=archive)

    pending_files = [unquote(file) for file in spark.read.text(source).inputFiles()]
    query = start_query()
    query.awaitTermination()
    storage.make_folder(spark, archive)
    for file in pending_files:
        storage.move(spark, file, f"{archive}/{file.rpartition('/')[2]}")
    return query
