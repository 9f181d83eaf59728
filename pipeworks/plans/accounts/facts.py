"""A star schema of operations, where each fact references its holder's point-in-time version by surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipeworks.functions.times import utc_date
from pipeworks.operators.joins import lookup_join
from pipeworks.operators.sets import count_sides
from pipeworks.operators.windows import SplitWindow
from pipeworks.plans import job
from pipeworks.sources.tables import read_table
from pipeworks.sources.versioned import VersionedTable
from pipeworks.storage import staged, new_work_path

_VERSION_KEY = ["id", "s_dt"]


class ReferentialIntegrityError(ValueError):
    """Raised when a fact's foreign key is missing from the dimension or matches more than one row."""


def load_dimension(persons: DataFrame, dimension: VersionedTable) -> None:
    """Upsert person versions, assigning a surrogate ``person_key`` to new ones. Existing versions keep their key."""
    new_rows = persons
    existing_rows = None
    max_key = 0
    if dimension.newest():
        target = dimension.read()
        updated = persons.join(target.select(*_VERSION_KEY, "person_key"), _VERSION_KEY)
        new_rows = persons.join(target, _VERSION_KEY, "anti")
        existing_rows = updated.unionByName(target.join(persons, _VERSION_KEY, "anti"))
        max_key = target.agg(F.max("person_key")).first()[0] or 0
    inserts = SplitWindow(new_rows, [], _VERSION_KEY).row_number("person_key").result()
    inserts = inserts.withColumn("person_key", F.col("person_key") + max_key)
    dimension.overwrite(
        inserts if existing_rows is None else existing_rows.unionByName(inserts)
    )


def load_facts(
    operations: DataFrame, dimension: VersionedTable, fact_table: VersionedTable
) -> None:
    """Append new operations, each with the key of the holder version valid on its UTC date, or null if there is none.

    If several versions match, the latest is used. Nothing is appended unless each non-null key matches exactly one
    dimension row.
    """
    operations = operations.select("op_id", "holder_id", "amount", "op_time")
    new_ops = operations.dropDuplicates(["op_id"])
    if fact_table.newest():
        new_ops = new_ops.join(fact_table.read(), "op_id", "anti")
    holder_versions = dimension.read().groupBy(F.col("id").alias("holder_id"))
    holder_versions = holder_versions.agg(
        F.collect_list(F.struct("s_dt", "e_dt", "person_key")).alias("versions")
    )

    op_date = utc_date(F.col("op_time"))
    matches = F.filter(
        "versions",
        lambda version: (version["s_dt"] <= op_date) & (op_date < version["e_dt"]),
    )
    joined = lookup_join(new_ops, holder_versions, ["holder_id"], measure=operations)
    with staged(
        joined.select(
            *operations.columns, F.array_max(matches)["person_key"].alias("person_key")
        )
    ) as facts:
        check_referential_integrity(facts, dimension.read())
        fact_table.append(facts)


def check_referential_integrity(facts: DataFrame, dimension: DataFrame) -> None:
    key_counts = count_sides(
        facts.select("person_key").dropna(), dimension.select("person_key")
    )
    if invalid := key_counts.filter("n_left > 0 AND n_right != 1").first():
        raise ReferentialIntegrityError(
            f"The dimension has {invalid.n_right} rows with the key {invalid.person_key}"
        )


@job
def account_ops_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimension and fact tables, and return each fact joined to its holder version by surrogate key."""
    output_dir = new_work_path(spark, "operations_star")
    dimension, fact_table = (
        VersionedTable(spark, f"{output_dir}/{name}")
        for name in ("persons", "operations")
    )
    load_dimension(read_table(spark, data_dir, "person_dim"), dimension)
    load_facts(read_table(spark, data_dir, "account_ops"), dimension, fact_table)
    return lookup_join(
        fact_table.read(),
        dimension.read().select("person_key", "s_dt", "name", "city"),
        ["person_key"],
    )
