"""Reproducible random samples and splits of employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipeworks.operators.sampling import random_split, sample_exactly, sample_fraction
from pipeworks.operators.sets import labelled_union
from pipeworks.plans import job
from pipeworks.sources.files import write_split_by_label
from pipeworks.sources.tables import read_table
from pipeworks.storage import new_work_path

SEED = 1
FRACTION, SIZE, SPLIT_WEIGHTS = 0.6, 5, (0.2, 0.8)

_REPLACEMENT_MODES = {"without": False, "with": True}


@job
def staff_fraction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 60% of employees, with and without replacement."""
    staff = _read_employees(spark, data_dir)
    samples = {
        method: sample_fraction(staff, ["id"], FRACTION, SEED, replace=replace)
        for method, replace in _REPLACEMENT_MODES.items()
    }
    return labelled_union("method", samples)


@job
def staff_fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly five employees, with and without replacement."""
    staff = _read_employees(spark, data_dir)
    samples = {
        method: sample_exactly(staff, ["id"], SIZE, SEED, replace=replace)
        for method, replace in _REPLACEMENT_MODES.items()
    }
    return labelled_union("method", samples).select("method", "draw_no", *staff.columns)


@job
def staff_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split employees 20/80, write each split separately, and return both."""
    split_df = random_split(
        _read_employees(spark, data_dir), ["id"], SPLIT_WEIGHTS, SEED
    )
    return write_split_by_label(
        split_df, new_work_path(spark, "staff_split"), "split_no"
    )


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff").select("id", "name", "salary")
