"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per key value, for tables whose rows repeated under one key are identical copies.

    Because copies are identical, the distinct rows of a projection that includes the key are exactly
    one row per key. Every kept column is then a grouping column, so Catalyst pushes filters written
    after this call below the de-duplication and into the Parquet scan, and only the requested columns
    are shuffled. The de-duplication aggregates partially in each task before its shuffle, so even an id
    repeated an enormous number of times reaches the shuffle as one row per task.
    """
    cols = [key, *[c for c in columns if c != key]] if columns else df.columns
    return df.select(*cols).distinct()


def with_known_flag(df: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: true when ``fk`` is null or names a parent row, false for an orphan.

    Parent keys are de-duplicated first, so the left join never multiplies rows. The planner broadcasts
    the parent when its measured size allows and otherwise uses a sort-merge join, whose skewed
    partitions adaptive execution splits.
    """
    keys = parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    joined = df.join(keys, df[fk] == keys["_parent_key"], "left")
    return joined.withColumn(flag, F.col(fk).isNull() | F.col("_parent_key").isNotNull()).drop("_parent_key")


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
