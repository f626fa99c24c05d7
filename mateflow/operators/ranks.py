"""Global order positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead, rows are range
partitioned on the order (the range partitioner samples the keys, so even a key holding a third of the
rows is split by the tie-breaking columns), each partition numbers its rows locally with
``monotonically_increasing_id`` (partition index in the high bits, row index in the low bits), and a
table of per-partition counts, one row per partition, gives each partition its offset.

The numbered rows are checkpointed to the shared checkpoint folder before the counts are taken: a
re-run of the range sampling could place boundaries differently, and the checkpoint pins one layout
(and cuts the lineage, so a lost executor does not force a re-sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mateflow.session import checkpoint_root

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index within a partition in the low 33 bits


def ordered_positions(df: DataFrame, order: list[str | Column], position: str = "position",
                      start: int | Column = 1) -> DataFrame:
    """Add ``position``: consecutive numbers from ``start`` in the total order ``order``.

    ``order`` must be a total order (end with a unique column) for positions to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOW_BITS))
              .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so broadcasting it is safe at any scale.
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_offset"))
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(position, (F.col("_offset") + F.col("_local")).cast("bigint") + first)
            .drop("_part", "_local", "_offset"))


def assign_ids(df: DataFrame, order: list[str | Column], id_col: str, after: int | Column = 0) -> DataFrame:
    """Give rows consecutive ids ``after + 1, after + 2, ...`` in the order ``order``."""
    base = after if isinstance(after, Column) else F.lit(after)
    return ordered_positions(df, order, id_col, start=base + 1)


def _by_value(df: DataFrame, group: str, value: str, tiebreak: str | None) -> DataFrame:
    """The rows with a value, numbered in (group, value, tiebreak) order, and stored."""
    cols = [group, value] + ([tiebreak] if tiebreak else [])
    order = [F.col(group).asc_nulls_first(), F.col(value).asc()] + ([F.col(tiebreak).asc()] if tiebreak else [])
    return ordered_positions(df.select(*cols).where(F.col(value).isNotNull()), order, "_pos")


def _middle(ranked: DataFrame, group: str, value: str) -> DataFrame:
    stats = ranked.groupBy(group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    middle = stats.select(group, F.explode(F.array_distinct(F.array(
        F.col("_start") + F.floor((F.col("_n") - 1) / 2).cast("bigint"),
        F.col("_start") + F.floor(F.col("_n") / 2).cast("bigint")))).alias("_pos"))
    return (ranked.join(middle.drop(group), "_pos", "left_semi")
            .groupBy(group).agg(F.avg(value).alias("median")))


def exact_median_by_group(df: DataFrame, group: str, value: str, tiebreak: str | None = None) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for an even count).

    Values are ranked globally in (group, value, tiebreak) order; per group only the first position and
    the count are aggregated, and the one or two middle rows are fetched by position. ``tiebreak`` should
    be a unique column (an id): it makes the order total, so the range partitioner can split even a value
    repeated a very large number of times. No group is ever gathered in one task, however large it is.
    """
    return _middle(_by_value(df, group, value, tiebreak), group, value)


def with_group_median(df: DataFrame, group: str, value: str, tiebreak: str) -> DataFrame:
    """``group``, ``value`` and ``tiebreak`` of all rows with a value, and the exact ``median`` of their group.

    Works like ``exact_median_by_group`` and returns the rows that it stored, so ``df`` is computed once.
    """
    ranked = _by_value(df, group, value, tiebreak)
    medians = _middle(ranked, group, value).withColumnRenamed(group, "_group")
    return ranked.join(medians, F.col(group).eqNullSafe(F.col("_group"))).drop("_pos", "_group")


def ranked_within(df: DataFrame, group: str, value: str, width: int) -> DataFrame:
    """Add ``rank``: 1 + the rows of the same ``group`` with a strictly larger whole-number ``value``; nulls come last.

    This is ``rank()`` over the group, shared out over many tasks: rows are ranked among those of the same
    ``width`` values, and the rows in higher intervals, counted per interval, are added.
    """
    rows = df.withColumn("_interval", F.floor(F.col(value) / width))
    among = Window.partitionBy(group, "_interval").orderBy(F.col(value).desc_nulls_last())
    higher = (Window.partitionBy("_group").orderBy(F.col("_of").desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    above = (rows.groupBy(F.col(group).alias("_group"), F.col("_interval").alias("_of")).agg(F.count("*").alias("_n"))
             .select("_group", "_of", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above")))
    return (rows.withColumn("rank", F.rank().over(among))
            .join(above, F.col(group).eqNullSafe(F.col("_group")) & F.col("_interval").eqNullSafe(F.col("_of")))
            .withColumn("rank", (F.col("rank") + F.col("_above")).cast("int"))
            .drop("_interval", "_group", "_of", "_above"))
