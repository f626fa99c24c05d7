"""The farm's tables as they are now: the tables that came in, and the rows that jobs have added to them.

A ``FarmTables`` can be given to any report in place of a folder of tables. Loads, streams and repairs that add
to the same farm share one harvests table, one audit log and so on, and number their rows without collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mateflow.operators.ranks import assign_ids
from mateflow.session import checkpoint_root
from mateflow.sources.schemas import SCHEMAS, TABLE_KEYS
from mateflow.sources.store import TableStore
from mateflow.sources.tables import load_table

_RANGES = T.StructType([T.StructField("taken_by", T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])


class FarmTables:
    """The tables in the folder ``tables_dir`` together with the rows added to them in ``store``."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore):
        self.spark, self.tables_dir, self.store = spark, tables_dir, store

    def read(self, table: str) -> DataFrame:
        return load_table(self.spark, self.tables_dir, table).unionByName(self.added(table))

    def added(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Only the rows that jobs added; a wider ``schema`` also gives the line or note that each came from."""
        return self.store.read(table, schema or SCHEMAS[table])

    def largest_id(self, table: str) -> int:
        """The largest id in the tables that came in, 0 if there is none."""
        return load_table(self.spark, self.tables_dir, table).agg(F.max(TABLE_KEYS[table])).first()[0] or 0

    def reserve_ids(self, table: str, run_id: str, n: int, above: int) -> int:
        """Reserve ``n`` consecutive ids for a run, larger than ``above`` and all ids reserved before.

        Returns the number before the first of them. The same run gets the same ids when it is repeated. Two
        runs that reserve at the same moment may write down overlapping ranges; whoever sees that takes new ones.
        """
        ranges = lambda: {r["taken_by"]: (r["first"], r["last"]) for r in self.store.read(f"{table}_ids", _RANGES).collect()}
        attempt = 0
        while True:
            name = f"{run_id}-{attempt}"
            taken = ranges()
            if name not in taken:
                first = max([above, *(last for _, last in taken.values())]) + 1
                row = self.spark.range(1).coalesce(1).select(F.lit(name).alias("taken_by"), F.lit(first).cast("bigint").alias("first"),
                                                            F.lit(first + n - 1).cast("bigint").alias("last"))
                self.store.append(row, f"{table}_ids", name)
                taken = ranges()
            first, last = taken.pop(name)
            if all(last < low or high < first for low, high in taken.values()):
                return first - 1
            attempt += 1

    def add(self, table: str, rows: DataFrame, came_from: str, order: list[str | Column], run_id: str | None = None,
            above: int | None = None) -> DataFrame:
        """Number ``rows`` in ``order``, add them to the table and return them.

        ``came_from`` is the unique column that tells the rows apart before they have ids. Unless ``run_id`` names
        the run, the rows themselves do, so a load that is repeated after a stop gives them the same ids.
        """
        checkpoint_root(self.spark)
        rows = rows.checkpoint()
        n, mix = rows.agg(F.count("*"), F.bit_xor(F.xxhash64(came_from))).first()
        if not n:
            return self.spark.createDataFrame([], rows.schema).withColumn(TABLE_KEYS[table], F.lit(None).cast("bigint"))
        run_id = run_id or f"{came_from}-{n}-{mix & (1 << 64) - 1:016x}"
        after = self.reserve_ids(table, run_id, n, self.largest_id(table) if above is None else above)
        return self.store.append(assign_ids(rows, order, TABLE_KEYS[table], after), table, run_id)[1]
