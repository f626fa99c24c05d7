"""The store: Parquet tables that the jobs write, under one shared root, readable by name.

Every write goes into a folder of its own and counts from the moment it is committed, which adds one small
file to the table's commits. So readers see a write as a whole or not at all, a write that fails leaves the
table as it was, and replacing a table switches all readers at once to the new rows. A write that is repeated
under the same name, as after a restart, isn't stored twice. Folders of replaced rows stay until someone
removes them; nothing here deletes what an earlier run wrote.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "run string, at bigint, whole boolean"


class TableStore:
    """Tables written by the jobs, kept under ``root`` (a shared folder such as the checkpoint root)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _run_path(self, name: str, run_id: str) -> str:
        return f"{self.path(name)}/data/run={run_id}"

    def runs(self, name: str) -> list[str]:
        """The writes that make up the table now: the last one that replaced it and those appended since."""
        try:
            commits = self.spark.read.schema(_COMMITS).parquet(f"{self.path(name)}/commits").collect()
        except AnalysisException:
            return []
        begin = max((c["at"] for c in commits if c["whole"]), default=0)
        return [c["run"] for c in sorted(commits, key=lambda c: c["at"]) if c["at"] >= begin]

    def committed(self, name: str, run_id: str) -> bool:
        """Whether a write of this name was completed; looks at nothing else of the table."""
        try:
            return not self.spark.read.schema("at bigint").parquet(f"{self.path(name)}/commits/run={run_id}").isEmpty()
        except AnalysisException:
            return False

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All rows of a stored table; an empty frame of ``schema`` if nothing was written yet."""
        runs = self.runs(name)
        if not runs:
            if schema is None:
                raise FileNotFoundError(f"nothing is stored as {name}")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(*[self._run_path(name, run) for run in runs])
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def read_run(self, name: str, run_id: str) -> DataFrame:
        """The rows that one write stored."""
        return self.spark.read.parquet(self._run_path(name, run_id))

    def exists(self, name: str) -> bool:
        return bool(self.runs(name))

    def _write(self, df: DataFrame, name: str, run_id: str, whole: bool) -> DataFrame:
        if not self.committed(name, run_id):
            df.write.mode("overwrite").parquet(self._run_path(name, run_id))
            commit = self.spark.range(1).coalesce(1).select(F.lit(time.time_ns()).alias("at"), F.lit(whole).alias("whole"))
            commit.write.mode("overwrite").parquet(f"{self.path(name)}/commits/run={run_id}")
        return self.read_run(name, run_id)

    def replace(self, df: DataFrame, name: str, run_id: str | None = None) -> DataFrame:
        """Write ``df`` as the whole content of the table and return the stored rows.

        ``df`` may read the table that it replaces. Until the new rows are complete, readers get the old ones.
        """
        return self._write(df, name, run_id or uuid.uuid4().hex, True)

    def append(self, df: DataFrame, name: str, run_id: str | None = None) -> tuple[str, DataFrame]:
        """Add ``df`` to the table as one run, unless that run is there already; returns its id and its rows."""
        run_id = run_id or uuid.uuid4().hex
        return run_id, self._write(df, name, run_id, False)

    def publish(self, name: str, schema_name: str, table_name: str | None = None) -> str:
        """Let ``schema_name.table_name`` in the catalog name what the last ``replace`` stored; returns that name.

        A table that was published before is pointed to the new rows in one step.
        """
        qualified = f"{schema_name}.{table_name or name}"
        location = self._run_path(name, self.runs(name)[-1])
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(qualified)
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        return qualified
