"""Typed scans of the farm tables, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mateflow.sources.schemas import SCHEMAS


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, tables_dir, table: str) -> DataFrame:
    """Scan one table with its declared schema. Filters and projections applied later reach the scan.

    ``tables_dir`` is a folder of tables or a ``FarmTables``, which also holds the rows that jobs added.
    """
    if not isinstance(tables_dir, str):
        return tables_dir.read(table)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(tables_dir, table))


def load_tables(spark: SparkSession, tables_dir: str, *tables: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, t) for t in tables]


def read_stream(spark: SparkSession, tables_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder as a file stream with its declared schema.

    A table is stored either as one ``<table>.parquet`` file or as a folder of that name holding many
    part files; new files landing there become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, table)
    import os
    if "://" not in path and os.path.isfile(path):
        # A single file: stream its folder and keep only this table's file.
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)
    return reader.parquet(path)
