"""Typed table scans.

Every table is read with the schema from :mod:`learnlake.schemas`, so
Catalyst prunes columns and pushes filters into the Parquet scan, and a
file with unexpected columns or types is caught before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake import schemas
from learnlake.session import require_utc


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the schema of every file of a table (footers only, no data read) with the registry."""
    want = {(f.name, f.dataType.simpleString()) for f in schemas.table(name).schema.fields}
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    for file in files if len(files) > 1 else [path]:
        stored = whole if file == path else spark.read.parquet(file)
        got = {(f.name, f.dataType.simpleString()) for f in stored.schema.fields}
        if want != got:
            raise SchemaMismatch(f"{name} at {file}: missing {sorted(want - got)}, unexpected {sorted(got - want)}")


def load_table(spark: SparkSession, root: str, name: str, columns=None, strict: bool = False) -> DataFrame:
    """Scan one table with its declared schema, optionally only some columns.

    ``strict`` checks the stored schema first and fails on any difference
    instead of letting the reader coerce it.
    """
    require_utc(spark)
    path = table_path(root, name)
    if strict:
        check_schema(spark, path, name)
    df = spark.read.schema(schemas.table(name).schema).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


class Catalog:
    """Lazy access to the tables below one folder: ``Catalog(spark, root).profiles``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.root, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def ingest_snapshot(spark: SparkSession, root: str, out_root: str | None = None,
                    tables=schemas.RAW_TABLES) -> DataFrame:
    """Load every raw table under its declared schema and count its rows.

    With ``out_root``, each typed table is written to ``out_root/<name>``;
    the counts are then taken from the written copy, so the job reads each
    input once.  A stored schema that differs from the registry fails the
    job before anything is written.
    """
    require_utc(spark)
    for name in tables:
        check_schema(spark, table_path(root, name), name)
    counts = []
    for name in tables:
        df = load_table(spark, root, name)
        if out_root is not None:
            target = f"{out_root.rstrip('/')}/{name}"
            df.write.mode("overwrite").parquet(target)
            df = spark.read.schema(schemas.table(name).schema).parquet(target)
        counts.append(df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_with_backfill(spark: SparkSession, paths: list[str], name: str,
                       column: str, default) -> DataFrame:
    """Read files written before and after ``column`` was added as one table.

    Older files lack the column; Parquet schema merging reads them with
    NULLs there, which are then filled with ``default``.  Files that hold
    the column keep their stored value.  Applying it again changes nothing.
    """
    require_utc(spark)
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return add_column(df, column, default, schemas.table(name).schema[column].dataType)


def add_column(df: DataFrame, column: str, default, dtype) -> DataFrame:
    """Add ``column`` with ``default`` when absent, or fill its NULLs (idempotent)."""
    if column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column), F.lit(default).cast(dtype)))
    return df.withColumn(column, F.lit(default).cast(dtype))
