"""Source tables: read with their declared schemas, from files or JDBC.

Parquet reads are column-pruned and filter-pushed by Catalyst, so reading a
whole table here costs nothing until a job selects from it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise import schemas
from recurwise.session import table_path


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns to their declared types, keeping any extra
    columns after them. A declared column that is missing is an error."""
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    extra = [F.col(c) for c in df.columns if c not in names]
    return df.select(*declared, *extra)


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = schemas.SOURCE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """A Parquet table, or None when its path does not exist yet. Every
    other read error fails the job: taken for "nothing there", it would
    repeat work that is already recorded."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC, split into ``num_partitions`` range
    reads on a numeric key so no single task holds the whole table.

    Timestamps without time zone come back as ``TimestampNTZType``.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def extract_snapshot(spark: SparkSession, source: str | dict, table: str) -> DataFrame:
    """Read every row and column of a source table.

    ``source`` is either a folder holding ``<table>.parquet`` or a dict of
    JDBC settings: ``url``, optional ``properties`` (user, password, driver
    ...) and, for a parallel read, ``partition_column``, ``lower_bound``,
    ``upper_bound`` and ``num_partitions``. Known tables come back with
    their declared types.
    """
    if isinstance(source, str):
        return read_source(spark, source, table)
    df = read_jdbc(spark, source["url"], table, source.get("properties"),
                   source.get("partition_column"), source.get("lower_bound"),
                   source.get("upper_bound"), source.get("num_partitions"))
    schema = schemas.SOURCE_SCHEMAS.get(table)
    return conform(df, schema) if schema is not None else df


class SourceTables:
    """The business's source tables in one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCE_SCHEMAS:
            return read_source(self.spark, self.tables_dir, name)
        raise AttributeError(name)
