"""Warehouse folders: tables written per run and published all at once.

Parquet has no multi-table commit, so a run writes every table into its own
new folder ``<root>/runs/<run_id>/<table>`` and, only when all of them are
complete, writes a one-row manifest under ``<root>/_published/<run_id>``.
Readers take the newest published run, so they never see a half-written
set, a failed run leaves the previous one readable, and a rerun writes a
fresh folder instead of appending to an old one.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurwise.sources.tables import read_if_present

MANIFEST = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
])


def new_run_id() -> str:
    """A run id that sorts by start time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """A folder of runs, each a set of tables published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write one table of a run into its new folder and return it read
        back from storage. Nothing existing is overwritten."""
        path = self.run_path(run_id, table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path) if not partition_by \
            else self.spark.read.parquet(path)

    def write_many(self, run_id: str, tables: Mapping[str, DataFrame],
                   parallel: int = 4) -> dict[str, DataFrame]:
        """Write independent tables of a run as concurrent Spark jobs (the
        scheduler interleaves their tasks, so small tables do not leave
        cores idle); returns them read back. The first failure is raised
        after the others finish, and nothing is published."""
        if parallel <= 1 or len(tables) <= 1:
            return {name: self.write(run_id, name, df) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
            futures = {name: pool.submit(self.write, run_id, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self, run_id: str, tables: list[str]) -> None:
        """Mark a run complete; call only after all its tables are written."""
        manifest = self.spark.createDataFrame(
            [(run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), tables)], MANIFEST)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_published/{run_id}")

    def published_runs(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/_published/*", MANIFEST)

    def latest_run(self, table: str | None = None) -> str | None:
        """The newest published run (holding ``table`` when given), or None."""
        runs = self.published_runs()
        if runs is None:
            return None
        if table is not None:
            runs = runs.where(F.array_contains("tables", table))
        row = runs.agg(F.max("run_id")).first()
        return row[0] if row else None

    def read(self, table: str, run_id: str | None = None) -> DataFrame | None:
        """A table as of the given run, or its newest published version
        (None when it was never published)."""
        run_id = run_id or self.latest_run(table)
        if run_id is None:
            return None
        return self.spark.read.parquet(self.run_path(run_id, table))

    def read_together(self, tables: Sequence[str]) -> dict[str, DataFrame] | None:
        """Several tables of one run, the newest that published all of them,
        so that a publish in between can't mix two runs (None without one)."""
        runs = self.published_runs()
        if runs is None:
            return None
        has_all = F.size(F.array_except(F.array(*map(F.lit, tables)), "tables")) == 0
        run_id = runs.where(has_all).agg(F.max("run_id")).first()[0]
        return None if run_id is None else {name: self.read(name, run_id) for name in tables}

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table: write it as a new run of its own and publish
        it, so readers switch from the old version to the new one at once
        and the old files are never overwritten while being read."""
        run_id = new_run_id()
        written = self.write(run_id, name, df)
        self.publish(run_id, [name])
        return written
