"""Source validation with quarantine: rows breaking a source rule are set
aside with the rules they break, the other rows pass on unchanged."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.operators.quality import rule_break_listing, rule_breaks
from recurwise.sources.warehouse import new_run_id


def quarantine_sources(spark: SparkSession, tables: Mapping[str, DataFrame],
                       out_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split each source table into quarantined and clean rows.

    The rule-breaking rows of each table are written with their
    ``broken_rules`` to ``<out_dir>/run=<id>/<table>`` in a new run folder
    (the tables as concurrent jobs). Returns the listing of broken rules per
    row key and the clean tables with their original columns, which are
    computed when they are read and never copied.
    """
    flagged = rule_breaks(tables)
    run_dir = f"{out_dir}/run={new_run_id()}"

    def set_aside(table: str) -> DataFrame:
        broken = flagged[table].where(F.size("broken_rules") > 0)
        broken.write.mode("errorifexists").parquet(f"{run_dir}/{table}")
        return spark.read.schema(broken.schema).parquet(f"{run_dir}/{table}")

    with ThreadPoolExecutor(max_workers=len(flagged)) as pool:
        bad = dict(zip(flagged, pool.map(set_aside, flagged), strict=True))
    clean = {t: df.where(F.size("broken_rules") == 0).drop("broken_rules") for t, df in flagged.items()}
    return rule_break_listing(bad), clean
