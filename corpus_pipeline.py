"""The corpus pipeline: from raw documents to a deduplicated, cleaned and weighted training mix.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next stage reads. All but the last return the columns they were given.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.decontamination import contamination
from recurwise.llm.near_duplicates import keep_one_of_each
from recurwise.llm.quality_rules import judge_documents
from recurwise.llm.rewriting import drop_rows
from recurwise.llm.source_mix import mix_sources
from recurwise.llm.surrogates import replace_personal_data
from recurwise.llm.tables import cut_lineage, row_key
from recurwise.session import new_work_dir

#: The setting that holds the secret key of surrogates. Without it, every Python process draws its own.
SURROGATE_KEY = "spark.recurwise.surrogateKey"
_OWN_KEY = secrets.token_hex(16)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return drop_rows(docs, cut_lineage(judge_documents(docs).where("not kept").select("row_key").distinct()))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return drop_rows(docs, cut_lineage(contamination(docs, benchmark).where("contaminated").select("row_key").distinct()))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; ``n_chars`` follows the new text."""
    replaced = replace_personal_data(docs, spark.conf.get(SURROGATE_KEY, _OWN_KEY))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(F.col("n_chars"))
        replaced = replaced.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the mix, with ``taken``: how many of their words it reads, repeats included."""
    taken = mix_sources(docs).groupBy("row_key").agg(F.max("taken").alias("taken")).where("taken > 0")
    names = [c for c in docs.columns if c != "taken"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"), row_key().alias("row_key"))
    return rows.join(taken, "row_key").select(*(F.col("doc").getField(c).alias(c) for c in names), "taken")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored in the shared folder before the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
