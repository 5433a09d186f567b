"""Mixing sources to target weights at exact word budgets.

Each source gets a share of the corpus by its weight. Within a source,
documents are sorted by a random key (a hash, so reruns agree) and taken in
that order until the budget is spent; a budget larger than the source starts
over, up to ``max_epochs`` times.

The sort is distributed: the keys are cut into equal ranges, each range is
summed, the ranges' sums are accumulated, and within a range a running sum
gives every document its place. A range holds about the same number of
documents however large its source is.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurwise.llm.tables import cut_lineage, row_key

MAX_EPOCHS = 3
#: Documents sorted together in one range of keys.
RANGE_DOCS = 4096
#: The plan lists every source on the driver; tables with more "sources" than this need a coarser source column.
MAX_SOURCES = 1_000_000


def weighted_targets(sizes: list[int], weights: list[int], max_epochs: int = MAX_EPOCHS) -> list[Fraction]:
    """Share the sum of ``sizes`` by weight; a target stops at ``max_epochs`` times its size and the rest is shared again."""
    targets, left, open_ = [Fraction(0)] * len(sizes), Fraction(sum(sizes)), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] >= total * max_epochs * sizes[i]}
        for i in full or open_:
            targets[i] = Fraction(max_epochs * sizes[i]) if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def mix_sources(docs: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per document row: doc_id, row_key, size, source_size, target and taken, all in words.

    ``taken`` counts the document's words that the mix reads, repeats
    included; a source's taken words add up to its target, rounded down. The
    last document of a budget is read in part. Sources weigh 1, 2, 3, 1, 2, ...
    in code point order, documents without a source last. Null and blank texts
    have no words and are never taken. Repeated rows take consecutive places.
    An empty table gives an empty result.
    """
    words = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long")
    key = row_key()
    sized = docs.select(F.col("doc_id").cast("long"), key.alias("row_key"), F.col("source").cast("string"), words.alias("size"))
    # Repeated rows become one row with their number, so that no range gathers them.
    sized = cut_lineage(sized.groupBy("doc_id", "row_key", "source", "size").agg(F.count("*").alias("copies")))

    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("size"), F.count("*").alias("docs")).limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sources.sort(key=lambda s: (s["source"] is None, s["source"] or ""))
    targets = weighted_targets([s["size"] for s in sources], [1 + i % 3 for i in range(len(sources))], max_epochs)
    plan = [(s["source"], i, s["size"], float(t), int(t), 1 + s["docs"] // RANGE_DOCS) for i, (s, t) in enumerate(zip(sources, targets, strict=True))]
    plan = docs.sparkSession.createDataFrame(plan, "name string, source_no int, source_size long, target double, budget long, ranges long")

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
    # 32 bits of the hash choose the range, so ranges are intervals of the order within a source.
    order = F.xxhash64("row_key", F.lit(seed))
    placed = placed.withColumn("order", order).withColumn("range", F.expr("((order >> 32) + 2147483648) * ranges >> 32"))
    group = ["source_no", "range"]
    sums = placed.groupBy(*group).agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    before = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*group).orderBy("order", "row_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("place", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(within), F.lit(0)))
    placed = placed.join(offsets, group).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    start = F.col("offset") + F.col("place") + (F.col("copy") - 1) * F.col("size")
    epochs = F.expr("if(source_size > 0, budget div source_size, 0)")
    rest = F.col("budget") - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.least(F.col("size"), F.greatest(F.lit(0), rest - start))
    return placed.select("doc_id", "row_key", "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document of the ``documents`` table the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row_key")
