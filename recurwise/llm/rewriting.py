"""Change the texts of some documents and pass all others on untouched."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.llm.bloom import bloom_filter, possible_hits
from recurwise.llm.tables import row_key


def rewrite_texts(docs: DataFrame, edits: DataFrame, edit: Callable[[str, list], tuple[str, int]], count: str) -> DataFrame:
    """``docs`` with ``text`` changed where ``edits`` (key, edits) has the row's key.

    ``edit`` makes a text and a number from a text and its edits; the number
    becomes the column ``count``, 0 for other rows. Other columns are passed
    on, whatever their names. A Bloom filter keeps the texts without edits
    out of the shuffle.
    """
    names = [c for c in docs.columns if c != count]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"), row_key().alias("key"))

    @F.pandas_udf("text string, n long")
    def apply(texts: pd.Series, edits: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([edit(t, e) for t, e in zip(texts, edits, strict=True)], columns=["text", "n"])

    held = bloom_filter(edits, "key")
    affected = possible_hits(rows, "key", held).join(edits, "key", "left")
    kept = possible_hits(rows, "key", held, misses=True).select("doc").union(affected.where("edits is null").select("doc"))
    changed = affected.where("edits is not null").withColumn("new", apply("doc.text", "edits"))
    column = lambda c: F.col("doc").getField(c).alias(c)
    changed = changed.select(*(F.col("new.text").alias(c) if c == "text" else column(c) for c in names), F.col("new.n").alias(count))
    return kept.select(*map(column, names), F.lit(0).cast("long").alias(count)).union(changed)


def drop_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``gone`` (row_key).

    A Bloom filter passes nearly all rows that stay without a shuffle.
    """
    names = docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"), row_key().alias("row_key"))
    held = bloom_filter(gone, "row_key")
    stay = possible_hits(rows, "row_key", held).join(gone, "row_key", "left_anti").select("doc")
    stay = possible_hits(rows, "row_key", held, misses=True).select("doc").union(stay)
    return stay.select(*(F.col("doc").getField(c).alias(c) for c in names))
