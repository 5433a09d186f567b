"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurwise.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that a lost executor costs no earlier work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document row; only repeated rows share one. Null ids and texts have keys too."""
    return F.xxhash64(F.col(doc_id), F.col(text), F.col(doc_id).isNull(), F.col(text).isNull())
