"""Repeated passages removed from texts, found by content-defined chunking.

Texts are cut into chunks wherever a gear hash of the last 32 bytes has a
certain pattern. The hash starts afresh with each text, so cuts depend on nearby
text alone, and a passage that is repeated elsewhere has the same chunks there,
whatever was inserted before it and in whatever order texts are read.
Chunks are compared by digest. The first occurrence of a chunk stays; later
ones go where they form a passage of some length, for single short chunks
also repeat by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.bloom import bloom_filter, possible_hits
from recurwise.llm.rewriting import rewrite_texts
from recurwise.llm.tables import cut_lineage, row_key
from recurwise.llm.words import run_digests, text_groups

#: A cut follows one byte in so many, on average.
CHUNK_BYTES = 32
#: Repeated chunks in a row go if they have at least so many bytes.
PASSAGE_BYTES = 80

_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, 256, dtype=np.uint32)
_CUT = np.uint32(2**32 // CHUNK_BYTES)


def gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rolling gear hash after each byte of its text: every step doubles it and adds the byte's code, modulo 2**32."""
    rolled = _GEAR[data]
    place = np.minimum(np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)), 32).astype(np.int8)
    for span in (1, 2, 4, 8, 16):  # hashes of the last 2, 4, ... 32 bytes
        earlier = (rolled[:-span] << np.uint32(span)) * (place[span:] >= span)
        rolled = rolled.copy()
        rolled[span:] += earlier
    return rolled


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start in a group of texts; never within a character."""
    cuts = np.flatnonzero(gear_hashes(data, offsets)[:-1] < _CUT) + 1
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    return np.unique(np.concatenate([cuts, offsets[:-1][offsets[:-1] < offsets[1:]]]))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_groups(batch.column("text")):
            if not len(data):
                continue
            starts = chunk_starts(data, offsets)
            text = np.searchsorted(offsets, starts, "right") - 1
            ends = np.append(starts[1:], len(data))
            row = pa.array(first + text)
            columns = [batch.column("doc_id").take(row), batch.column("key").take(row), pa.array(starts - offsets[text]), pa.array(ends - offsets[text]), pa.array(run_digests(data, starts).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "start", "end", "digest"])


def _cut_out(text: str, chunks: list[dict]) -> tuple[str, int]:
    """The text without its repeated passages, cut at white space, and the number of characters removed."""
    data, runs = text.encode(), []
    for start, end in sorted((c["start"], c["end"]) for c in chunks):
        if runs and runs[-1][1] >= start:
            runs[-1][1] = end
        else:
            runs.append([start, end])
    kept, done = [], 0
    for start, end in runs:
        if end - start < PASSAGE_BYTES:
            continue
        while 0 < start < end and not data[start - 1 : start].isspace():
            start += 1
        while start < end < len(data) and not data[end - 1 : end].isspace():
            end -= 1
        if start < end:
            kept.append(data[done:start])
            done = end
    new = (b"".join(kept) + data[done:]).decode()
    return new, len(text) - len(new)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns, repeated passages cut out of ``text``, and ``n_removed`` characters.

    The first occurrence is the one with the smallest doc_id (rows without one
    come first), then the earliest in the text. Repeated rows (same doc_id and
    text) count as one document and stay alike. Null and empty texts stay as
    they are; copies of a whole text become empty. Other columns are passed
    on, except that a column ``n_removed`` is overwritten.
    """
    chunks = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text").mapInArrow(_chunks, "doc_id long, key long, start long, end long, digest long")
    place = F.struct("doc_id", "key", "start")
    repeated = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    repeated = cut_lineage(repeated)
    later = possible_hits(chunks, "digest", bloom_filter(repeated, "digest")).join(repeated, "digest").where(~place.eqNullSafe(F.col("first")))
    edits = later.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("edits"))
    size = F.aggregate("edits", F.lit(0).cast("long"), lambda n, c: n + c["end"] - c["start"])
    return rewrite_texts(docs, cut_lineage(edits.where(size >= PASSAGE_BYTES)), _cut_out, "n_removed")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the ``documents`` table without passages that earlier text already has."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
