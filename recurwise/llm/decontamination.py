"""Benchmark decontamination by winnowing.

A benchmark item leaks where a document repeats ten consecutive words of it
(an item of fewer words leaks as a whole). Of the five-word grams in a window
of ten words, the one with the smallest hash is selected as fingerprint; most
neighbouring windows select the same one. Equal windows select equal grams, so
every shared span of ten words or more is found by joining the selected grams
of documents and benchmark. Each hit is then extended word by word to both
sides, as far as a window reaches, and counts if it grows to a whole window.

Documents only list fingerprints that a bitmap of the benchmark's fingerprints
may hold. The bitmap has a fixed largest size, whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.tables import cut_lineage, row_key
from recurwise.llm.words import ALPHANUMERIC, Words, words_of

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: The bitmap has 64 bits for each fingerprint, but no more than so many in all (8 MB).
MAX_BITS = 1 << 26

_U = np.uint64
_SELECTED = {"size": "int", "fingerprint": "long", "before": "array<long>", "after": "array<long>"}
#: Stand for the words beyond the ends of a document and of an item, which equal nothing.
_DOC_END, _ITEM_END = 0, 1


def winnow(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the grams that the windows of ``size`` words select, each once."""
    at = words.run_starts(size)
    if not len(at):
        return at, np.empty(0, _U)
    gram = min(GRAM_WORDS, size)
    grams = words.run_hashes(gram)
    count = len(words.hashes) - size + 1
    least, place = grams[:count].copy(), np.zeros(count, np.int64)
    for shift in range(1, size - gram + 1):
        lower = grams[shift : shift + count] < least
        least[lower], place[lower] = grams[shift : shift + count][lower], shift
    selected = np.unique(at + place[at])
    return selected, grams[selected]


def surroundings(words: Words, selected: np.ndarray, size: int, beyond: int) -> tuple[pa.Array, pa.Array]:
    """The hashes of the words before (nearest first) and after each selected gram, as many as a window can hold."""
    gram = min(GRAM_WORDS, size)
    text = np.searchsorted(words.bounds, selected, "right") - 1
    step = np.arange(size - gram)
    sides = []
    for at in (selected[:, None] - 1 - step, selected[:, None] + gram + step):
        inside = (at >= words.bounds[text][:, None]) & (at < words.bounds[text + 1][:, None])
        hashes = np.where(inside, words.hashes[np.where(inside, at, 0)] if len(words.hashes) else 0, _U(beyond)).view(np.int64)
        sides.append(pa.ListArray.from_arrays(pa.array(np.arange(len(selected) + 1, dtype=np.int32) * len(step)), pa.array(hashes.ravel())))
    return sides[0], sides[1]


def _item_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), ALPHANUMERIC):
            counts = np.diff(words.bounds)
            for size in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)).tolist():
                at, fingerprint = winnow(words, size)
                text = np.searchsorted(words.bounds, at, "right") - 1
                own = np.minimum(counts[text], WINDOW_WORDS) == size
                at, fingerprint, items = at[own], fingerprint[own], batch.column("item_id").take(pa.array(words.first + text[own]))
                columns = [items, pa.array(np.full(len(at), size, np.int32)), pa.array(fingerprint.view(np.int64)), *surroundings(words, at, size, _ITEM_END)]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", *_SELECTED])


def benchmark_fingerprints(benchmark: DataFrame) -> DataFrame:
    """The distinct selected grams of all items with their surroundings; items without an id are left out."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    return items.mapInArrow(_item_fingerprints, "item_id string, " + ", ".join(f"{c} {t}" for c, t in _SELECTED.items())).distinct()


def _bitmap(fingerprints: DataFrame) -> np.ndarray:
    """A bitmap of the fingerprints: 64-bit blocks, combined by Spark before they reach the driver."""
    wanted = 64 * max(1, fingerprints.count())
    blocks = min(MAX_BITS, 1 << (wanted - 1).bit_length()) // 64
    bit = F.expr("shiftleft(1L, cast(fingerprint & 63 as int))")
    rows = fingerprints.groupBy(F.expr(f"shiftright(fingerprint, 6) & {blocks - 1}").alias("block")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(blocks, _U)
    bitmap[rows["block"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(_U)
    return bitmap


def _document_fingerprints(bitmap: Broadcast, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its number of words, and a row for each selected gram that the benchmark may have."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bitmap.value
        names = ["doc_id", "row_key", "n_words", "start", *_SELECTED]
        for batch in batches:
            for words in words_of(batch.column("text"), ALPHANUMERIC):
                part, n = batch.slice(words.first, len(words.bounds) - 1), len(words.bounds) - 1
                absent = [pa.nulls(n, t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), pa.array(np.diff(words.bounds)), *absent], names)
                for size in sizes:
                    at, fingerprint = winnow(words, size)
                    block = (fingerprint >> _U(6)) & _U(len(held) - 1)
                    hit = np.flatnonzero((held[block] >> (fingerprint & _U(63))) & _U(1))
                    at, fingerprint = at[hit], fingerprint[hit]
                    text = np.searchsorted(words.bounds, at, "right") - 1
                    columns = [part.column("doc_id").take(pa.array(text)), part.column("row_key").take(pa.array(text)), pa.nulls(len(at), pa.int64()), pa.array((at - words.bounds[text]).astype(np.int32))]
                    columns += [pa.array(np.full(len(at), size, np.int32)), pa.array(fingerprint.view(np.int64)), *surroundings(words, at, size, _DOC_END)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return scan


def _equal_words(a: str, b: str) -> Column:
    """How many words of two lists are equal before the first that differs."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x == y), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: doc_id, row_key, n_words, n_hit, n_items, items_sha256 and contaminated.

    ``n_hit`` counts the words inside windows of the benchmark, ``n_items`` the
    items with such windows; ``items_sha256`` is the digest of their sorted ids,
    joined by commas. Null and empty texts have no words and aren't
    contaminated; nor is any document if the benchmark is empty. Repeated rows
    of either table count once in the figures, and each document row is
    returned. Only ``doc_id``, ``text`` and ``item_id`` are read.
    """
    listed = cut_lineage(benchmark_fingerprints(benchmark))
    selected = list(_SELECTED)
    # Grams that occur alike in the same items form a class, so that a passage of many items isn't paired with each of them.
    digest = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("item_id")), F.sum(F.xxhash64("item_id", F.lit(1)).cast("decimal(38,0)")))
    classes = cut_lineage(listed.groupBy(selected).agg(digest.alias("class")))
    shown = classes.groupBy("class").agg(F.min(F.struct(selected)).alias("w")).select("class", "w.*")
    class_items = listed.join(shown, selected).select("class", "item_id")

    sizes = sorted(row[0] for row in classes.select("size").distinct().collect())
    spark = docs.sparkSession
    bitmap = spark.sparkContext.broadcast(_bitmap(classes.select("fingerprint").distinct()))
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    result = "doc_id long, row_key long, n_words long, start int, " + ", ".join(f"{c} {t}" for c, t in _SELECTED.items())
    scanned = cut_lineage(rows.mapInArrow(_document_fingerprints(bitmap, sizes), result))

    items = classes.select("size", "fingerprint", F.col("before").alias("item_before"), F.col("after").alias("item_after"), "class")
    met = scanned.where("n_words is null").join(items, ["size", "fingerprint"])
    met = met.withColumns({"left": _equal_words("before", "item_before"), "right": _equal_words("after", "item_after")})
    gram = F.least("size", F.lit(GRAM_WORDS))
    hits = met.where(F.col("left") + gram + F.col("right") >= F.col("size"))
    hits = hits.select("row_key", "class", (F.col("start") - F.col("left")).alias("start"), (F.col("start") + gram + F.col("right")).alias("end"))
    spans = hits.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until"))
    merge = lambda a, s: F.struct((a["hit"] + F.greatest(s["end"] - F.greatest(s["start"], a["until"]), F.lit(0))).alias("hit"), F.greatest(a["until"], s["end"]).alias("until"))
    words = spans.select("row_key", F.aggregate("spans", start, merge, lambda a: a["hit"]).cast("long").alias("n_hit"))
    items = hits.select("row_key", "class").distinct().join(class_items, "class").groupBy("row_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = words.join(items, "row_key")

    out = scanned.where("n_words is not null").select("doc_id", "row_key", "n_words").join(found, "row_key", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return out.select("doc_id", "row_key", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats items of the ``benchmark`` table."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return contamination(read("documents"), read("benchmark")).drop("row_key")
