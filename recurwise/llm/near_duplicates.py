"""Near-duplicate documents: a Jaccard join of word shingles by parity sketches.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; linked documents form groups.

A set's sketch has one 64-bit cell for each of ``m`` parts of the hash range:
the XOR of the hashes of the shingles that fall into the part. A shingle that
only one of two sets has changes one cell, so the number of differing cells
is a lower bound of their symmetric difference, and two similar sets must
agree in some cell (the pigeonhole principle). The join on equal cells runs
per band of set sizes; ``m`` grows with the band, so that similar sets miss
each other with a probability below 1e-12. What it finds is verified on the
whole shingle sets. In a small set every shingle is a cell of its own, and only
the set's rarest cells are joined on: similar sets always share one of them.

Groups of thousands of near copies share cells. Their pairs are not listed:
in a large cell every document is first compared with the cell's hub, the
document that most others share cells with. Documents of a cell that are still
in different groups are then all compared by their parity sketches, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurwise.llm.bloom import bloom_filter, possible_hits
from recurwise.llm.rewriting import drop_rows
from recurwise.llm.tables import cut_lineage, row_key
from recurwise.llm.words import SPACED, mix, sequence_hash, words_of
from recurwise.operators.components import connected_components
from recurwise.operators.joins import join_splitting_hot_keys

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Sets of up to so many shingles have a cell for each shingle.
SMALL_SET = 128
#: Cells shared by up to so many different sets list all their pairs.
SMALL_CELL = 6
#: Documents of a large cell are compared in blocks of about so many with as many others.
BLOCK_DOCS = 2048
#: Sets with so many copies, and groups with so many sets, are joined where their rows lie.
HOT_ROWS = 1000

_U = np.uint64


def _cells(size: int) -> int:
    """Cells for sets of ``size / 2`` to ``size`` shingles.

    The fewest for which two sets at the similarity threshold agree in a
    filled cell with all but a 1e-12 probability.
    """
    def miss(n: float, m: int) -> float:
        differ, common = 2 * n * (1 - SIMILARITY) / (1 + SIMILARITY), 2 * n * SIMILARITY / (1 + SIMILARITY)
        agree = math.exp(-differ / m) * -math.expm1(-common / m)
        return m * math.log1p(-agree)

    m = 64
    while max(miss(size, m), miss(size / 2, m)) > math.log(1e-12):
        m += 8
    return m


_CELLS: dict[int, int] = {}


def _bands(n: int) -> set[int]:
    """Upper sizes of the bands in which a set of ``n`` shingles meets all sets of a similar size."""
    upper = lambda size: max(SMALL_SET, 1 << (size - 1).bit_length())
    return {upper(n), upper(int(n / SIMILARITY))}


def sketch_cells(shingles: np.ndarray) -> np.ndarray:
    """Join keys of a sorted set of shingle hashes: one for each filled cell of its sketch.

    The keys of a small set start with one for each shingle.
    """
    keys = []
    for band in sorted(_bands(len(shingles))):
        if band == SMALL_SET:
            keys.append(mix(shingles + _U(band)))
            continue
        m = _CELLS.get(band) or _CELLS.setdefault(band, _cells(band))
        cell = ((shingles >> _U(32)) * _U(m)) >> _U(32)
        heads = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        keys.append(mix(np.bitwise_xor.reduceat(mix(shingles), heads) + cell[heads] * _U(0x9E3779B97F4A7C15) + _U(band)))
    return np.concatenate(keys)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    for words in words_of(texts, SPACED):
        hashes, at = words.windows(SHINGLE_WORDS)
        cuts = np.searchsorted(at, words.bounds)
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(hashes[cuts[i] : cuts[i + 1]])
            else:
                yield np.array([sequence_hash(words.hashes[a:b])] if b > a else [], _U)


def parity_bits(shingles: np.ndarray) -> bytes:
    """Parity sketch of a set: each shingle flips one of at least ``2 * len(shingles)`` bits (a power of two)."""
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    flipped = np.bincount((mix(shingles ^ _U(77)) & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flipped.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """The Hamming distance of two parity sketches, at most the sets' symmetric difference.

    The longer sketch is folded to the length of the shorter one.
    """
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    n = min(len(x), len(y))
    return int(np.bitwise_count(np.bitwise_xor.reduce(x.reshape(-1, n)) ^ np.bitwise_xor.reduce(y.reshape(-1, n))).sum())


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # a task lists the cells of a set once, however many copies it holds
    for batch in batches:
        sizes, ids, bits, cells = [], [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            ids.append(int(mix(mix(s).sum(dtype=_U, keepdims=True) + _U(len(s))).view(np.int64)[0]) if len(s) else None)
            new = len(s) > 0 and ids[-1] not in seen
            seen.add(ids[-1])
            cells.append(sketch_cells(s).view(np.int64) if new else None)
            bits.append(parity_bits(s) if new else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(bits, pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
            ["doc_id", "row_key", "n_shingles", "set_id", "bits", "cells"],
        )


def sketches(docs: DataFrame) -> DataFrame:
    """Per document row: its shingle count, the id of its shingle set and, at least once for each set, the sketch."""
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    return rows.mapInArrow(_sketch, "doc_id long, row_key long, n_shingles long, set_id long, bits binary, cells array<long>")


def shared_cells(sketched: DataFrame) -> DataFrame:
    """(cell, members, set_id, n, popularity) of the cells that different sets have in common.

    ``popularity`` is the mean number of other sets in a set's cells. Of the
    single shingles of a small set, only the rarest quarter and one more are
    listed. Similar sets differ in at most a quarter of each set's shingles, so
    the rarest shingle that they share is among these in both.
    """
    sets = sketched.where("cells is not null")
    cells = sets.select("set_id", "n_shingles", F.posexplode("cells").alias("at", "cell"))
    cells = cells.select("set_id", "cell", ((F.col("n_shingles") <= SMALL_SET) & (F.col("at") < F.col("n_shingles"))).alias("single"))
    several = cut_lineage(cells.groupBy("cell").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).where("lo <> hi").select("cell"))
    held = possible_hits(cells, "cell", bloom_filter(several, "cell")).distinct()
    shared = cut_lineage(held.join(several, "cell"))
    shared = shared.join(shared.groupBy("cell").agg(F.count("*").alias("members")), "cell")
    sizes = sets.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first(F.size("cells")).alias("n_cells"))
    own = Window.partitionBy("set_id")
    shared = shared.join(sizes, "set_id").withColumn("popularity", F.sum(F.col("members") - 1).over(own) / F.col("n_cells"))
    # Shingles that no other set has are the rarest.
    place = F.row_number().over(Window.partitionBy("set_id", "single").orderBy("members", "cell"))
    alone = F.col("n") - F.count("*").over(Window.partitionBy("set_id", "single"))
    shared = shared.withColumn("place", place + alone).where(~F.col("single") | (F.col("place") <= F.floor(F.col("n") * (1 - SIMILARITY)) + 1))
    shared = cut_lineage(shared.select("cell", "set_id", "n", "popularity"))
    return cut_lineage(shared.join(shared.groupBy("cell").agg(F.count("*").alias("members")).where("members > 1"), "cell"))


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of sets to compare: all of a small cell, and each set of a large cell with its hub.

    Hubs are chosen per cell and class of sizes; a set also meets the hub of
    the next class, so that hubs are of a similar size.
    """
    small = shared.where(F.col("members") <= SMALL_CELL).groupBy("cell").agg(F.sort_array(F.collect_set(F.struct("set_id", "n"))).alias("s"))
    pairs = F.flatten(F.transform("s", lambda x, i: F.transform(F.slice("s", i + 2, F.lit(SMALL_CELL)), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    small = small.select(F.explode(pairs).alias("p")).select("p.a", "p.b")

    size_class = F.floor(F.log("n") / math.log(SIMILARITY**-0.5)).cast("int")
    large = shared.where(F.col("members") > SMALL_CELL).withColumn("class", F.explode(F.array(size_class, size_class + 1)))
    hubs = large.groupBy("cell", "class").agg(F.max(F.struct("popularity", "set_id", "n")).alias("h"))
    large = large.join(hubs, ["cell", "class"]).select(F.struct("set_id", "n").alias("a"), F.struct("h.set_id", "h.n").alias("b"))

    pairs = small.union(large).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
    similar = pairs.where("a <> b").where((F.col("n_a") >= SIMILARITY * F.col("n_b")) & (F.col("n_b") >= SIMILARITY * F.col("n_a")))
    return similar.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _most_different(n: float) -> float:
    """The largest symmetric difference of similar sets with ``n`` elements in all."""
    return n * (1 - SIMILARITY) / (1 + SIMILARITY)


def _within_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, n, bits_a, bits_b = (batch.column(i).to_pylist() for i in range(5))
        near = [least_difference(x, y) <= _most_different(k) for k, x, y in zip(n, bits_a, bits_b, strict=True)]
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def set_bits(sketched: DataFrame) -> DataFrame:
    """(set_id, n, bits): the size and parity sketch of each set."""
    return sketched.where("bits is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("bits").alias("bits"))


def sketch_filter(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """The pairs whose parity sketches allow them to be similar; no similar pair is lost."""
    bits = set_bits(sketched)
    of = lambda x: bits.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", F.expr("n_a + n_b"), "bits_a", "bits_b")
    return both.mapInArrow(_within_reach, "a long, b long")


def set_texts(docs: DataFrame, sketched: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, text) with one document's text for each wanted set; a Bloom filter keeps other texts out of the shuffle."""
    chosen = cut_lineage(sketched.where("set_id is not null").groupBy("set_id").agg(F.min("row_key").alias("row_key")).join(wanted, "set_id"))
    texts = possible_hits(docs.select(row_key().alias("row_key"), "text"), "row_key", bloom_filter(chosen, "row_key"))
    return texts.join(chosen, "row_key").groupBy("set_id").agg(F.first("text").alias("text"))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True):
            common = len(np.intersect1d(x, y, assume_unique=True))
            alike.append(common >= SIMILARITY * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def verified_links(docs: DataFrame, sketched: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar by their whole texts."""
    texts = set_texts(docs, sketched, pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
    of = lambda x: texts.select(F.col("set_id").alias(x), F.col("text").alias(f"text_{x}"))
    return cut_lineage(pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_similar, "a long, b long"))


def _folded(bits: pd.Series, size: int) -> np.ndarray:
    """Parity sketches of ``size`` or twice as many bytes as rows of ``size`` bytes in 64-bit integers."""
    rows = [np.frombuffer(b, _U).reshape(-1, size // 8) for b in bits]
    return np.array([np.bitwise_xor.reduce(r) for r in rows], _U).reshape(-1, size // 8)


def _compare_block(block: pd.DataFrame, spanning: bool) -> pd.DataFrame:
    """Pairs of a query and another set of the block, from different components, that may be similar.

    ``spanning``: only as many as would join all that may be similar, and
    first of all those that probably are.
    """
    joined: dict[int, int] = {}

    def root(x: int) -> int:
        while x in joined:
            x = joined[x]
        return x

    def joining(q: int, others: np.ndarray) -> np.ndarray:
        new = []
        for other in others:
            a, b = root(part[q]), root(part[other])
            if a != b:
                joined[a] = b
                new.append(other)
        return np.array(new, np.int64)

    found, lengths = [np.empty((0, 2), np.int64)], block["bits"].str.len()
    for size in sorted(set(lengths)):
        # Similar sets have sketches of the same length, or one is twice as long.
        near = block[lengths.isin([size, 2 * size])]
        bits, n, ids, part, short = _folded(near["bits"], size), near["n"].to_numpy(), near["set_id"].to_numpy(), near["component"].to_numpy(), (lengths[near.index] == size).to_numpy()
        held, unsure = np.flatnonzero(~near["query"].to_numpy()), []
        pairs = lambda q, t: np.stack([np.minimum(ids[t], ids[q]), np.maximum(ids[t], ids[q])], axis=1)
        for q in np.flatnonzero(near["query"].to_numpy()):
            t = held[(part[held] != part[q]) & (short[held] | short[q]) & (np.minimum(n[held], n[q]) >= SIMILARITY * np.maximum(n[held], n[q]))]
            differ, most = np.bitwise_count(bits[t] ^ bits[q]).sum(axis=1), _most_different(n[t] + n[q])
            near_by = differ <= most
            if spanning:
                likely = differ <= 4 * size * -np.expm1(-most / (4 * size))  # as many bits as ``most`` shingles flip on average
                unsure.append((q, t[near_by & ~likely]))
                found.append(pairs(q, joining(q, t[likely])))
            else:
                found.append(pairs(q, t[near_by]))
        found += [pairs(q, joining(q, t)) for q, t in unsure]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def pairs_apart(shared: DataFrame, sketched: DataFrame, components: DataFrame, spanning: bool) -> DataFrame:
    """Pairs (a, b) of sets that share a large cell, may be similar and are in different components.

    Similar sets share many cells, most of them with the same hub. All sets
    that share a large cell with one hub therefore form a family, in which a
    pair is compared once. The queries are the sets outside the hub's
    component. Blocks of queries meet blocks of the family's sets, so that a
    task holds a limited number of sketches whatever the size of the family.
    """
    part = components.select(F.col("node").alias("set_id"), "component")
    large = shared.where(F.col("members") > SMALL_CELL).join(part, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    cells = large.groupBy("cell").agg(F.max(F.struct("popularity", "set_id", "component")).alias("top"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    cells = cells.where("lo <> hi").select("cell", F.col("top.set_id").alias("hub"), F.col("top.component").alias("main"))
    rows = cut_lineage(large.select("cell", "set_id", "component").join(cells, "cell").select("hub", "main", "set_id", "component").distinct())
    sizes = rows.groupBy("hub").agg(F.ceil(F.count_if(F.col("component") != F.col("main")) / BLOCK_DOCS).alias("query_blocks"), F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    rows = rows.join(sizes.where("query_blocks > 0"), "hub").join(set_bits(sketched), "set_id")
    dealt = lambda blocks: F.pmod(F.xxhash64("set_id"), blocks)
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    sides = ["set_id", "component", "n", "bits"]
    queries = rows.where("component <> main").select("hub", dealt("query_blocks").alias("x"), each("blocks").alias("y"), *sides, F.lit(True).alias("query"))
    others = rows.select("hub", each("query_blocks").alias("x"), dealt("blocks").alias("y"), *sides, F.lit(False).alias("query"))
    # Blocks are small but slow to compare: with a stated number of partitions, adaptive execution doesn't merge them into a few tasks.
    tasks = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt_blocks = queries.union(others).repartition(tasks, "hub", "x", "y")
    return dealt_blocks.groupBy("hub", "x", "y").applyInPandas(lambda block: _compare_block(block, spanning), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, row_key, n_shingles, component_id (the smallest doc_id of its group) and group.

    Reads ``doc_id`` and ``text`` only. A text that is null, empty or blank has
    no shingles and is linked with nothing: its component is its own doc_id.
    Repeated rows and copies share a component. A group without any doc_id has
    a null component; ``group`` tells such groups apart and is null without
    shingles. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sketched = cut_lineage(sketches(docs))
    shared = shared_cells(sketched)
    links = verified_links(docs, sketched, cut_lineage(sketch_filter(candidate_pairs(shared), sketched)))
    components = connected_components(links)
    # Few pairs first join large groups. If some of them aren't similar, all pairs that are still apart are looked at.
    for spanning in (True, False):
        pairs = cut_lineage(pairs_apart(shared, sketched, components, spanning))
        n_pairs = pairs.count()
        if n_pairs == 0:
            break
        more = verified_links(docs, sketched, pairs)
        n_more = more.count()
        if n_more > 0:
            components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
        if n_more == n_pairs:
            break
    # Copies come down to one row for each set before sets meet their groups.
    sets = sketched.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("lowest"))
    sets = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "lowest", F.coalesce("component", "set_id").alias("group"))
    first = sets.groupBy("group").agg(F.min("lowest").alias("first_id"))
    sets = cut_lineage(join_splitting_hot_keys(sets.select("set_id", "group"), first, "group", hot_rows=HOT_ROWS))
    rows = join_splitting_hot_keys(sketched.select("doc_id", "row_key", "n_shingles", "set_id"), sets, "set_id", "left", hot_rows=HOT_ROWS)
    return rows.select("doc_id", "row_key", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"), "group")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest doc_id.

    Rows without shingles all stay. All columns are passed on.
    """
    rows = cut_lineage(near_duplicate_groups(docs).where("group is not null"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = rows.groupBy("group").agg(F.min(place).alias("first")).select("first.row_key").distinct()
    repeated = rows.groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1").select("row_key")
    # Of a row that is itself repeated, one copy comes back.
    gone = cut_lineage(rows.select("row_key").distinct().join(kept, "row_key", "left_anti").union(repeated).distinct())
    back = cut_lineage(repeated.join(kept, "row_key"))
    again = possible_hits(docs.withColumn("__row_key", row_key()), "__row_key", bloom_filter(back, "row_key"))
    again = again.join(back.withColumnRenamed("row_key", "__row_key"), "__row_key").dropDuplicates(["__row_key"])
    return drop_rows(docs, gone).union(again.select(*(F.col(f"`{c}`") for c in docs.columns)))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row_key", "group")
