"""A quality score for documents: a generalised additive model with pairwise interactions.

Each measure of a text (capitals, symbols, repeated words and so on) is cut
into bins and has a lookup table with one value for each bin. Some pairs of
measures have a table over both. A text's score is the sum of its bins'
values, so every part of a verdict can be read off the tables.

The tables are learned by boosting in turns: in every round each measure adds
a small tree of few leaves that corrects what all tables together still get
wrong. Pairs follow once the single measures are done.

The model is fitted on a bounded sample of labelled texts; Spark measures and
scores whole texts of all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.words import SPACED, Words, words_of

#: Labelled texts used for training.
TRAINING_TEXTS = 20_000
BINS = 64
#: Bins of each of the two measures of a pair.
PAIR_BINS = 16
PAIRS = 8
ROUNDS = 120
LEARNING_RATE = 0.1
#: Leaves of a tree: two to the power of this.
DEPTH = 2
#: A leaf's value is shrunk as if it held so much more weight without an error.
SHRINKAGE = 2.0
#: Texts with at least this score are called good.
GOOD_SCORE = 0.3

#: Kinds of characters whose share in a text is measured.
KINDS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "sentence ends": ".?", "exclamation marks": "!",
    "commas": ",;:", "bars": "|", "markup": "<>{}[]=/\\_", "symbols": "#*$%&@^~+", "lines": "\n",
}
MEASURES = [*KINDS, "non-ASCII", "words", "word length", "new words", "new word pairs", "commonest word", "new lines"]


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, len(KINDS) + 1)
    for kind, characters in enumerate(KINDS.values()):
        kinds[list(characters.encode())] = kind
    kinds[0x80:] = len(KINDS)
    return kinds


_KINDS = _byte_kinds()


def _text_measures(words: Words, i: int) -> list[float]:
    text, own = words.data[words.offsets[i] : words.offsets[i + 1]], slice(words.bounds[i], words.bounds[i + 1])
    hashes, size, n = words.hashes[own], max(1, len(text)), words.bounds[i + 1] - words.bounds[i]
    if not n:
        return [0.0] * len(MEASURES)
    counts = np.bincount(text, minlength=256)
    kinds = np.bincount(_KINDS, counts, len(KINDS) + 2)[: len(KINDS) + 1] / size
    distinct = np.unique(hashes, return_counts=True)[1]
    pairs = hashes[1:] + hashes[:-1] * np.uint64(3)
    ends = np.searchsorted(words.starts[own], words.offsets[i] + np.flatnonzero(text == 10))
    firsts = np.unique(np.append(0, ends[ends < n]))  # lines are told apart by their first three words
    lines = sum(np.append(hashes, np.zeros(3, np.uint64))[firsts + k] * np.uint64(2 * k + 1) for k in range(3))
    length = (words.ends[own] - words.starts[own]).mean()
    return [*kinds, np.log(n), length, len(distinct) / n, (1 + len(np.unique(pairs))) / n, distinct.max() / n, len(np.unique(lines)) / len(lines)]


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for each text; all are 0 for a text without words."""
    rows = [_text_measures(words, i) for words in words_of(texts, SPACED, lower=False) for i in range(len(words.bounds) - 1)]
    return np.array(rows, float).reshape(-1, len(MEASURES))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How much a leaf with these sums lowers the error."""
    return slope**2 / (weight + SHRINKAGE)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Values of a small tree over the bins of one measure."""
    s, w = slope.cumsum(), weight.cumsum()
    gains = _gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1])
    if not depth or not len(gains) or gains.max() <= _gain(s[-1], w[-1]) + 1e-9:
        return np.full(len(slope), -s[-1] / (w[-1] + SHRINKAGE))
    cut = int(gains.argmax()) + 1
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _quarters(table: np.ndarray) -> np.ndarray:
    """Sums of the four parts into which each cut through both axes divides a table."""
    s = table.cumsum(axis=0).cumsum(axis=1)
    low, left, top = s[:-1, :-1], s[-1:, :-1], s[:-1, -1:]
    return np.stack([low, top - low, left - low, s[-1, -1] - left - top + low])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best four-leaf tree that cuts both measures of a pair once, and how much it gains."""
    s, w = _quarters(slope), _quarters(weight)
    gains = _gain(s, w).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    leaves = (-s[:, i, j] / (w[:, i, j] + SHRINKAGE)).reshape(2, 2)
    side = np.arange(PAIR_BINS)
    return leaves[np.ix_((side > i).astype(int), (side > j).astype(int))], gains[i, j]


@dataclass
class QualityModel:
    """``edges`` of each measure's bins, and a value table for each measure and chosen pair of measures."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, m, "right") for e, m in zip(self.edges, measures.T, strict=True)], axis=1)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        bins, total = self.bins(measures), np.full(len(measures), self.intercept)
        for term, table in self.tables.items():
            total += table[_cells(bins, term)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _cells(bins: np.ndarray, term: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """Where the texts lie in the table of a measure or pair; pairs have coarser bins."""
    return tuple(bins[:, m] if len(term) == 1 else bins[:, m] * PAIR_BINS // BINS for m in term)


def fit(measures: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn the tables from measures and labels (1 or 0); without labels every score is one half."""
    shares = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(m, shares)) for m in measures.T] if len(good) else [np.empty(0)] * len(MEASURES)
    rate = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel(float(np.log(rate / (1 - rate))), edges, {})
    if not len(good):
        return model
    bins, total = model.bins(measures), np.full(len(good), model.intercept)

    def histograms(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        shape, cells = (BINS,) if len(term) == 1 else (PAIR_BINS,) * 2, _cells(bins, term)
        flat, score = np.ravel_multi_index(cells, shape), 1 / (1 + np.exp(-total))
        count = lambda x: np.bincount(flat, x, int(np.prod(shape))).reshape(shape)
        return count(score - good), count(score * (1 - score)), cells

    def boost(terms: list[tuple[int, ...]]) -> None:
        for _ in range(ROUNDS):
            for term in terms:
                slope, weight, cells = histograms(term)
                values = LEARNING_RATE * (_tree(slope, weight) if len(term) == 1 else _pair_tree(slope, weight)[0])
                model.tables[term] = model.tables.get(term, 0) + values
                total[:] += values[cells]

    boost([(m,) for m in range(len(MEASURES))])
    gains = {pair: _pair_tree(*histograms(pair)[:2])[1] for pair in combinations(range(len(MEASURES)), 2)}
    boost(sorted(gains, key=gains.get, reverse=True)[:PAIRS])
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(text_measures(batch.column("text")).tolist(), pa.list_(pa.float64()))], ["good", "measures"])


def _score(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.value.scores(text_measures(batch.column("text"))))], ["doc_id", "score"])

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id; documents without an id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def quality_scores(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Per document row: doc_id, held_out, score (0 to 1, higher for good texts) and predicted (1 from ``GOOD_SCORE`` on).

    Trains on at most ``training_texts`` labelled texts that aren't held out,
    chosen by a hash of their ids. A document labelled more than once is good
    only if all labels say so; null labels and ids are left out. Null, empty
    and blank texts get the score of a text without words. Without labels all
    scores are 0.5. Repeated rows are each returned. Only ``doc_id``, ``text``
    and ``quality`` are read.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~held_out())
    known = known.groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)  # so small that it may be broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("good", "text").mapInArrow(_measure, "good int, measures array<double>").toArrow()
    measures = np.array(sample.column("measures").to_pylist(), float).reshape(-1, len(MEASURES))
    model = docs.sparkSession.sparkContext.broadcast(fit(measures, sample.column("good").to_numpy().astype(float)))
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document of the ``documents`` table, learned from ``labels``."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return quality_scores(read("documents"), read("labels"))
