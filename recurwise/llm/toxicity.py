"""A toxicity score that neutral mentions of groups of people don't raise.

A logistic model over the set of words in a text. Where a labelled text names
a group (an identity term), the term is swapped for the others of its kind;
the training penalises every change of the score that such a swap causes, so
the model can't learn that naming one group is worse than naming another.

The model is fitted on a bounded sample of labelled texts; Spark reads and
scores whole texts of all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.words import ALPHANUMERIC, words_of

#: Interchangeable names of groups of people; each is swapped for the others of its line.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "gay lesbian straight bisexual transgender",
    "black white asian latino arab",
    "immigrants refugees foreigners natives",
    "frauen männer femmes hommes mujeres hombres",
)
#: Words are told apart by so many buckets of their hash.
BUCKETS = 1 << 18
#: Labelled texts used for training.
TRAINING_TEXTS = 20_000
SWAP_PENALTY = 1.0
SHRINKAGE = 1e-4
STEPS = 150
#: Words whose frequencies in toxic and other texts differ less (as a log ratio) are left out.
LEAST_HINT = 0.1


def word_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct word buckets of each text."""
    for words in words_of(texts, ALPHANUMERIC):
        buckets = (words.hashes & np.uint64(BUCKETS - 1)).astype(np.int32)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(buckets[a:b])


def _swaps() -> list[np.ndarray]:
    return [np.concatenate(list(word_buckets(pa.array(line.split())))) for line in IDENTITY_TERMS]


def fit(features: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Word weights and intercept of the regularised model; without any labels every score is near 0."""
    weights, intercept = np.zeros(BUCKETS), -10.0
    if not len(labels):
        return weights, intercept
    sizes = np.array([len(f) for f in features])
    text, word = np.repeat(np.arange(len(features)), sizes), np.concatenate(features)
    # Swap pairs: the term that a text has, and the one that replaces it; counted once for each text that has it.
    have = np.bincount(word, minlength=BUCKETS)
    pairs = np.array([(a, b, have[a]) for group in _swaps() for a in group for b in group if a != b and have[a]], dtype=np.int64).reshape(-1, 3)
    # Both classes count the same in all, so that rare toxic texts aren't drowned.
    rate = np.clip(labels.mean(), 1e-4, 1 - 1e-4)
    weight, intercept = np.where(labels == 1, 0.5 / rate, 0.5 / (1 - rate)), 0.0
    # Words enter with the weight that their own frequency in both classes suggests.
    toxic = np.bincount(word, labels[text], BUCKETS)
    scale = np.abs(np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((have - toxic + 0.5) / (len(labels) - labels.sum() + 1))) * (have > 1)
    scale[scale < LEAST_HINT] = 0
    telling = scale[word] > 0
    text, word = text[telling], word[telling]
    first, second = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, STEPS + 1):
        logit = intercept + np.bincount(text, (weights * scale)[word], len(features))
        error = weight * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels)
        slope = np.bincount(word, error[text], BUCKETS) / len(labels)
        change = (weights * scale)[pairs[:, 0]] - (weights * scale)[pairs[:, 1]]
        push = SWAP_PENALTY * change * pairs[:, 2] / len(labels)
        np.add.at(slope, pairs[:, 0], push)
        np.add.at(slope, pairs[:, 1], -push)
        slope = np.append(slope * scale + SHRINKAGE * weights, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        intercept -= move[-1]
    return weights * scale, float(intercept)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(word_buckets(batch.column("text"))), pa.list_(pa.int32()))], ["toxic", "words"])


def _score(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = model.value
        for batch in batches:
            logit = np.array([intercept + weights[words].sum() for words in word_buckets(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))), pa.float64())], ["doc_id", "score"])

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id; documents without an id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Per document row: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Trains on at most ``training_texts`` labelled texts that aren't held out,
    chosen by a hash of their ids. A document labelled more than once is toxic
    if any label says so; null labels and ids are left out. Null and empty
    texts get the score of a text without words. Without labels all scores are
    near 0. Repeated rows are each returned. Only ``doc_id``, ``text`` and
    ``toxic`` are read.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(~held_out())
    known = known.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)  # so small that it may be broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text")
    sample = texts.mapInArrow(_features, "toxic int, words array<int>").toArrow()
    features = [np.asarray(w.values, np.int32) for w in sample.column("words")]
    model = docs.sparkSession.sparkContext.broadcast(fit(features, sample.column("toxic").to_numpy().astype(float)))
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document of the ``documents`` table, learned from ``labels``."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return toxicity_scores(read("documents"), read("labels"))
