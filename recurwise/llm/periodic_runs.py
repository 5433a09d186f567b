"""Stretches of text that repeat themselves over and over, and texts without the repeats.

A run is a stretch of words with a period: words ``period`` apart are equal,
and no neighbouring word continues it. It has at least ``LEAST_WORDS`` words
and ``LEAST_PERIODS`` periods.

Every run contains a Lyndon word as long as its period, namely the longest one
that starts at some word under one of two opposite orders of the vocabulary.
The first phase of Baier's suffix sorter groups suffixes by just these Lyndon
words. Each is then extended to both sides as far as words one period apart
are equal, which gives the run.

Only stretches in which all five-word grams occur again in the same text are
sorted. Runs have no other grams, so none is lost, and ordinary prose is
passed over quickly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.llm.tables import row_key
from recurwise.llm.words import SPACED, Words, mix, words_of

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: In a run of at least 6 words and 4 periods every gram of so many words occurs twice.
GRAM_WORDS = 5

_RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place on; letters are 0, 1, ... without gaps.

    Groups of suffixes are taken from the highest to the lowest. A group's
    suffixes start with one Lyndon word. It is appended to the word of the
    nearest suffix before each of them that is still waiting; waiting suffixes
    that grow alike form a new group just above their old one.
    """
    n, groups = len(letters), int(letters.max()) + 1 if len(letters) else 0
    group, length = letters.tolist(), [1] * n
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, letter in enumerate(group):
        members[letter].append(i)
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))  # the suffixes that wait
    now = groups - 1
    while now >= 0:
        grown: dict[int, int] = {}
        size = 0
        for i in members[now]:
            if group[i] != now:
                continue
            size = length[i]
            left, right = before[i], after[i]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                grown[left] = grown.get(left, 0) + 1
        members[now] = []
        for times in sorted(set(grown.values()), reverse=True):
            made: dict[int, int] = {}
            for i, count in grown.items():
                if count != times:
                    continue
                old = group[i]
                new = made.get(old)
                if new is None:
                    new = made[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = above[old] = new
                members[new].append(i)
                group[i] = new
                length[i] += times * size
        now = below[now]
    return np.array(length, np.int64)


def block_names(letters: np.ndarray) -> list[np.ndarray]:
    """Names of the blocks of 1, 2, 4, ... letters from each place on: equal blocks have equal names."""
    names, size = [letters.astype(np.int64)], 1
    while len(names[-1]) > size:
        last = names[-1]
        pairs = last[:-size] * (int(last.max()) + 1) + last[size:]
        distinct, named = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            break
        names.append(named)
        size *= 2
    return names


def common_length(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
    """How many letters from places ``a`` and ``b`` on (a < b) are equal; ``backward``: before them."""
    a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for power in range(len(names) - 1, -1, -1):
        blocks, size = names[power], 1 << power
        x, y = (a - size, b - size) if backward else (a, b)
        equal = (x >= 0) & (y < len(blocks))
        equal[equal] = blocks[x[equal]] == blocks[y[equal]]
        step = size * equal
        total += step
        a, b = (a - step, b - step) if backward else (a + step, b + step)
    return total


def find_runs(letters: np.ndarray) -> np.ndarray:
    """The runs of a sequence as rows (start, length, period), by start, then period."""
    letters = np.unique(letters, return_inverse=True)[1]
    names, found = block_names(letters), []
    for order in (letters, letters.max(initial=0) - letters):
        period = lyndon_lengths(order)
        root = np.flatnonzero(np.arange(len(letters)) + 2 * period <= len(letters))
        period = period[root]
        ahead = common_length(names, root, root + period)
        whole = ahead >= period
        root, period, ahead = root[whole], period[whole], ahead[whole]
        behind = common_length(names, root, root + period, backward=True)
        found.append(np.stack([root - behind, behind + period + ahead, period], axis=1))
    runs = np.concatenate(found)
    return np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])], axis=0)


def repetitive_stretches(words: Words) -> np.ndarray:
    """(first, end) of the stretches of words whose grams all occur again in the same text."""
    grams, at = words.windows(GRAM_WORDS)
    text = np.searchsorted(words.bounds, at, "right") - 1
    keys = mix(grams + text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    at, text = at[again], text[again]
    if not len(at):
        return np.empty((0, 2), np.int64)
    apart = (np.diff(at) > 1) | (np.diff(text) > 0)
    return np.stack([at[np.append(True, apart)], at[np.append(apart, True)] + GRAM_WORDS], axis=1)


def _without_repeats(text: str | None, runs: np.ndarray) -> str:
    """The words of a text joined by spaces; of each run only the first period stays."""
    words = (text or "").encode().split()
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
    return b" ".join(words).decode()


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column("text"), SPACED, lower=False):
            runs: dict[int, list[np.ndarray]] = {}
            for first, end in repetitive_stretches(words):
                if end - first >= LEAST_WORDS:
                    text = int(np.searchsorted(words.bounds, first, "right")) - 1
                    runs.setdefault(text, []).append(find_runs(words.hashes[first:end]) + [first - words.bounds[text], 0, 0])
            part = batch.slice(words.first, len(words.bounds) - 1)
            own = [np.concatenate(runs[i]) if i in runs else np.empty((0, 3), np.int64) for i in range(len(part))]
            texts = [_without_repeats(t.as_py(), r) for t, r in zip(part.column("text"), own, strict=True)]
            listed = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in r.tolist()] for r in own], _RUN_TYPE)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), listed, pa.array(texts, pa.string())], ["doc_id", "row_key", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, row_key, runs (start, length, period in words) and text with each run cut to one period.

    Words are separated by ASCII white space and compared exactly. The new
    text has single spaces between words, also where it has no run. Null,
    empty and blank texts give no runs and an empty text. Repeated rows are
    each returned; an empty table gives an empty result. Only ``doc_id`` and
    ``text`` are read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    return rows.mapInArrow(_collapse, f"doc_id long, row_key long, runs {_RUNS}, text string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document row: n_runs, the longest run with its exponent in thousandths, and digests of all runs and of the collapsed text.

    Of runs of the same length the earliest counts, then the shortest period.
    Without runs the four figures of the longest one are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    rows = collapse_runs(docs).withColumn("best", best)
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
