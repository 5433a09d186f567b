"""Quality rules for documents, with verdicts on whole hosts.

Every document is measured against two kinds of rules. Hard rules reject it:
too few words, or too large a share of text that repeats itself. Soft rules
are weaker signs (many symbols, repeated lines, odd word lengths) that clean
documents show now and then. How strong they must be to reject a document
depends on its host: the share of its documents that break rules gives the odds
before reading, and every sign raises them. A document goes if it is then more
likely bad than good.

A host's failure rate is shrunk towards that of all hosts by a beta prior
fitted to their rates, so that a few bad documents don't condemn a small host.
All of it runs on Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.tables import cut_lineage, row_key

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Soft rules: symbols per word, share of repeated lines, mean characters of a word.
MOST_SYMBOLS_PER_WORD = 0.5
MOST_REPEATED_LINES = 0.3
WORD_CHARS = (2, 20)
#: What signs add to the log-odds that a document is bad: a symbol per word, repeats of all lines, odd word lengths.
SYMBOL_WEIGHT, LINE_WEIGHT, LENGTH_WEIGHT = 2.5, 2.0, 0.5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def repeated_words(windows: Column) -> Column:
    """Words inside windows (an array of hashes, one for each start) that occur twice or more."""
    by_hash = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("at"))))
    same = lambda a, b: F.coalesce(a["w"] == b["w"], F.lit(False))
    twice = lambda s: F.transform(s, lambda x, i: F.when(same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1)), x["at"]))
    starts = F.sort_array(F.filter(_with(by_hash, twice), lambda x: x.isNotNull()))
    step = lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW_WORDS), at + WINDOW_WORDS - a["until"])).alias("n"), (at + WINDOW_WORDS).alias("until"))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")), step, lambda a: a["n"])


def _pair_hashes(hashes: Column, apart: int) -> Column:
    """Each hash joined with the one so many places on; the last ones, which have no partner, are left out."""
    left = lambda a: F.greatest(F.size(a) - apart, F.lit(0))
    return _with(hashes, lambda a: F.zip_with(F.slice(a, F.lit(1), left(a)), F.slice(a, F.lit(apart + 1), left(a)), lambda x, y: F.xxhash64(x, y)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, row_key, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", row_key().alias("row_key"), "source", text.alias("text"))
    hashes = F.transform(F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+"), F.lit(0)), lambda w: F.xxhash64(w))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")), lambda line: F.xxhash64(line))
    rows = rows.select(
        "doc_id", "row_key", "source", hashes.alias("words"), lines.alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    # Hashes of pairs of words, then of pairs of pairs, then of eight words.
    windows = _pair_hashes(_pair_hashes(_pair_hashes(F.col("words"), 1), 2), 4)
    rows = rows.withColumn("windows", windows)
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    return rows.select(
        "doc_id", "row_key", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(some_repeat, repeated_words(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """(source, host_rate): the share of a host's documents that fail, shrunk by a beta prior fitted to all hosts.

    The prior has the mean and variance of the hosts' own rates (method of
    moments). Documents without a source form one host.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("n"), F.count_if("failed").alias("fails"))
    rates = hosts.agg(F.avg(F.col("fails") / F.col("n")).alias("mean"), F.var_samp(F.col("fails") / F.col("n")).alias("var")).first()
    mean, var = rates["mean"] or 0.0, rates["var"] or 0.0
    weight = min(1000.0, max(2.0, mean * (1 - mean) / var - 1)) if var else 1000.0
    return hosts.select("source", ((F.col("fails") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document row with its measures, ``base_failed`` (a hard rule), ``host_rate`` and ``kept``.

    A null text counts as empty and is rejected. Repeated rows are judged
    alike and each is returned. An empty table gives an empty result. Only
    ``doc_id``, ``text`` and ``source`` are read.
    """
    measured = text_measures(docs)
    hard = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    chars = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    soft = (F.col("n_symbols") > MOST_SYMBOLS_PER_WORD * F.col("n_words")) | (F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_lines")) | ~chars.between(*WORD_CHARS)
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    signs = SYMBOL_WEIGHT * F.col("n_symbols") / words + LINE_WEIGHT * F.col("n_dup_lines") / lines + F.when(chars.between(*WORD_CHARS), 0.0).otherwise(LENGTH_WEIGHT)
    judged = cut_lineage(measured.withColumns({"base_failed": hard, "soft_failed": soft, "failed": hard | soft, "signs": signs}))
    hosts = host_rates(judged).withColumnRenamed("source", "host")
    judged = judged.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    host_odds = F.log(F.col("host_rate") / F.greatest(1 - F.col("host_rate"), F.lit(1e-9)))
    kept = ~F.col("base_failed") & ~(F.col("soft_failed") & F.coalesce(host_odds + F.col("signs") > 0, F.lit(False)))
    return judged.select("doc_id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "soft_failed", "host_rate")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document of the ``documents`` table."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row_key")
