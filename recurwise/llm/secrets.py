"""Secrets in texts: credentials, access keys, long hexadecimal keys, tokens and private keys.

All rules are compiled into one deterministic automaton, which reads each text
once and stops where any rule's pattern ends. The surrounding stretch of
characters that secrets can have is then read by the same rules' automaton for
matches from a given byte on, whose states tell the rules apart; it gives the
exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurwise.llm.automaton import compile_patterns, find_hit, linked_rows, still_possible
from recurwise.llm.tables import row_key


@dataclass(frozen=True)
class Rule:
    """A kind of secret: longest matches of ``pattern`` that go on for at least ``least`` characters, counted from the first with which the pattern is complete."""

    kind: str
    pattern: bytes
    least: int = 1


BASE_RULES = (
    Rule("assign", rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6),
    Rule("access", rb"AKIA[A-Z0-9]+", 16),
    Rule("hex", rb"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", 36),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
#: Every character that a match of the rules can have.
STRETCH = rb"""[A-Za-z0-9+/_.=:"'\x20-]"""

Span = tuple[int, int, int]


def span_finder(rules: tuple[Rule, ...]) -> Callable[[bytes], list[Span]]:
    """A function that lists (start, number of the rule, end) of a UTF-8 text's secrets, in characters and in order.

    Matches of one rule are leftmost and don't overlap; one that is too short still takes its characters.
    """
    patterns = [r.pattern for r in rules]
    start = linked_rows(*compile_patterns(patterns))
    table, final = compile_patterns(patterns, anywhere=False)
    steps, ended, possible = table.tolist(), final.tolist(), still_possible(table, final).tolist()
    stretch, inside = re.compile(STRETCH + rb"*"), {b for b in range(256) if re.fullmatch(STRETCH, bytes([b]))}

    def matches(text: bytes, begin: int, end: int) -> Iterator[Span]:
        free = [begin] * len(rules)  # where each rule's next match may begin
        wanted, until = 0, begin  # the rules that may begin a match, up to the next one that joins them
        for at in range(begin, end):
            if at == until:
                wanted = sum(1 << n for n, since in enumerate(free) if since <= at)
                until = min((since for since in free if since > at), default=end)
            state = steps[0][text[at]]
            if not possible[state] & wanted:
                continue
            first, last, to = {}, {}, at + 1
            while possible[state] & wanted:
                if hits := ended[state] & wanted:
                    first.setdefault(hits, to)
                    last[hits] = to
                if to == end:
                    break
                state, to = steps[state][text[to]], to + 1
            for n, rule in enumerate(rules):
                if stops := [last[hits] for hits in last if hits >> n & 1]:
                    free[n], until = max(stops), at + 1
                    if free[n] - min(first[hits] for hits in first if hits >> n & 1) + 1 >= rule.least:
                        yield at, n, free[n]

    def find(text: bytes) -> list[Span]:
        spans, done, chars = [], 0, 0
        while (hit := find_hit(start, text, done)) >= 0:
            begin, end = hit, stretch.match(text, hit).end()
            while begin > done and text[begin - 1] in inside:
                begin -= 1
            chars += len(text[done:begin].decode())
            spans += [(chars + a - begin, n, chars + b - begin) for a, n, b in matches(text, begin, end)]
            chars, done = chars + end - begin, end
        return sorted(spans)

    return find


def _scan(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = span_finder(rules)
        for batch in batches:
            found = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in find(t.as_py() or b"")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(found, pa.list_(kind))], ["doc_id", "row_key", "spans"])

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Per document row: doc_id, row_key and the ``spans`` (kind, start, end) of its secrets, by start and rule.

    Offsets count characters, ends are exclusive. Null and empty texts have
    none; repeated rows are each returned. Only ``doc_id`` and ``text`` are read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_scan(rules), "doc_id long, row_key long, spans array<struct<kind: string, start: long, end: long>>")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document of the ``documents`` table."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = [r.kind for r in BASE_RULES]
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
