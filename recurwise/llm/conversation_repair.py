"""Conversations brought into a form that chat training accepts, by the cheapest edits.

A good conversation is an optional system turn followed by user and assistant
turns in alternation, or nothing. Rows may be kept, given another role or
deleted, and empty turns may be inserted. Blank and repeated rows must go, and
keeping a truncated one costs a little.

The edits of a conversation are written as a string of letters, its audit. A
dynamic program finds the least cost from each row on, for each kind of turn
that may come next. Of several cheapest audits the first in ASCII order is
taken: the nodes on cheapest paths are ranked by the first 1, 2, 4, ... letters
of their audits, with pointers that jump as many letters ahead. The ranks
choose among the possible beginnings, and the pointers list the path.

Rows meet as two letters each, so that even the longest conversation is small
in the task that repairs it. Its texts stay in Spark's shuffles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurwise.llm.tables import cut_lineage
from recurwise.operators.maintenance import number_rows

DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Letters of the edits in ASCII order; rank 0 is the end of an audit.
EDITS = " DIKR"
#: Rows whose letters are first joined to one string.
BLOCK_ROWS = 4096

#: What may come next: nothing at all, the system turn, the first user turn, an assistant turn, a user turn or the end.
NOTHING, SYSTEM, FIRST_USER, ASSISTANT, NEXT = range(5)
_AFTER_ROLE = np.array([-1, -1, ASSISTANT, NEXT, ASSISTANT])
_NEVER = 1 << 40


def least_costs(rows: str) -> np.ndarray:
    """Cost of the cheapest edits from each row on, for each kind of turn that may come next; ``rows`` has two letters a row."""
    never = _NEVER
    nothing, system, first, assistant, following = 0, never, 2 * INSERT_COST, INSERT_COST, 0
    costs = [(nothing, system, first, assistant, following)]
    for at in range(len(rows) - 2, -1, -2):
        role, fault = rows[at], rows[at + 1]
        a, f, s = assistant, following, first
        nothing, system, first, assistant, following = nothing + DELETE_COST, system + DELETE_COST, s + DELETE_COST, a + DELETE_COST, f + DELETE_COST
        if fault in "-t":
            keep = TRUNCATED_COST if fault == "t" else 0
            to_user, to_assistant = keep + (0 if role == "u" else ROLE_COST), keep + (0 if role == "a" else ROLE_COST)
            first, following, assistant = min(first, to_user + a), min(following, to_user + a), min(assistant, to_assistant + f)
            if role == "s":
                system = min(system, keep + s)
        assistant, following = min(assistant, INSERT_COST + following), min(following, INSERT_COST + assistant)
        first = min(first, INSERT_COST + assistant)
        costs.append((nothing, system, first, assistant, following))
    return np.minimum(np.array(costs[::-1], np.int64), never)


def first_edits(costs: np.ndarray, role: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node (row, next turn): the first letter in ASCII order that begins a cheapest audit, and the node it leads to.

    ``role`` and ``fault`` have an entry for each row of ``costs``; the row
    after a conversation's last one has the fault "e".
    """
    n = len(costs)
    letter, target = np.zeros((n, 5), np.int8), np.arange(5 * n).reshape(n, 5)
    known = costs < _NEVER
    below = np.vstack([costs[1:], np.full((1, 5), _NEVER)])
    node = np.arange(n) * 5
    kept = np.where(fault == "t", TRUNCATED_COST, 0)
    free = (fault == "t") | (fault == "-")
    for state in (FIRST_USER, ASSISTANT, NEXT):  # from the last letter to the first, which thus wins
        after, wanted = _AFTER_ROLE[state], "a" if state == ASSISTANT else "u"
        cost = costs[:, state] - kept - below[:, after]
        for edit, hit in (("R", free & (cost == ROLE_COST) & (role != wanted)), ("K", free & (cost == 0) & (role == wanted)), ("I", costs[:, state] == INSERT_COST + costs[:, after])):
            letter[hit, state] = EDITS.index(edit)
            target[hit, state] = node[hit] + after + (0 if edit == "I" else 5)
    hit = free & (role == "s") & known[:, SYSTEM] & (costs[:, SYSTEM] == kept + below[:, FIRST_USER])
    letter[hit, SYSTEM], target[hit, SYSTEM] = EDITS.index("K"), node[hit] + 5 + FIRST_USER
    hit = known & (fault != "e")[:, None] & (costs == DELETE_COST + below)
    letter[hit] = EDITS.index("D")
    target[hit] = np.broadcast_to(node[:, None] + np.arange(5), (n, 5))[hit] + 5
    return letter.ravel(), target.ravel()


def least_audits(conversations: list[str]) -> tuple[list[int], list[str]]:
    """Cost and audit of each conversation, given two letters for each row: its role's initial and its fault."""
    costs = [least_costs(rows) for rows in conversations]
    if not costs:
        return [], []
    rows = np.array(list("".join(c + " e" for c in conversations))).reshape(-1, 2)
    begin = np.cumsum([0, *(len(c) for c in costs[:-1])])
    costs = np.concatenate(costs)
    letter, pointer = first_edits(costs, rows[:, 0], rows[:, 1])

    least = costs[begin, :3].min(axis=1)
    which, start = np.nonzero(costs[begin, :3] == least[:, None])
    # Paths of all cheapest beginnings: (beginning, letter's place, node); each jump doubles their lengths.
    path, place, node = np.arange(len(which)), np.zeros(len(which), np.int64), begin[which] * 5 + start
    heads, rank, jump = node, letter.astype(np.int64), 1
    live = letter[node] > 0
    path, place, node = path[live], place[live], node[live]
    while (letter[pointer] > 0).any():
        further = pointer[node]
        live = letter[further] > 0
        path, place, node = np.append(path, path[live]), np.append(place, place[live] + jump), np.append(node, further[live])
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer, jump = pointer[pointer], 2 * jump
    order = np.lexsort((rank[heads], which))
    chosen = order[np.append(True, np.diff(which[order]) > 0)]
    order = np.lexsort((place, path))
    letters = np.array(list(EDITS))[letter[node[order]]]
    bounds = np.searchsorted(path[order], np.arange(len(which) + 1))
    return least.tolist(), ["".join(letters[bounds[i] : bounds[i + 1]]) for i in chosen]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("rows").to_pylist()
        cost, audit = least_audits(rows)
        illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(r[::2], r[2::2], strict=False)) for r in rows]
        counts = [pa.array([r[1::2].count(fault) for r in rows], pa.int64()) for fault in "bdt"]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("first"), *counts, pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
            ["conv_id", "first", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
        )


def _edited_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that audits leave: where each stands, the number of the row it comes from and its new role, if any."""
    for batch in batches:
        for conv_id, first, audit, system in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "first", "audit", "system")), strict=True):
            edits = np.frombuffer(audit.encode(), np.uint8)
            inserted, stays = edits == ord("I"), edits != ord("D")
            number = first + np.cumsum(~inserted) - 1
            turn = np.cumsum(stays) - 1 - int(system)
            new = np.where(turn % 2 == 0, "user", "assistant")[stays]
            for a in range(0, len(new), BLOCK_ROWS):
                part = slice(a, a + BLOCK_ROWS)
                own = inserted[stays][part]
                roles = pa.array(new[part], pa.string(), mask=(edits == ord("K"))[stays][part])
                place = pa.array(np.arange(a, a + len(own)))
                yield pa.RecordBatch.from_arrays([pa.array([conv_id] * len(own), pa.int64()), place, pa.array(number[stays][part], mask=own), roles], ["conv_id", "place", "number", "new_role"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    The first result has conv_id, gaps (turn numbers missing between the first
    and last), blank, duplicate and truncated (rows with such a fault, each
    row's first one), illegal (neighbouring roles out of order), cost and
    audit. The second has conv_id, place, role and text.

    Rows are ordered by ``turn``, nulls first, then role and text. Null roles
    and texts count as one space, which makes such a text blank. A null
    conv_id is a conversation too. An empty table gives empty results. Only
    ``conv_id``, ``turn``, ``role`` and ``text`` are read.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = number_rows(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], start=0, name="number")
    # A row is a repeat unless its number is the lowest of its role and text.
    new = rows.groupBy("conv_id", "role", F.xxhash64("text"), F.crc32(F.col("text").cast("binary"))).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("new"))
    last = F.regexp_extract("text", r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    facts = rows.select("conv_id", "turn", "number", F.substring("role", 1, 1).alias("initial"), last.alias("last")).join(new, "number", "left")
    fault = F.when(F.col("last") == "", "b").when(F.col("new").isNull(), "d").when(~F.col("last").isin(*".!?"), "t").otherwise("-")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    facts = facts.select("conv_id", "turn", F.struct("number", F.concat(initial, fault).alias("letters")).alias("row"))

    joined = lambda rows, letters: F.array_join(F.transform(F.sort_array(F.collect_list(rows)), lambda r: r[letters]), "")
    blocks = facts.groupBy("conv_id", F.expr(f"row.number div {BLOCK_ROWS}").alias("block")).agg(F.min("row.number").alias("first"), joined("row", "letters").alias("letters"))
    whole = blocks.groupBy("conv_id").agg(F.min("first").alias("first"), joined(F.struct("block", "letters"), "letters").alias("rows"))
    result = "conv_id long, first long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    report = cut_lineage(whole.mapInArrow(_repair, result))

    listed = rows.groupBy("conv_id").agg(F.min("turn").alias("lo"), F.max("turn").alias("hi"), F.count_distinct("turn").alias("turns"))
    gaps = listed.select(F.col("conv_id").alias("id"), F.coalesce(F.col("hi") - F.col("lo") + 1 - F.col("turns"), F.lit(0)).alias("gaps"))
    described = report.join(gaps, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    # An audit begins with a system turn if the first row that stays is a kept one of that role.
    opening = F.col("first") + F.length(F.regexp_extract("audit", "^(D*)K", 1))
    roles = rows.select("number", F.col("role").startswith("s").alias("is_system"))
    opens = report.where(F.col("audit").rlike("^D*K")).select(opening.alias("number"), F.col("first").alias("at")).join(roles, "number").select("at", "is_system")
    edits = report.join(opens, F.col("first") == F.col("at"), "left").select("conv_id", "first", "audit", F.coalesce("is_system", F.lit(False)).alias("system"))
    kept = edits.mapInArrow(_edited_rows, "conv_id long, place long, number long, new_role string")
    repaired = kept.join(rows.select("number", "role", "text"), "number", "left")
    return described, repaired.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple[int | None, str]] = []
    now, digest = None, None
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            line = f"{role}:{text}".encode()
            if digest is None or conv_id != now:
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256(line)
            else:
                digest.update(b"\n" + line)
    if digest is not None:
        done.append((now, digest.hexdigest()))
    ids, digests = zip(*done, strict=True) if done else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "digest"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, digest): SHA-256 of each conversation's ``role:text`` lines, read one after the other by ``place``."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return ordered.mapInArrow(_digests, "conv_id long, digest string")
