"""Periodic runs, conversation repair and the quality model on small made-up rows with odd cases."""

import hashlib
import heapq
import random
import re

import numpy as np

from recurwise.llm import conversation_repair, periodic_runs, quality_model


def runs_by_hand(words):
    """Every run, found by trying all periods."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            run = words[i : j + period]
            shorter = any(all(run[x] == run[x + q] for x in range(len(run) - q)) for q in range(1, period))
            if j > i and len(run) >= max(6, 4 * period) and not shorter:
                found.add((i, len(run), period))
            i = j + 1
    return sorted(found)


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(26))]
        period = rng.randrange(1, 7)
        words = rng.choice([words, words[:3] + [words[i % period % len(words)] for i in range(len(words))] + words[5:9]])
        assert list(map(tuple, periodic_runs.find_runs(np.array(words, np.int64)))) == runs_by_hand(words), words


def test_texts_without_repeats(spark):
    prose = " ".join(f"w{i}" for i in range(20_000))
    rows = [(1, "x " + "a b c " * 5 + "a\ty"), (2, "A a " * 3), (3, "é " * 6), (4, None), (5, ""), (6, " \n"), (None, "no no no no no no"), (7, prose + " up and down" * 4), (3, "é " * 6)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["text"]) for r in got}
    assert found == {
        1: ([(1, 16, 3)], "x a b c y"), 2: ([], "A a A a A a"), 3: ([(0, 6, 1)], "é"), 4: ([], ""), 5: ([], ""), 6: ([], ""),
        None: ([(0, 6, 1)], "no"), 7: ([(20_000, 12, 3)], prose + " up and down"),
    }
    summary = {r["doc_id"]: r for r in periodic_runs.run_summary(docs).collect()}
    assert tuple(summary[1])[:6] == (1, 1, 1, 16, 3, 5333) and summary[1]["runs_sha256"] == hashlib.sha256(b"1,16,3\n").hexdigest()
    assert tuple(summary[4])[:6] == (4, 0, None, None, None, None)
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0


def least_audit_by_search(rows):
    """The cheapest edits, the first in ASCII order among equals, by a shortest-path search."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, out = heapq.heappop(heap)
        state = (i, out if len(out) < 2 else out[-1] + "+")
        if state in seen:
            continue
        seen.add(state)
        if 2 * i == len(rows) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit
        wanted = "a" if out.endswith("u") else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, out + wanted))
        if 2 * i < len(rows):
            role, fault = rows[2 * i : 2 * i + 2]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, out))
            if fault in "-t":
                heapq.heappush(heap, (cost + 2 + (fault == "t"), audit + "R", i + 1, out + wanted))
                if role == wanted or role == "s" and not out:
                    heapq.heappush(heap, (cost + (fault == "t"), audit + "K", i + 1, out + role))


def test_least_audits_equal_a_search():
    rng = random.Random(4)
    rows = ["".join(rng.choice("suaauuao") + rng.choice("---tbd") for _ in range(rng.randrange(12))) for _ in range(1500)]
    costs, audits = conversation_repair.least_audits(rows)
    assert list(zip(costs, audits, strict=True)) == [least_audit_by_search(r) for r in rows]
    assert conversation_repair.least_audits([]) == ([], [])


def test_repaired_conversations(spark):
    # Made-up chats: a good one, one of every fault, one that can't be saved, a very long one and one without a number.
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(None, None, None), (0, "user", "One?"), (0, "user", "One?"), (3, "assistant", "Two"), (5, "assistant", "Three.")],
        3: [(0, "tool", " ")],
        4: [(i, "assistant" if i % 2 else "user", f"{i}.") for i in range(9000)],
        None: [(7, "user", "Alone.")],
    }
    turns = spark.createDataFrame([(c, *t, 1) for c, rows in chats.items() for t in rows], "conv_id long, turn int, role string, text string, place int")
    report, repaired = conversation_repair.repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK") and got[4] == (0, 0, 0, 0, 0, 0, "K" * 9000)
    assert got[2] == (3, 1, 1, 1, 3, *least_audit_by_search("ob" + "u-" + "ud" + "at" + "a-"))
    assert got[3] == (0, 1, 0, 0, 0, 3, "D") and got[None] == (0, 0, 0, 0, 0, 2, "KI")
    texts = {}
    for r in repaired.orderBy("place").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[None] == ["user:Alone.", "assistant:"] and texts[1] == [f"{r}:{t}" for _, r, t in chats[1]] and 3 not in texts
    digests = dict(map(tuple, conversation_repair.conversation_digests(repaired).collect()))
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    report, repaired = conversation_repair.repair_conversations(turns.limit(0))
    assert report.count() == repaired.count() == 0


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    spoil = [lambda w: w + "$$", str.upper, lambda w: "same"]  # made-up junk: symbols, capitals, one word only
    rows = [(i, " ".join(map(spoil[i % 3] if i % 4 == 0 else str, (word() for _ in range(rng.randrange(20, 90))))), int(i % 4 > 0)) for i in range(900)]
    rows += [(2000, None, None), (2001, "", None), (None, "text", 1), (2002, "word " * 40_000, None), (1, rows[1][1], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_model.quality_scores(df.withColumn("score", df.doc_id), df.select("doc_id", "quality")).collect()
    label = {r[0]: r[2] for r in rows}
    held = [r for r in got if r["held_out"] and label[r["doc_id"]] is not None]
    assert len(got) == len(rows) and sum(r["predicted"] == label[r["doc_id"]] for r in held) >= 0.95 * len(held) > 100
    score = {r["doc_id"]: r["score"] for r in got}
    assert all(0 <= s <= 1 for s in score.values()) and score[2000] == score[2001] and score[2002] < 0.3
    assert {r["score"] for r in quality_model.quality_scores(df, df.select("doc_id", "quality").limit(0)).collect()} == {0.5}
    assert quality_model.quality_scores(df.limit(0), df.select("doc_id", "quality")).count() == 0


def test_a_pair_of_measures_is_learned():
    # Good where exactly one of two measures is high: no sum of single tables can tell that.
    rng = np.random.default_rng(3)
    measures = rng.random((12_000, len(quality_model.MEASURES)))
    good = ((measures[:, 2] > 0.5) ^ (measures[:, 5] > 0.5)).astype(float)
    model = quality_model.fit(measures[:9000], good[:9000])
    assert ((model.scores(measures[9000:]) > 0.5) == good[9000:]).mean() > 0.95
