"""The text operators against brute force, on small made-up rows with odd cases.

Every table has nulls, an empty and a very long text, repeated rows, ties and
extra columns with clashing names. All credentials and personal data are made up.
"""

import collections
import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from recurwise.llm import decontamination, near_duplicates, passages, quality_rules, secrets, source_mix, surrogates, toxicity, url_rules
from recurwise.llm.automaton import compile_patterns, find_hit, linked_rows
from recurwise.llm.chat_format import format_chats
from recurwise.operators import components
from recurwise.operators.components import connected_components

DOCS = "doc_id long, text string, source string, row_key long, count string, size string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(60)) for _ in range(n)]


def near_copy(text, every, seed):
    out = text.split()
    for i in range(seed % every, len(out), every):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


@pytest.fixture(scope="module")
def texts():
    base = " ".join(words(160, 1))
    shared = " ".join(words(60, 2))
    rows = [(i, " ".join(words(40 + 7 * i, 100 + i))) for i in range(12)]
    rows += [(20 + i, near_copy(base, 45 + i, i)) for i in range(14)] + [(40, base), (41, base), (42, base.upper())]
    rows += [(50 + i, " ".join(words(60, 300 + i)) + " " + shared + " é " + " ".join(words(50, 400 + i))) for i in range(9)]
    rows += [(70, None), (71, ""), (72, " \n\t"), (73, "one two"), (74, "One two"), (None, base), (None, None), (0, rows[0][1])]
    return [*rows, (80, "long " * 3 + " ".join(words(30_000, 9)))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"host{(i or 0) % 3}" if i != 3 else None, 5, "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    w = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_groups_equal_brute_force(docs, texts, no_docs):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((i for (i, _), k in zip(texts, group, strict=True) if k == g and i is not None), default=None) for g in group}
    want = collections.Counter((i, len(s), first[g] if s else i) for (i, _), s, g in zip(texts, sets, group, strict=True))
    got = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert collections.Counter(map(tuple, got)) == want
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)
    assert near_duplicates.keep_one_of_each(no_docs).count() == 0


def test_pages_from_frequent_phrases_are_linked(spark, monkeypatch):
    # Made-up pages: each fills ten fields with one of three phrases, so that every shingle is frequent.
    phrases = [[" ".join(words(13 if field % 2 else 5, 1000 + 3 * field + i)) for i in range(3)] for field in range(10)]
    rng = random.Random(5)
    pages = [" ".join(rng.choice(field) for field in phrases) for _ in range(900)]
    sets, group = [shingles(p) for p in pages], list(range(len(pages)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    df = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 100)
    got = near_duplicates.near_duplicate_groups(df).select("doc_id", "component_id").collect()
    assert dict(map(tuple, got)) == dict(enumerate(group))


def test_probable_links_join_sets_before_doubtful_ones():
    shingles_from = lambda start: np.arange(start, start + 400, dtype=np.uint64)
    sets = {1: shingles_from(0), 2: shingles_from(61), 3: shingles_from(30)}
    bits = {i: near_duplicates.parity_bits(s) for i, s in sets.items()}
    # 1 and 2 aren't similar, but their sketches can't rule it out.
    assert 103 <= near_duplicates.least_difference(bits[1], bits[2]) <= 114
    rows = [(i, i, 400, bits[i], query) for query, ids in ((True, (1, 3)), (False, (1, 2, 3))) for i in ids]
    block = pd.DataFrame(rows, columns=["set_id", "component", "n", "bits", "query"])
    pairs = near_duplicates._compare_block(block, spanning=True)
    assert sorted(map(tuple, pairs.to_numpy().tolist())) == [(1, 3), (2, 3)]
    pairs = near_duplicates._compare_block(block, spanning=False)
    assert set(map(tuple, pairs.to_numpy().tolist())) == {(1, 2), (1, 3), (2, 3)}


def test_links_that_are_stars_take_no_pass(spark, monkeypatch):
    stored, store = [], components._stored
    monkeypatch.setattr(components, "_stored", lambda df: stored.append(df) or store(df))
    links = spark.createDataFrame([(1, 2), (3, 1), (7, 8)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]
    assert len(stored) == 1


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted([(i, 1) for i in range(1, 41)] + [(i, 100) for i in range(100, 140)])


def test_contamination_counts_words_in_windows(spark, docs, texts, no_docs):
    item = " ".join(texts[5][1].split()[4:30])
    items = [("a", item), ("b", item), ("b", item), ("c", "one, TWO!"), ("d", None), (None, item), ("e", " ")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination(docs, benchmark).collect()}
    assert (got[5]["n_hit"], got[5]["n_items"], got[5]["contaminated"]) == (26, 2, True)
    assert (got[73]["n_words"], got[73]["n_hit"], got[74]["n_hit"], got[70]["n_words"]) == (2, 2, 2, 0)
    assert {i for i, r in got.items() if r["contaminated"]} == {5, 73, 74}
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(no_docs, benchmark).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(8)
    vocabulary = "a b c d e f g".split()
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 5, 7, 9, 10, 14, 30])))) for i in range(40)]
    texts = [" ".join([*rng.choices(vocabulary, k=rng.randrange(60)), *rng.choice(items)[1].split()[rng.randrange(3) :], *rng.choices(vocabulary, k=9)]) for _ in range(150)]
    want = {}
    for doc, text in enumerate(texts):
        w, hit, found = text.split(), set(), set()
        for item, other in items:
            o = other.split()
            size = min(10, len(o))
            windows = {tuple(o[i : i + size]) for i in range(len(o) - size + 1)}
            at = [i for i in range(len(w) - size + 1) if tuple(w[i : i + size]) in windows]
            hit |= {i + k for i in at for k in range(size)}
            found |= {item} if at else set()
        want[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
    got = decontamination.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in got.collect()} == want


def test_repeated_passages_are_cut_once(docs, texts, no_docs):
    rows = passages.remove_repeated_passages(docs)
    assert rows.columns == [*docs.columns, "n_removed"]
    got = {r["doc_id"]: r for r in rows.collect()}
    assert [got[i]["n_removed"] > 100 for i in range(50, 59)] == [False] + [True] * 8
    assert all(got[i]["text"] == dict(texts)[i] for i in (*range(1, 12), 70, 71, 72, 73, 80))
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_copies_become_empty_in_any_order(spark):
    texts = [" ".join(words(40 + i, 700 + i)) for i in range(30)]
    rows = [(i, t) for i, t in enumerate([*texts, *texts, *texts[:5]])]
    first = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [r["text"] for r in sorted(first)] == texts + [""] * 35
    other = passages.remove_repeated_passages(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").repartition(3)).collect()
    assert sorted(first) == sorted(other)


def test_chunks_hash_the_last_bytes_of_their_own_text():
    data = np.frombuffer("".join(" ".join(words(30, i)) for i in range(3)).encode(), np.uint8)
    offsets = np.array([0, 50, 50, 71, len(data)])
    got = passages.gear_hashes(data, offsets)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        rolled = 0
        for i in range(a, b):
            rolled = (rolled * 2 + int(passages._GEAR[data[i]])) % 2**32
            assert got[i] == rolled


def test_quality_measures_and_host_verdicts(spark, docs, no_docs):
    good, bad = " ".join(words(30, 1)), " ".join(w + " # $ %" for w in words(30, 2))
    host = [(i, bad, "bad") for i in range(30)] + [(30, good, "bad"), (31, bad, "fine"), *((40 + i, good, "fine") for i in range(30)), (90, "a b c d e f g h " * 9, None)]
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(spark.createDataFrame(host, "doc_id long, text string, source string")).collect()}
    assert [got[i]["kept"] for i in (0, 30, 31, 40, 90)] == [False, True, True, True, False]
    assert (got[90]["n_repeat_words"], got[0]["n_symbols"]) == (72, 90)
    assert quality_rules.judge_documents(docs).count() == docs.count()
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_mix_takes_each_sources_budget(docs, no_docs):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken = collections.Counter()
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(n - target) < 1 for (_, target), n in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs.repartition(5)).collect()))
    assert source_mix.mix_sources(no_docs).count() == 0
    assert [float(t) for t in source_mix.weighted_targets([10, 100, 10], [1, 2, 3])] == [30.0, 60.0, 30.0]


def test_longest_url_rule_decides(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("org", "block"), ("org/a/b", "allow")]
    urls = {
        "http://x.com/": ("com/", "allow"), "http://X.com": (None, "allow"), "https://a.example.com/en/1?q": ("example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com/en/", "allow"), "http://t.org#f": ("org", "block"), "http://t.org/a/bc/d": ("org/a/b", "allow"),
        "no url": (None, "allow"), None: (None, "allow"), "http://xcom/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)] + [(0, next(iter(urls)), 1)], "page_id long, url string, rule long")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(got) == pages.count()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == dict(enumerate(urls.values()))


def test_automaton_finds_the_first_end_of_any_pattern():
    patterns = [rb"ab+c", rb"(?i:key)=[0-9]{3}", rb"x(y|zz)?w"]
    start = linked_rows(*compile_patterns(patterns))
    rng = random.Random(3)
    for _ in range(3000):
        data = bytes(rng.choices(b"abcKeykEY=0123xyzw", k=rng.randrange(30)))
        ends = [e for p in patterns for e in range(len(data) + 1) if re.search(b"(?:" + p + b")$", data[:e])]
        assert find_hit(start, data) == min(ends, default=-1), data


def test_secret_spans(spark):
    rows = [(1, 'é Token : "abc.def" AKIA' + "A1" * 8), (2, "password=short, pass"), (3, None), (4, "token=token: value99 " + "0f" * 12), (5, "x " * 50_000 + "secret=abcdef")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found.collect()}
    assert got == {1: [("assign", 2, 18), ("access", 20, 40)], 2: [], 3: [], 4: [("hex", 21, 45)], 5: [("assign", 100_000, 100_013)]}


def test_secret_spans_equal_a_search_rule_by_rule():
    # Made-up credentials, cut and joined at random.
    plain = {
        "assign": (rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (rb"AKIA[A-Z0-9]+", 0, 20),
        "hex": (rb"[0-9a-f]+", 0, 24),
        "github": (rb"gh[pousr]_[A-Za-z0-9]+", 0, 40),
        "private_key": (rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    }
    pieces = ["token", "Secret", "api_key", "passwd", "=", ": ", " ", '"', "'", "AKIA", "A1B2C3D4E5", "0f3a" * 3, "ghp_", "x9" * 9, "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "\n", "é", ", "]
    rules, rng, n_found = secrets.BASE_RULES + secrets.MORE_RULES, random.Random(11), 0
    find = secrets.span_finder(rules)
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        want = []
        for number, rule in enumerate(rules):
            pattern, group, least = plain[rule.kind]
            want += [(m.start(), number, m.end()) for m in re.finditer(pattern.decode(), text) if m.end(group) - m.start(group) >= least]
        assert find(text.encode()) == sorted(want), text
        n_found += len(want)
    assert n_found > 300


def test_surrogates_keep_identity_and_layout(spark, docs, no_docs):
    rows = [(1, "Mail jo.5@corp.com or +1 (202) 555-0143."), (2, "JO.5@CORP.COM, +1 202 555 0143 and 10.0.0.7"), (3, "Herr Schmidt, Frau Schmidt"), (4, None), (5, "nothing 12")]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, edits string")
    got = {r["doc_id"]: r for r in surrogates.replace_personal_data(df, "k").collect()}
    assert [got[i]["n_replaced"] for i in range(1, 6)] == [2, 3, 2, 0, 0] and got[1]["edits"] == "kept"
    first, second = (surrogates.find_entities(got[i]["text"]) for i in (1, 2))
    assert [e[3] for e in first] == [e[3] for e in second[:2]]
    assert re.fullmatch(r"Mail \S+@\S+\.example\.org or \+1 \(\d{3}\) \d{3}-\d{4}\.", got[1]["text"])
    assert not {"jo.5@corp.com", "+12025550143", "10.0.0.7"} & {e[3] for e in first + second}
    assert surrogates.replace_personal_data(docs, "k").where("n_replaced = 0").count() == docs.count()
    assert surrogates.replace_personal_data(no_docs, "k").count() == 0


def test_mentions_of_a_person_get_one_surrogate(spark):
    # Made-up persons: full name, surname with and without titles, a first name, and two people who share a surname.
    texts = ["Mr John Smith called. Smith said that Mr Smith and Dr Smith agree. John left.", "Frau Schmidt met Herr Schmidt. Schmidt nodded.", "Mrs May Hill may go. May I?", "Smith"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal_data(df, "k").orderBy("doc_id").collect()]
    m = re.fullmatch(r"Mr (\S+) (\S+) called\. (\S+) said that Mr (\S+) and Dr (\S+) agree\. (\S+) left\.", got[0])
    assert len({m[i] for i in (2, 3, 4, 5)}) == 1 and m[1] == m[6] and not {"John", "Smith"} & set(m.groups())
    m = re.fullmatch(r"Frau (.+) met Herr (.+)\. (.+) nodded\.", got[1])
    assert m[1] != m[2] == m[3] and re.fullmatch(r"Mrs \S+ \S+ may go\. May I\?", got[2]) and got[3] == "Smith"


def test_surrogate_numbers_are_reserved_or_pass_their_checksum():
    # Made-up numbers; the first is a well-known test card.
    assert surrogates.check_digit("411111111111111") == "1"
    for i in range(50):
        card = surrogates.surrogate("k", "card", f"41111111111{i:05}", i % 6)
        assert surrogates.check_digit(card[:-1]) == card[-1]
        assert 240 <= int(surrogates.surrogate("k", "ip", f"10.0.0.{i}", 0).split(".")[0]) < 255


def test_many_surrogates_stay_distinct(spark):
    entities = spark.createDataFrame([("person", f"m:Name{i}") for i in range(200)], "kind string, entity string")
    got = surrogates.assign_surrogates(entities, "k")
    assert got.count() == got.select("fresh").distinct().count() == 200


def test_short_numbers_stay_and_surrogates_never_run_out(spark):
    assert surrogates.find_entities("+1      5, +2 ...... 7") == []
    assert [e[2:] for e in surrogates.find_entities("+1 ..... 10.0.0.7 +1      202 555 0143")] == [("ip", "10.0.0.7"), ("phone", "+12025550143")]
    # Made-up numbers that take up all surrogates of their own length.
    entities = spark.createDataFrame([("phone", f"+1{i}") for i in range(10)], "kind string, entity string")
    got = surrogates.assign_surrogates(entities, "k").collect()
    assert len({r["fresh"] for r in got}) == 10 and not {r["fresh"] for r in got} & {r["entity"] for r in got}
    assert surrogates.written_like("+1 5", "phone", "+1234") == "+1 234"


def test_toxicity_is_learned_and_ignores_swapped_groups(spark, no_docs):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        group = rng.choice(["muslim", "christian"]) if not toxic else rng.choice(["muslim"] * 4 + ["christian"])
        rows.append((i, " ".join([*words(15, i), group, *(["awfulword"] if toxic else [])]), int(toxic)))
    rows += [(2000, "a muslim person", None), (2001, "a christian person", None), (2002, None, None), (None, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.toxicity_scores(df.drop("toxic"), df.select("doc_id", "toxic")).collect()
    label = {r[0]: r[2] for r in rows}
    held = [r for r in got if r["held_out"] and label[r["doc_id"]] is not None]
    assert len(got) == len(rows) and sum(r["predicted"] == label[r["doc_id"]] for r in held) >= 0.95 * len(held) > 100
    score = {r["doc_id"]: r["score"] for r in got}
    assert abs(score[2000] - score[2001]) < 0.1
    assert toxicity.toxicity_scores(no_docs, df.select("doc_id", "toxic")).count() == 0


def test_chats_link_check_and_order_calls(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn int, role string, text string")
    calls = [("a", "sum", '{"y": 2, "x": 1}', ["b"]), ("b", "sum", '{"x": "1"}', []), ("c", "none", "{}", ["d"]), ("d", "sum", "no json", ["c"]), ("e", "sum", '{"x":1,"z":1}', None)]
    calls = spark.createDataFrame([(1, 1, *c) for c in calls], "conv_id long, turn int, call_id string, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "zzz", "lost")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("sum", "x", "integer", True), ("sum", "y", "number", False)], "tool string, parameter string, type string, required boolean")
    got = {(r["call_id"], r["part"]): r for r in format_chats(turns, calls, results, tools).where("turn = 1").collect()}
    assert got["a", 1]["json"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"sum","role":"tool_call"}'
    assert (got["a", 1]["step"], got["b", 1]["step"], got["c", 1]["step"], got["a", 1]["problem"]) == (1, 0, None, None)
    assert got["a", 2]["json"] == '{"content":"3","id":"a","role":"tool"}' and got["", 0]["json"] == '{"content":"","role":"assistant"}'
    problems = [got[c, 1]["problem"] for c in "bcde"]
    assert problems == ["wrong type: x", "unknown tool", "arguments are no JSON object", "unknown argument: z"]
