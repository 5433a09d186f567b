"""The whole corpus pipeline on made-up documents with odd rows and a column named like an internal one."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long, row_key string, taken string"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(60)) for _ in range(n))


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    leaked = prose(900, 15)
    texts = [prose(i) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (50, texts[1]), (51, texts[2] + " end"), (52, None), (53, ""), (54, "too short")]
    rows += [(55, prose(55) + " " + leaked), (None, prose(56)), (57, prose(57) + " write to jo@corp.com")]
    docs = spark.createDataFrame([(i, t, None if i == 3 else f"s{(i or 0) % 2}", len(t or ""), "own", "mine") for i, t in rows], COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", leaked), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, scratch)
        assert kept.columns == before.columns, name
    got = {r["doc_id"]: r for r in kept.collect()}
    assert kept.count() == len(got) == 42 and set(got) == {*range(40), None, 57}
    assert all(got[i]["text"] == texts[i] and got[i]["row_key"] == "own" for i in range(40))
    assert "jo@corp.com" not in got[57]["text"] and got[57]["n_chars"] == len(got[57]["text"])

    mixed = corpus_pipeline.run(spark, scratch)
    assert mixed.columns == [*(c for c in docs.columns if c != "taken"), "taken"] and 0 < mixed.count() <= 42


def test_an_empty_table_gives_an_empty_mix(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
