"""The whole pipeline on a small corpus, made up for the test, with known repeats, copies, secrets and languages."""

import random

import corpus_pipeline

SECRET = "password = " + "Qx7" * 6  # made up


def corpus():
    rng = random.Random(11)
    words = {"en": ["the", "of", "house", "white", "with", "thing", "which", "where", "north", "how"], "fr": ["le", "été", "où", "maison", "être", "déjà", "leçon", "forêt", "près", "âge"]}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "t", "r"]) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["en", "fr"] * 60)]
    line = text("en", 30)
    rows += [(200, f"{text('en', 40)}\n{line}", None), (201, f"{text('en', 40)}\n{line}", None)]  # a repeated line
    near = text("fr", 200).split()
    rows += [(210, " ".join(near), None), (211, " ".join([*near[:100], "maison", "maison", *near[100:]]), None)]  # near copies
    rows += [(220, f"{text('en', 30)} {SECRET} {text('en', 30)}", None), (230, "12 34 56", None), (231, None, None), (232, "", None)]
    rows += [(240, text("fr", 50), None), (240, None, None)]  # delivered twice
    return rows


def test_every_stage_takes_effect(spark, tmp_path):
    docs, seen = spark.createDataFrame(corpus(), "doc_id long, text string, lang string"), {}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.collect()
    texts = {name: {r.doc_id: r.text for r in rows} for name, rows in seen.items() if name != "packing"}
    assert set(texts["language"]) == {*range(120), 200, 201, 210, 211, 220, 240} and len(seen["language"]) == 126
    assert len(texts["lines"][200].split("\n")) == 2 and len(texts["lines"][201].split("\n")) == 1
    assert set(texts["lines"]) - set(texts["near_duplicates"]) == {211}
    assert SECRET[11:] in texts["near_duplicates"][220] and SECRET[11:] not in texts["secrets"][220]
    assert {r.doc_id for r in seen["packing"]} == set(texts["secrets"])
    ends = {}
    for r in seen["packing"]:
        ends.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in ends.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 4096
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["packing"])


def test_an_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
