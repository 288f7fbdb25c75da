"""Operators that compare documents with each other. All texts are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm import lines
from orderflow.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from orderflow.llm.lines import drop_repeated_lines
from orderflow.llm.neighbours import nearest_neighbours, usable_vectors
from orderflow.llm.toxicity import score_toxicity

from helpers import documents, text, words


def edited(value, seed, n):
    own = value.split(" ")
    for i in np.random.default_rng(seed).integers(0, len(own), n):
        own[i] = f"edit{seed}x{i}"
    return " ".join(own)


def brute_force_groups(texts):
    sets = []
    for value in texts:
        own = words((value or "").lower())
        sets.append({tuple(own[i : i + 5]) for i in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} if own else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_equal_brute_force(spark):
    base = [text(i, 120) for i in range(12)]
    texts = base + [edited(base[i % 4], i, i % 7) for i in range(90)] + [base[0].upper(), "a b", "A  b", "a", None, "", " ", None]
    want = brute_force_groups(texts)
    for block in (8_000_000, 900):  # the second cuts every large meeting into blocks
        rows = near_duplicate_groups(documents(spark, texts), block_shingles=block).collect()
        assert [(r["n_shingles"], r["component_id"]) for r in sorted(rows)] == want
    kept = {r["doc_id"] for r in drop_near_duplicates(documents(spark, texts)).collect()}
    assert kept == {g for _, g in want}
    assert near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_repeated_and_nearly_repeated_lines(spark):
    long = text(5, 40)
    texts = [f"{long}\nfirst own line of this text", f"intro words that are new\n{long}", edited(long, 3, 1), "short\nshort", "short", None, "", long]
    rows = {r["doc_id"]: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i]["text"] for i in range(8)] == [texts[0], "intro words that are new", "", "short\nshort", "short", None, "", ""]
    assert [rows[i]["n_lines_dropped"] for i in range(8)] == [0, 1, 1, 0, 0, 0, 0, 1] and rows[0]["component"] == "x"
    assert drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_lines_are_compared_to_their_end_and_without_spaces(spark):
    japanese = "川沿いの古い図書館では毎週土曜日に子どもたちのための朗読会が開かれ近所の人々も静かに耳を傾けている"
    texts = ["See https://www.river.example/stone", "See https://www.cloud.example/paper", japanese, japanese[:-1] + "た"]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(4)] == [*texts[:3], ""]


def test_near_copies_behind_a_different_first_line(spark, monkeypatch):
    narrow = lines._bands
    monkeypatch.setattr(lines, "_bands", lambda of, minima, taken: of.select("line", F.lit(1).alias("band")) if taken == 2 else narrow(of, minima, taken))
    a, b = text(1, 40), text(2, 40)
    texts = [text(3, 40), a, b, edited(a, 1, 1), edited(b, 2, 1), text(4, 40)]
    rows = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(spark, texts).coalesce(1)).collect()}
    assert [rows[i] for i in range(6)] == [*texts[:3], "", "", texts[5]]


def test_similar_lines_are_found_among_many_with_a_common_phrase(spark):
    phrase = "all of these lines begin with the same words "
    texts = [phrase + text(i, 40) for i in range(60)]
    texts += [edited(texts[i % 60], i, 1) for i in range(180)]
    shingles = [{t[i : i + lines.SHINGLE_CHARS] for i in range(len(t) - lines.SHINGLE_CHARS + 1)} for t in texts]
    similar = [(i, j) for j in range(len(texts)) for i in range(j) if 100 * len(shingles[i] & shingles[j]) >= lines.MIN_PERCENT * len(shingles[i] | shingles[j])]
    removed = {r["doc_id"] for r in lines.repeated_lines(documents(spark, texts).coalesce(1)).collect()}
    assert len(similar) > 100 and removed <= {j for _, j in similar}
    assert sum(i in removed or j in removed for i, j in similar) >= 0.95 * len(similar)


def test_lines_of_one_repeated_character_and_clashing_columns(spark):
    texts = ["-" * 30, "-" * 45, "=" * 30, "a line of its own, found here only"]
    table = documents(spark, texts).selectExpr("doc_id", "text", "7 AS dropped", "8 AS line", "9 AS n_lines_dropped", "'x' AS `a.b`")
    rows = sorted(tuple(r) for r in drop_repeated_lines(table).collect())
    assert rows == [(i, "" if i == 1 else t, 7, 8, "x", int(i == 1)) for i, t in enumerate(texts)]


def test_copies_with_short_lines_go_and_short_lines_of_their_own_stay(spark):
    long = text(5, 40)
    texts = [f"{long}\nThe end.", f"{long}\nThe end.", f"A short poem\n{long}", "The end.", None, ""]
    left = corpus_pipeline.line_dedup(spark, documents(spark, texts).withColumn("n_chars", F.lit(0)), "")
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {0: texts[0], 2: "A short poem", 3: "The end.", 4: None, 5: ""}


def test_neighbours_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 16)) * rng.uniform(0.2, 3, (400, 1))
    vectors[100:130] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (905, [1.0]), (906, [])]
    table = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=10).collect()
    hits = 0
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        want = sorted((i for i in range(400) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        own = [r for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert len(own) == 10 and all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(want))
    assert hits >= 0.9 * 200
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # Invented insults mark the toxic texts.
    insults = ["grumblefoot", "snotwit", "bogbrain"]
    texts = [text(i, 50) + (f" {insults[i % 3]} {insults[(i + 1) % 3]} " + text(i, 5) if i % 4 == 0 else "") for i in range(400)] + [None, "", "x" * 9000]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in score_toxicity(docs, docs, labels).collect()}
    held = [i for i in range(400) if rows[i]["held_out"]]
    assert 50 < len(held) < 110
    assert np.mean([rows[i]["predicted"] == (i % 4 == 0) for i in held]) > 0.95
    assert all(0 <= rows[i]["score"] <= 1 and rows[i]["predicted"] == 0 for i in (400, 401, 402))
    assert all(r["predicted"] == 0 for r in score_toxicity(docs, docs, labels.limit(0)).collect())


def test_every_pipeline_stage_takes_odd_and_empty_documents(spark, tmp_path):
    texts = [None, "", "a", text(1, 80), text(1, 80), text(2, 3000), "me@mail.example " + text(3, 40)]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(3, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for start, kept in ((docs, {0, 1, 2, 3, 5, 6}), (docs.limit(0), set())):
        table = start
        for name, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.keep(stage(spark, table, str(tmp_path)), name)
            if name != "packing":
                assert table.columns == docs.columns
        assert {r["doc_id"] for r in table.collect()} == kept
