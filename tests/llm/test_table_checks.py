"""Manifest proofs, token counts and the filter audit against plain versions. All texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from orderflow.llm import tokencounts
from orderflow.llm.filteraudit import audit_filters
from orderflow.llm.manifest import lower_cased_third, verify_documents
from orderflow.llm.tokencounts import count_tokens

from helpers import text, words

ODD = [None, "", " ", "a", "É A\n", "x" * 5000, text(2, 3000)]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, hash string, size int, part string"


def table(spark, rows):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(*r, "h", 1, "p") for r in rows], DOCUMENTS)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, value):
    doc, _, lang, source, n_chars = row
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, value)])


def build(hashes):
    """The root over a list of hashes, and for each one the hashes before and after it on every level."""
    paths = [[] for _ in hashes]
    groups = [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        for k, group in enumerate(groups):
            run, place = hashes[k // 8 * 8 : k // 8 * 8 + 8], k % 8
            for i in group:
                paths[i].append(("".join(run[:place]), "".join(run[place + 1 :])))
        groups = [sum(groups[k : k + 8], []) for k in range(0, len(groups), 8)]
        hashes = [digest(*hashes[k : k + 8]) for k in range(0, len(hashes), 8)]
    return hashes[0], paths


def test_proofs_equal_a_tree_built_in_memory(spark):
    sizes = {None: 1, "": 8, "B": 9, "a": 65, "é": 70}
    rows = [(i * 5 + j, ODD[j % len(ODD)] if j < 20 else f"Text {j}", lang, None if j % 3 else "s", j) for i, (lang, n) in enumerate(sizes.items()) for j in range(0, n)]
    rows = [(100 * k, *r[1:]) for k, r in enumerate(rows)]
    got = {r["doc_id"]: r for r in verify_documents(table(spark, rows), lower_cased_third()).collect()}
    by_lang = {lang: [r for r in rows if r[2] == lang] for lang in sizes}
    trees = {lang: build([leaf(r, r[1]) for r in own]) for lang, own in by_lang.items()}
    root, upper = build([subroot for subroot, _ in trees.values()])
    assert len(got) == len(rows)
    for (lang, own), above in zip(by_lang.items(), upper):
        subroot, paths = trees[lang]
        for row, path in zip(own, paths):
            value = row[1]
            if value and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                value = re.sub("[A-Z]", lambda m: m[0].lower(), value)
            folded = leaf(row, value)
            for before, after in path + above:
                folded = digest(before, folded, after)
            proof = digest(*[before + after for before, after in path + above])
            assert tuple(got[row[0]]) == (row[0], leaf(row, row[1]), subroot, root, proof, folded, folded == root)
    assert {r["verified"] for r in got.values()} == {True, False}


def test_manifests_of_one_language_one_document_and_none(spark):
    rows = [(1, "A", "en", "s", 1), (1, "A", "en", "s", 1), (None, None, "en", None, None)]
    docs = table(spark, rows)
    assert [r["verified"] for r in verify_documents(docs).collect()] == [True] * 3
    alone = verify_documents(docs.where("doc_id IS NULL"), F.lit("changed")).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] != alone["folded_root"] and alone["proof_sha256"] == digest()
    assert verify_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [tokencounts.COMMON_WORDS, 3])  # with 3, nearly every pre-token is joined
def test_token_counts_equal_the_tokenizer(spark, monkeypatch, common):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(tokencounts, "COMMON_WORDS", common)
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.VOCABULARY))
    texts = [*ODD, "a  <|endoftext|> b<|endoftext|>", "  two\n\n lines\t\t x ", "it's 12 o'clock!!! 日本 🎉　\x1c é", *[text(i, 90) for i in range(30)]]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(0, "same id", None, None, None)]
    got = sorted(tuple(r) for r in count_tokens(table(spark, rows)).collect())
    n = [len(reference.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    assert got == sorted((r[0], len((r[1] or "").encode()), k, k > 512) for r, k in zip(rows, n))
    assert count_tokens(table(spark, rows).limit(0)).count() == 0


def failed_filters(value, is_copy):
    own = words(value)
    return {
        "A": len(own) < 200,
        "B": 100 * len(set(own)) < 50 * len(own),
        "C": 100 * len(re.findall("[A-Z]", value)) > 3 * len(value),
        "D": bool(re.search(r"[#$%&*|]", value)),
        "E": is_copy,
    }


def test_filter_audit_equals_a_loop_over_all_orders(spark):
    long = text(1, 250)
    texts = [*ODD, long, long, "# " + long, long.upper(), "w " * 300, "", None, text(3, 210), text(3, 210), long]
    rows = [(i, t, [None, "en", ""][i % 3], None, None) for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 5 == 0), "x") for i in range(0, len(rows), 2)] + [(1, None, None, "x"), (999, 1, 1, "x")]
    marks = {i: (q == 1, t == 1) for i, q, t, _ in labels}
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int, failed string")
    result = audit_filters(table(spark, rows), labels)
    got = {(r["part"], r["filter_order"], r["step"]): r for r in result.collect()}
    assert len(got) == 2 * 600
    plain = [t or "" for t in texts]
    failed = [failed_filters(t, t in plain[:i]) for i, t in enumerate(plain)]
    for part in ("", "en"):
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = list(own)
            for step, x in enumerate(order, 1):
                removed, r = [i for i in left if failed[i][x]], got[part, order, step]
                left = [i for i in left if not failed[i][x]]
                removed_by[x] += len(removed)
                assert (r["kept"], r["removed"]) == (len(left), len(removed))
                assert r["redundant"] == sum(failed[i][x] for i in own) - len(removed)
                assert r["unique_fails"] == sum(failed[i][x] and sum(failed[i].values()) == 1 for i in own)
                assert (r["good_lost"], r["toxic_lost"]) == tuple(sum(marks.get(i, (0, 0))[k] for i in removed) for k in (0, 1))
        assert all(r["shapley"] == removed_by[o[s - 1]] for (p, o, s), r in got.items() if p == part)
    assert audit_filters(table(spark, rows).limit(0), labels).count() == 0
