"""Toxicity: the term automaton against plain edit distance, and accuracy on held-out texts.

All texts and the insults in them are made up for these tests.
"""

from __future__ import annotations

import os
import random

from pulsetags.llm import toxicity
from tests.llm.test_corpus import prose

INSULTS = ["grumbel", "snorkwit", "blitherpox", "vexnard"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_automaton_finds_all_words_within_one_edit():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(40)})
    words = ["".join(rng.choice("abéx") for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    for word, term, n in zip(words, *(x.tolist() for x in toxicity.TermAutomaton(terms).match(words))):
        near = [t for t in terms if t == word or len(t) >= 4 and edits(t, word) <= 1]
        expected = word if word in near else min(near, default=None)
        assert (terms[term] if term >= 0 else None, n) == (expected, int(bool(near) and expected != word)), word
    assert toxicity.TermAutomaton([]).match(["a", ""])[0].tolist() == [-1, -1]


def labelled(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = prose(seed * 10_000 + i, rng.randint(30, 90)).split()
        kind = i % 4  # 0: insults, 1: the same insults quoted, else neither
        for _ in range(3 if kind < 2 else 0):
            term = rng.choice(INSULTS)
            words.insert(rng.randrange(len(words)), f'"{term}"' if kind else term.title())
        rows.append((" ".join(words), int(kind == 0)))
    return rows


def test_held_out_texts_misspelled_and_quoted(spark):
    examples = spark.createDataFrame(labelled(1, 800), "text string, toxic int")
    tests = labelled(2, 200)
    rows = [(i, text) for i, (text, _) in enumerate(tests)]
    rows += [(1000, f"{prose(1, 20)} you gr*mbel {prose(2, 20)}"), (1001, None), (1002, ""), (1002, ""), (None, prose(3, 40))]
    found = toxicity.score_toxicity(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, term string"), examples).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == len(rows)
    assert sum((score[i] >= 0.7) == bool(toxic) for i, (_, toxic) in enumerate(tests)) >= 190
    assert score[1000] >= 0.7 and score[1001] == score[1002] == score[None] < 0.2
    assert {(r["term"], r["place"]) for r in found if r["doc_id"] == 1000} == {("grumbel", len(f"{prose(1, 20)} you ".encode()))}


def test_tables_without_labels_or_documents(spark, tmp_path):
    nothing = spark.createDataFrame([], "text string, toxic int")
    docs = spark.createDataFrame([(1, "grumbel")], "doc_id long, text string")
    assert [r["score"] for r in toxicity.score_toxicity(docs, nothing).collect()] == [0.5]
    assert toxicity.score_toxicity(docs.limit(0), nothing).count() == 0
    spark.createDataFrame([(i, t) for i, (t, _) in enumerate(labelled(3, 400))], "doc_id long, text string").write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(i, x) for i, (_, x) in enumerate(labelled(3, 400))], "doc_id long, toxic int").write.parquet(
        os.path.join(tmp_path, "labels.parquet"))
    found = toxicity.document_toxicity(spark, str(tmp_path)).where("held_out").collect()
    right = sum(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in found)
    assert 100 < len(found) < 170 and right >= 0.9 * len(found)
