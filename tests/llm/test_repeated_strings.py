"""Removal of repeated strings against marking every window; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pulsetags.llm import suffix_dedup


@pytest.mark.parametrize("length", [8, 23, 60])
def test_bytes_left_equal_marking_every_window(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(5, 150))) for _ in range(12)]
    fresh = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 60)))
    texts = ["".join(rng.choice([rng.choice(parts), fresh(), "xyz" * rng.randint(1, 30)]) for _ in range(rng.randint(0, 6))) for _ in range(120)]
    raw = [t.encode() for t in texts]
    times = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    expected = []
    for r in raw:
        gone = {k for i in range(len(r) - length + 1) if times[r[i:i + length]] > 1 for k in range(i, i + length)}
        expected.append(bytes(b for k, b in enumerate(r) if k not in gone))
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, owner int, spans string")
    found = suffix_dedup.remove_repeats(docs.repartition(3), length).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == dict(enumerate(expected))
    assert {(r["owner"], r["spans"]) for r in found} == {(7, "x")}


def test_passages_too_short_to_remove_are_counted(spark, tmp_path):
    rng = random.Random(55)
    prose = lambda n: " ".join("".join(rng.choice("abcdeghiklmnorstuw") for _ in range(rng.randint(3, 7))) for _ in range(n))
    short, long, brief = prose(52), prose(120), prose(20)
    texts = [f"{prose(90)}\n{part}\n{prose(90)}" for part in (short, short, long, long, brief, brief)] + [None]
    assert 200 < len(short) < 390 and len(long) > 400 and len(brief) < 190
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in suffix_dedup.document_repeats(spark, str(tmp_path)).collect()}
    assert [found[i]["n_removed"] for i in range(7)] == [0, 0, len(long) + 2, len(long) + 2, 0, 0, 0]
    assert [found[i]["n_repeated"] for i in range(7)] == [len(short) + 2] * 2 + [len(long) + 2] * 2 + [0] * 3
