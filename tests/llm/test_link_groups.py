"""Groups of links against a plain search, long chains and hubs included; near-duplicate groups with common columns forced."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from pulsetags.llm import jaccard_join, tokens
from pulsetags.llm.link_groups import link_groups
from tests.llm.test_corpus import edited, groups_by_all_pairs, prose


def test_groups_of_chains_hubs_and_random_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(3000)] + [(10_000, 10_001 + i) for i in range(2000)] + [(-5, -5)]
    links += [tuple(rng.sample(range(20_000, 24_000), 2)) for _ in range(2500)]
    rng.shuffle(links)
    group = {n: n for link in links for n in link}

    def root(n):
        while group[n] != n:
            group[n] = n = group[group[n]]
        return n

    for a, b in links:
        group[root(a)] = root(b)
    got = {r["node"]: r["component"] for r in link_groups(spark.createDataFrame(links, "src bigint, dst bigint").repartition(7)).collect()}
    assert set(got) == set(group) and len({(got[n], root(n)) for n in got}) == len({root(n) for n in got}) == len(set(got.values()))
    assert link_groups(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_with_common_columns_equal_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(jaccard_join, "COMMON", 4)
    rng = random.Random(seed)
    bases = [prose(1000 * seed + i, rng.randint(20, 80)) for i in range(12)]
    texts = {}
    for i in range(300):
        words = edited(rng.choice(bases), *(rng.randrange(20) for _ in range(rng.randrange(4)))).split()
        texts[i] = " ".join(words[:rng.randint(15, len(words))] + prose(i, rng.randrange(4)).split())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicate_groups(docs).collect()} == groups_by_all_pairs(texts)


def test_few_copies_of_one_text_are_compared_pairwise(spark, monkeypatch):
    """Shortened copies have no n-grams of their own, yet most other copies are too far from them to link."""
    rng = random.Random(5)
    base = prose(77, 200)
    texts = {0: base} | {i: edited(base, *(rng.randrange(200) for _ in range(3))) for i in range(1, 100)}
    texts |= {100 + i: " ".join(base.split()[i:160 + i]) for i in range(40)}
    compared = []

    def counted(docs, pairs, width, percent):
        compared.append(pairs.count())
        return matching_pairs(docs, pairs, width, percent)

    matching_pairs = jaccard_join.matching_pairs
    monkeypatch.setattr(jaccard_join, "matching_pairs", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicate_groups(docs).collect()} == groups_by_all_pairs(texts)
    assert sum(compared[1:]) <= len(texts)


def test_slices_of_texts_need_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array([prose(i, 400) for i in range(200)] * 40)], ["text"])
    tokens._powers.update(up=tokens._powers["up"][:1], down=tokens._powers["down"][:1])
    tracemalloc.start()
    try:
        assert sum(len(rows.marks()) for rows in jaccard_join._slices([batch], 5)) >= 200
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
