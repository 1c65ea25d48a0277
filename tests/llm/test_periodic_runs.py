"""Periodic runs against a plain scan over all periods; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from pulsetags.llm import periodic_runs


def plain_runs(words, least_words, least_periods):
    found = []
    for q in range(1, len(words) // least_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            own = words[i:j + q]
            if len(own) >= max(least_words, least_periods * q) and not any(own[r:] == own[:-r] for r in range(1, q)):
                found.append([i, len(own), q])
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences():
    rng = random.Random(1)
    for _ in range(500):
        n, a, p = rng.randint(1, 60), rng.randint(0, 40), rng.randint(1, 8)
        words = [rng.randrange(3) for _ in range(n)]
        words = [words[i if i < a else a + (i - a) % p] for i in range(n)]
        bounds = rng.choice([(2, 2), (6, 3), (24, 3)])
        numbers = np.unique(words, return_inverse=True)[1]
        assert periodic_runs.runs_of(numbers, *bounds).tolist() == plain_runs(words, *bounds)


def test_collapsed_texts_and_odd_rows(spark):
    plain = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"{plain}\n{'a b ' * 15}c", 1), (2, plain, 2), (2, plain, 2), (None, None, None), (4, "", 4), (5, " \t", 5),
            (6, f"{plain} {'x y z ' * 9}{plain} {'x y z ' * 9}", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(map(tuple, periodic_runs.mark_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, 61, [(30, 30, 2)], f"{plain} a b c"), (2, 30, [], plain), (2, 30, [], plain), (None, 0, [], ""), (4, 0, [], ""),
        (5, 0, [], ""), (6, 114, [(30, 27, 3), (87, 27, 3)], f"{plain} x y z {plain} x y z")], key=str)
    assert periodic_runs.mark_runs(docs.limit(0)).count() == 0
