"""Mined phrases against plain counting; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pulsetags.llm import phrase_mining

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_phrases(rows, longest, least, covered, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *p), a in frequent.items():
        score, _, l, r = min((10 ** 6 * a * a // (counts[lang, *p[:k]] * counts[lang, *p[k:]]), k, counts[lang, *p[:k]],
                              counts[lang, *p[k:]]) for k in range(1, len(p)))
        if not any(len(q) > len(p) + 1 and q[0] == lang and 100 * b >= covered * a
                   and any(list(q[i:i + len(p)]) == p for i in range(1, len(q))) for q, b in frequent.items()):
            found.append((lang, -score, -a, " ".join(p).encode(), l, r))
    out = []
    for lang in sizes:
        own = sorted(f for f in found if f[0] == lang)[:top]
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (_, s, a, p, l, r) in enumerate(own, 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_match_plain_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(phrase_mining, "SLICE_BYTES", 2000)
    rng = random.Random(5)
    word = lambda: rng.choice(["The", "the", "of", "é", "É", "a", "a", "new", "york", "city", "new york city", "x1", "ß"])
    gap = lambda: rng.choice([" "] * 9 + ["\t", "  ", "\n", ", ", ". ", "\r\n", "!?", " "])
    rows = [(rng.choice(["en", "en", "fr", None, "und"]), "".join(word() + gap() for _ in range(rng.randrange(120)))) for _ in range(90)]
    rows += [("en", None), ("de", ""), (None, " ,. "), ("en", "a a a a a a a a a a a a")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, totals int").repartition(3)
    got = sorted(map(tuple, phrase_mining.mine_phrases(docs, longest, 4, 50, 25).collect()))
    expected = plain_phrases(rows, longest, 4, 50, 25)
    assert got == expected and len(expected) > 60
    assert phrase_mining.mine_phrases(docs.limit(0)).count() == 0
