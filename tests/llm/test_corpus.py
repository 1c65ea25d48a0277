"""Corpus operators against brute-force versions on small tables made here.

All texts are made up for these tests, odd and damaged ones included.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pulsetags.llm import (decision_list, hash_ring, jaccard_join, latent_search, license_scan, main_text, maxent_scores,
                           packing, site_quality, suffix_dedup)

SCHEMA = "doc_id long, text string, row string, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("thé of ra lo mi ken tor vul sat ") + rng.choice(["ba", "du", "gé", "ki", "no"]) * rng.randint(1, 3)
                    for _ in range(n))


def edited(text: str, *places: int) -> str:
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = prose(99, 90)
    found = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "One", 6: "two words", 7: prose(7, 4000)}
    found |= {10 + i: prose(i, 120) for i in range(8)}
    found |= {20 + i: prose(0, 120) for i in range(5)}
    found |= {30 + i: edited(prose(1, 200), *range(i, i + 2)) for i in range(45)}
    found |= {80 + i: prose(50 + i, 30) + " " + passage + " " + prose(70 + i, 30) for i in range(6)}
    found |= {90: "a b c a b c a b c\nsame\nsame\n#$%", 91: "x" * 900, 92: "<|endoftext|>   x\n\n  y  "}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "r", 5) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_by_all_pairs(texts):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicate_groups_match_all_pairs(docs, texts, nothing):
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert got == groups_by_all_pairs(texts)
    assert jaccard_join.near_duplicate_groups(nothing).count() == 0


def test_copies_on_both_sides_of_the_bound(spark):
    rng = random.Random(8)
    texts = {i: edited(prose(1, 150), *rng.sample(range(150), i % 9)) for i in range(150)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = groups_by_all_pairs(texts)
    assert 1 < len({component for _, component in want.values()}) < 100
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicate_groups(table).collect()} == want


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings_match_all_windows(docs, texts, nothing, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k:k + length] for t in raw.values() for k in range(len(t) - length + 1))
    want = {}
    for i, t in raw.items():
        gone = {j for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for j in range(k, k + length)}
        want[i] = (bytes(b for k, b in enumerate(t) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"])
           for r in suffix_dedup.remove_repeats(docs, length).collect()}
    assert got == want
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_repeated_rows_are_copies(spark):
    twice = spark.createDataFrame([(1, "z" * 10 + prose(3, 100))] * 2 + [(None, "short")], "doc_id long, text string")
    assert sorted(r["n_removed"] == r["n_bytes"] for r in suffix_dedup.remove_repeats(twice).collect()) == [False, True, True]


def test_packing_is_an_exact_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in texts.items():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r["length"]])
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += r["length"]
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(nothing, path).count() == 0


def test_plan_places_every_piece_with_little_waste():
    demand = {3: 50, 5: 31, 7: 200, 8: 9}
    plan = packing.plan_patterns(demand, 16)
    for k, size in enumerate(sorted(demand)):
        assert sum(int(p[k]) * n for p, n in plan) == demand[size]
    assert all(sum(int(a) * s for a, s in zip(p, sorted(demand))) <= 16 for p, _ in plan)
    assert sum(n for _, n in plan) <= math.ceil(sum(s * n for s, n in demand.items()) / 16) * 1.15


def test_text_statistics_match_plain_counts(docs, texts):
    for r in decision_list.text_statistics(docs, "doc_id").collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                len(lines) - len(set(lines)), len(inside))


def test_learned_rules_reject_junk_on_unlabelled_texts(spark, nothing):
    texts = {i: prose(i, 80) if i % 2 else " ".join(w + "###" for w in prose(i, 80).split()) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(None, 0), (3, None)], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in decision_list.judge_documents(docs, labels).collect()} == {i: i % 2 == 1 for i in texts}
    assert decision_list.keep_good_documents(docs, labels).columns == ["doc_id", "text"]
    unlabelled = decision_list.judge_documents(docs, labels.limit(0))
    assert unlabelled.where("kept").count() == 200
    assert decision_list.judge_documents(nothing, labels).count() == 0
    rated = site_quality.rate_documents(docs.selectExpr("*", "'a' host", "null path"), labels, "host", "path")
    assert {r["doc_id"]: r["kept"] for r in rated.collect()} == {i: i % 2 == 1 for i in texts}


def test_shards_are_even_and_mostly_stay(spark, nothing):
    rows = spark.createDataFrame([(i if i % 3 else 0, i, None) for i in range(3000)], "key long, n long, slot string")
    before, after = ({r["n"]: (r["shard"], r["slot"]) for r in hash_ring.assign_shards(rows, "key", k).collect()} for k in (7, 8))
    for found, shards in ((before, 7), (after, 8)):
        assert len(found) == 3000
        for s in range(shards):
            slots = sorted(slot for shard, slot in found.values() if shard == s)
            assert slots == list(range(len(slots))) and len(slots) in (3000 // shards, 3000 // shards + 1)
    assert hash_ring.assign_shards(nothing, "doc_id", 4).count() == 0


def test_scores_match_token_counts_and_beat_them_on_held_out_texts(docs, texts, nothing):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), "\n"] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = counts.total()
    for r in maxent_scores.score_texts(docs).collect():
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r["score"] < 0
    assert maxent_scores.score_texts(nothing).count() == 0


def test_class_probabilities_sum_to_one():
    import numpy as np

    weights = np.random.default_rng(1).normal(size=(3, maxent_scores.BUCKETS, maxent_scores.CLASSES)).astype("f4")
    scores = maxent_scores.class_scores(weights, np.array([[1, 2], [3, 4], [5, 6]]))
    assert np.exp(scores).sum(axis=1) == pytest.approx([1, 1], abs=1e-4)


def test_expected_counts_are_sums_of_class_probabilities():
    import numpy as np

    rng = np.random.default_rng(2)
    weights = rng.normal(size=(3, maxent_scores.BUCKETS, maxent_scores.CLASSES)).astype("f4")
    places = rng.integers(0, 700, (3, 9000))
    places[0, :3000] = 5
    want = np.zeros(weights.shape)
    for feature in range(3):
        np.add.at(want[feature], places[feature], np.exp(maxent_scores.class_scores(weights, places)))
    got = np.zeros(weights.shape, np.float32)
    maxent_scores.expected_counts(np.exp(weights - weights.max(axis=2, keepdims=True)), places, got)
    assert np.allclose(got, want, rtol=1e-3, atol=1e-4)


def test_leaks_are_found_exact_and_edited(spark, nothing):
    varied = lambda seed, n: " ".join(f"w{random.Random(seed * 1000 + k).randint(0, 3000)}" for k in range(n))
    items = {1: varied(201, 40), 2: varied(202, 25), 3: None, 4: ""}
    docs = {i: varied(300 + i, 150) for i in range(40)}
    docs[5] = docs[5] + " " + items[1] + " " + docs[6]
    docs[7] = docs[7] + " " + edited(items[2], 3, 11, 17) + " " + docs[8]
    docs[9] = None
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in latent_search.find_leaks(table, benchmark).collect()} == {(5, 1), (7, 2)}
    assert latent_search.find_leaks(nothing, benchmark).count() == 0
    assert latent_search.find_leaks(table, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(("rows", "holding"), [(60, 20), (3, 2)])
def test_leaks_of_an_item_that_many_texts_hold(spark, rows, holding):
    varied = lambda seed, n: " ".join(f"w{random.Random(seed * 1000 + k).randint(0, 3000)}" for k in range(n))
    table = spark.createDataFrame([(i, varied(400 + i, 90) + (" " + varied(201, 40) if i < holding else "")) for i in range(rows)],
                                  "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, varied(201, 40)), (2, varied(202, 25))], "item_id long, text string")
    found = latent_search.find_leaks(table, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 1) for i in range(holding)]


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(30):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert latent_search.common_words(a, b) == best[-1][-1]


def test_license_notices(spark, nothing):
    docs = spark.createDataFrame([(1, prose(1, 50) + "\nReleased under the MIT license\n" + prose(2, 9)),
                                  (2, "licensed under the apache license version 2.0"), (3, prose(3, 80)), (4, None), (5, ""),
                                  (6, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["line"]) for r in license_scan.find_licenses(docs).collect()}
    assert found == {(1, "MIT", 1), (2, "Apache-2.0", 0), (6, "CC-BY-NC", 0)}
    assert license_scan.find_licenses(nothing).count() == 0


def test_license_notices_inside_longer_lines(spark):
    around = lambda notice: f"{prose(1, 50)} {notice} {prose(2, 50)}"
    docs = spark.createDataFrame(
        [(1, around("All rights reserved.")), (2, around("This work is licensed\nunder the GNU General Public License, version 3.")),
         (3, around("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.")),
         (4, around("Released under the MIT License. All rights reserved.")), (5, "all rights"), (6, "reserved")],
        "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["dice"]) for r in license_scan.find_licenses(docs).collect()}
    assert found == {(1, "All rights reserved", 1.0), (2, "GPL", 1.0), (3, "CC-BY-NC", 1.0), (4, "MIT", 1.0),
                     (4, "All rights reserved", 1.0)}


def test_main_text_leaves_the_frame_out(spark):
    frame = ('<html><head><title>T t</title><script>var a="<p>";</script></head><body><nav><ul><li><a href="/a">One</a></li>'
             '<li><a href="/b">Two</a></li></ul></nav><div class="ad">Buy now and here.</div>{}<footer>&copy; some site, all '
             "rights and more words</footer></body></html>")
    article = ("<article><h1>Head&amp;line</h1><p>First <b>bo</b>ld words\n of  text.<br>More<form>Send us mail</form>"
               "<p>Second block here.<!-- gone --></p><div class='comments'><p>Nice one!</p></div></article>")
    pages = [(i, "u", frame.format(f"<article><h1>{prose(i, 4)}</h1><p>{prose(i + 50, 60)}</p></article>")) for i in range(30)]
    rows = pages + [(100, "u", frame.format(article)), (101, None, None), (102, "u", ""), (103, "u", "<p")]
    found = {r["page_id"]: r["text"] for r in main_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[100] == "Head&line First bold words of text. More Second block here."
    assert found[0] == " ".join(f"{prose(0, 4)} {prose(50, 60)}".split())
    assert found[101] == found[102] == ""


def test_main_text_keeps_links_and_lists_of_an_article(spark):
    frame = '<html><body><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>{}<footer>Some site</footer></body></html>'
    listed = '<ul><li><a href="/x">first long link here</a></li><li>second plain entry</li></ul>'
    linked = '<p><a href="/y">a link of six whole words</a></p>'
    parts = ["<h1>Short head</h1>", "<p>Few words of introduction.</p>", f"<p>{prose(3, 30)}</p>"]
    articles = [[extra, *parts] for extra in (listed, linked)] + [[*parts[:2], extra, parts[2]] for extra in (listed, linked)]
    articles += [[*parts, extra] for extra in (listed, linked)]
    pages = [(i, "u", frame.format(f"<article><p>{prose(i + 50, 60)}</p></article>")) for i in range(30)]
    pages += [(100 + i, "u", frame.format(f"<article>{''.join(article)}</article>")) for i, article in enumerate(articles)]
    found = {r["page_id"]: r["text"] for r in main_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, article in enumerate(articles):
        assert found[100 + i] == " ".join(re.sub("<[^>]*>", " ", " ".join(article)).split())
