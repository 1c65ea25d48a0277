"""Text scores from a hashed maximum-entropy language model.

The probability of a token is that of its class given the words before it,
times that of the token within its class.  The class is a softmax over three
hashed features: the previous word, the word before it (a skip feature) and
the classes of both.  Weights are trained by gradient passes over all training
texts: tasks add up observed minus expected class counts per feature, and each
pass takes one scaled step.  Within a class, tokens are weighted by their
counts, with one share left for tokens never seen.

Classes come from the spelling of a word's end, so they need no table.  Token
counts stay distributed: frequent tokens, at most ``FREQUENT`` by definition,
are sent to all tasks, and the rest are looked up by an exchange on the token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.hash_counts import BLOCK_BITS, equal_runs
from pulsetags.llm.latent_search import summed
from pulsetags.llm.tokens import chunks, mix, span_hashes, text_bytes, word_bounds
from pulsetags.operators.graph import cut_lineage
from pulsetags.sources.tables import table_path

CLASSES = 64
BUCKETS = 4096
FEATURES = 3
PASSES = 2
FREQUENT = 1 << 16
SLICE_BYTES = 1 << 23
# Places whose class probabilities are worked out at once, so that they stay in the processor's cache.
PLACES = 1 << 12
# Texts whose checksum leaves this remainder are held out from training.
FOLDS, HELD_OUT = 7, 2


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token keys of all texts, each with an end token (class 0), and the tokens before each text.

    The six low bits of a key are the token's class.
    """
    data, bounds = text_bytes(column)
    starts, ends, first = word_bounds(data, bounds)
    endings = span_hashes(data, np.maximum(ends - 2, starts), ends)
    keys = (span_hashes(data, starts, ends) & ~np.uint64(CLASSES - 1)) | (endings % np.uint64(CLASSES - 1) + np.uint64(1))
    return np.insert(keys, first[1:], np.uint64(0)), first + np.arange(len(first))


def features(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The three bucket numbers before every token; places before a text's start count as its end token."""
    before = np.zeros((2, len(keys)), np.uint64)
    before[0, 1:] = keys[:-1]
    before[1, 2:] = keys[:-2]
    before[1, np.minimum(first[:-1] + 1, len(keys) - 1)] = 0
    before[:, first[:-1]] = 0
    classes = before & np.uint64(CLASSES - 1)
    hashed = mix(before + np.uint64(1)) % np.uint64(BUCKETS)
    return np.stack((hashed[0], hashed[1], classes[0] * np.uint64(CLASSES) + classes[1])).astype(np.int64)


def class_scores(weights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes at each place."""
    total = weights[0][places[0]] + weights[1][places[1]] + weights[2][places[2]]
    total -= total.max(axis=1, keepdims=True)
    total -= np.log(np.exp(total).sum(axis=1, keepdims=True))
    return total


def add_rows(total: np.ndarray, row: np.ndarray, values: np.ndarray) -> None:
    """Add each line of ``values`` to the line of ``total`` that ``row`` names."""
    order = np.argsort(row.astype(np.uint16) if len(total) <= 1 << 16 else row, kind="stable")
    row, values = row[order], values.take(order, axis=0)
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][:len(row)])
    size = np.diff(np.r_[first, len(row)])
    for a, n in zip(first[size > 8].tolist(), size[size > 8].tolist()):
        total[row[a]] += values[a:a + n].sum(axis=0)
    first, size = first[size <= 8], size[size <= 8]
    for k in range(8):
        at = first[size > k] + k
        total[row[at]] += values[at]


def expected_counts(weights: np.ndarray, places: np.ndarray, total: np.ndarray) -> None:
    """Add the class probabilities of all places to the buckets of each feature in ``total``.

    ``weights`` are exponentials, each bucket's largest being 1.
    """
    places = places[:, np.argsort(places[2], kind="stable")]
    for start in range(0, places.shape[1], PLACES):
        part = places[:, start:start + PLACES]
        chance = weights[0].take(part[0], axis=0)
        chance *= weights[1].take(part[1], axis=0)
        chance *= weights[2].take(part[2], axis=0)
        chance /= np.maximum(np.einsum("ij->i", chance), np.finfo(np.float32).tiny)[:, None]
        for feature, buckets in enumerate(part):
            add_rows(total[feature], buckets, chance)


def _is_held_out(ids: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids.to_pylist()], dtype=bool)


def _training(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        batch = batch.filter(pa.array(~_is_held_out(batch.column("doc_id"))))
        for part in chunks(batch, "text", limit):
            yield text_tokens(part.column("text"))


def count_tokens(docs: DataFrame) -> DataFrame:
    """keys, counts: packed arrays of all training tokens and how often they occur, stored once."""

    def count(batches):
        for keys, _ in _training(batches, SLICE_BYTES):
            keys, times = np.unique(keys, return_counts=True)
            blocks = list(equal_runs(keys >> np.uint64(64 - BLOCK_BITS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in blocks], pa.int32()), pa.array([keys[s].tobytes() for _, s in blocks]),
                 pa.array([times[s].astype(np.int64).tobytes() for _, s in blocks])], ["block", "keys", "counts"])

    def add(batches):
        held = [(np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64)) for batch in batches
                for k, c in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist())]
        if held:
            keys, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array([keys[first].tobytes()]),
                                              pa.array([np.add.reduceat(counts[order], first).tobytes()])], ["keys", "counts"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "block int, keys binary, counts binary")
    return cut_lineage(counted.repartition("block").mapInArrow(add, "keys binary, counts binary"))


def class_totals(vocabulary: DataFrame) -> np.ndarray:
    """Per class, how many training tokens there are and how many different ones."""

    def total(batches):
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                group = (np.frombuffer(keys, np.uint64) & np.uint64(CLASSES - 1)).astype(np.int64)
                sums = np.bincount(group, np.frombuffer(counts, np.int64), CLASSES).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sums),
                                                  pa.array(np.bincount(group, minlength=CLASSES))], ["class", "n", "types"])

    found = np.zeros((2, CLASSES), np.int64)
    for r in (vocabulary.mapInArrow(total, "class long, n long, types long").groupBy("class")
              .agg(F.sum("n").alias("n"), F.sum("types").alias("types")).collect()):
        found[:, r["class"]] = r["n"], r["types"]
    return found


def frequent_tokens(vocabulary: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of the tokens that make up 1 / FREQUENT of all or more: at most FREQUENT."""

    def choose(batches):
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.int64)
                often = counts * FREQUENT >= total
                yield pa.RecordBatch.from_arrays([pa.array([np.frombuffer(keys, np.uint64)[often].tobytes()]),
                                                  pa.array([counts[often].tobytes()])], ["keys", "counts"])

    rows = vocabulary.mapInArrow(choose, "keys binary, counts binary").toLocalIterator()
    parts = [(np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["counts"], np.int64)) for r in rows]
    keys, counts = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    order = np.argsort(keys)
    return keys[order], counts[order]


def train_weights(docs: DataFrame) -> np.ndarray:
    """Class weights per feature and bucket, from all training texts."""
    shape = (FEATURES * BUCKETS, CLASSES)
    rows = docs.select("doc_id", "text")

    def observe(batches):
        total = np.zeros(shape[0] * CLASSES)
        for keys, first in _training(batches, SLICE_BYTES >> 3):
            own = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
            for f, places in enumerate(features(keys, first)):
                total += np.bincount((f * BUCKETS + places) * CLASSES + own, minlength=len(total))
        return total.astype(np.float32).reshape(shape)

    observed = summed(rows, observe, shape).astype(np.float64)
    share = observed[:BUCKETS].sum(axis=0) + 1
    share /= share.sum()
    smooth = (observed + 10 * share) / (observed.sum(axis=1, keepdims=True) + 10)
    parts = np.log(smooth / share).reshape(FEATURES, BUCKETS, CLASSES) * np.array([0.6, 0.3, 0.3])[:, None, None]
    parts[2] += np.log(share)
    weights = parts.astype(np.float32)
    for _ in range(PASSES):
        shared = docs.sparkSession.sparkContext.broadcast(np.exp(weights - weights.max(axis=2, keepdims=True)))

        def expect(batches):
            total = np.zeros(weights.shape, np.float32)
            for keys, first in _training(batches, SLICE_BYTES >> 3):
                expected_counts(shared.value, features(keys, first), total)
            return total.reshape(shape)

        expected = summed(rows, expect, shape).astype(np.float64)
        step = (observed - expected) / (np.maximum(observed, expected) + 1)
        weights = weights + (step / FEATURES).astype(np.float32).reshape(weights.shape)
    return weights


def rare_scores(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """owner, rare_log, rare_known: what tokens outside ``frequent`` add to each text (owner, doc_id, text)."""

    def deal(batches):
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                keys, first = text_tokens(part.column("text"))
                text = np.repeat(np.arange(len(part)), np.diff(first))
                rare = np.flatnonzero(~np.isin(keys, frequent))
                order = rare[np.lexsort((text[rare], keys[rare]))]
                keys, text = keys[order], text[order]
                new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][:len(keys)])
                times = np.diff(np.r_[new, len(keys)])
                keys, text = keys[new], text[new]
                times = np.where(_is_held_out(part.column("doc_id"))[text], -times, times).astype(np.int32)
                owner = part.column("owner").to_numpy()[text]
                blocks = list(equal_runs(keys >> np.uint64(64 - BLOCK_BITS)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in blocks], pa.int32()),
                     *(pa.array([x[s].tobytes() for _, s in blocks], pa.binary()) for x in (keys, owner, times))],
                    ["block", "keys", "owners", "times"])

    def look_up(batches):
        held = [[np.frombuffer(x, t) for x, t in zip(row, (np.uint64, np.int64, np.int32))] for batch in batches
                for row in zip(*(batch.column(c).to_pylist() for c in ("keys", "owners", "times")))]
        if held:
            keys, owners, times = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((owners, keys))
            keys, owners, times = keys[order], owners[order], times[order]
            new = np.r_[True, keys[1:] != keys[:-1]]
            counts = np.add.reduceat(np.maximum(times, 0).astype(np.int64), np.flatnonzero(new))[np.cumsum(new) - 1]
            once = new | np.r_[True, owners[1:] != owners[:-1]]  # repeated rows count once for their own score
            owners, counts, times = owners[once], counts[once], np.abs(times[once])
            names, logs, known = by_owner(owners, times * np.log10(counts + 1.0), times * (counts > 0))
            blocks = list(equal_runs(names.view(np.uint64) >> np.uint64(64 - BLOCK_BITS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in blocks], pa.int32()),
                 *(pa.array([x[s].tobytes() for _, s in blocks], pa.binary()) for x in (names, logs, known))],
                ["block", "owners", "logs", "known"])

    def by_owner(owners, logs, known):
        names, at = np.unique(owners, return_inverse=True)
        return names, np.bincount(at, logs), np.bincount(at, known).astype(np.int64)

    def add(batches):
        held = [[np.frombuffer(x, t) for x, t in zip(row, (np.int64, np.float64, np.int64))] for batch in batches
                for row in zip(*(batch.column(c).to_pylist() for c in ("owners", "logs", "known")))]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in by_owner(*(np.concatenate(x) for x in zip(*held)))],
                                             ["owner", "rare_log", "rare_known"])

    dealt = docs.select("owner", "doc_id", "text").mapInArrow(deal, "block int, keys binary, owners binary, times binary")
    found = dealt.repartition("block").mapInArrow(look_up, "block int, owners binary, logs binary, known binary")
    return found.repartition("block").mapInArrow(add, "owner long, rare_log double, rare_known long")


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs`` (doc_id, text).

    Scores are log10 probabilities of whole texts: base_score under smoothed
    token counts, score under the model.  Tokens are words with A-Z read as
    a-z, then one end token, so a null or empty text has one.  Texts whose
    doc_id checksum says so are held out from all counts and weights.
    """
    owned = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("owner"))
    vocabulary = count_tokens(owned)
    totals, types = class_totals(vocabulary)
    total, different = int(totals.sum()), int(types.sum())
    frequent = frequent_tokens(vocabulary, max(total, 1))
    shared = docs.sparkSession.sparkContext.broadcast((train_weights(owned), *frequent, np.log10(totals + types + 1.0)))

    def score(batches):
        weights, frequent, counts, spread = shared.value
        for batch in batches:
            for part in chunks(batch, "text", 1 << 17):
                keys, first = text_tokens(part.column("text"))
                own = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
                chosen = class_scores(weights, features(keys, first))[np.arange(len(keys)), own] / np.log(10) - spread[own]
                at = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
                often = frequent[at] == keys if len(frequent) else np.zeros(len(keys), dtype=bool)
                logs = np.where(often, np.log10(counts[at] + 1.0), 0.0) if len(frequent) else np.zeros(len(keys))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("owner"), pa.array(_is_held_out(part.column("doc_id"))),
                     pa.array(np.diff(first)), pa.array(np.add.reduceat(often.astype(np.int64), first[:-1])),
                     pa.array(np.add.reduceat(logs, first[:-1])), pa.array(np.add.reduceat(chosen.astype(np.float64), first[:-1]))],
                    ["doc_id", "owner", "held_out", "n_tokens", "known", "log", "chosen"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = owned.mapInArrow(score, f"doc_id {kind}, owner long, held_out boolean, n_tokens long, known long, log double, chosen double")
    logs = F.col("log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare_scores(owned, frequent[0]), "owner", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        (logs + F.col("chosen")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(table_path(data_dir, "documents")))
