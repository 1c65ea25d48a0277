"""Benchmark decontamination by latent semantic retrieval.

Text passages become TF-IDF rows over the benchmark's vocabulary.  A randomised
singular value decomposition of those rows, summed up by all tasks, gives a
small latent space; benchmark items are added to the rows so that the space
tells them apart.  Every window of every document is compared with every item
by cosine there.  What comes close is checked on the words themselves: by the
longest common subsequence with the item, and for weaker matches, such as
paraphrases, by whether the item's answer also appears.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.tokens import chunks, span_hashes, text_bytes, word_bounds
from pulsetags.sources.tables import table_path

# Items searched at once; a larger benchmark is searched in several such blocks.
BLOCK_ITEMS = 256
# Dimensions of the latent space.
RANK = 64
# Words per passage when the space is fitted.
PASSAGE = 64
# Words in more than this share of passages say little about a match; only items made mostly of them need them.
COMMON_SHARE = 0.1
# Least weight of a word, however common: an item that most texts hold must keep a vector.
LEAST_WEIGHT = 0.1
LEAST_COSINE = 0.5
# Least share of an item's words, in order, that a leak repeats; with the answer present, a smaller one will do.
LEAST_COMMON = 0.7
LEAST_WITH_ANSWER = 0.5
ANSWER_WORDS = 5


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, A-Z read as a-z, and the number of words before each text."""
    data, bounds = text_bytes(column)
    starts, ends, first = word_bounds(data, bounds)
    return span_hashes(data, starts, ends), first


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & where.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _known(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are in the sorted vocabulary, and their numbers there."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[at] == words)
    return found, at[found]


def summed(docs: DataFrame, partial, shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all tasks of one array each, added up in Spark by blocks of rows."""
    blocks = 16

    def emit(batches):
        total = partial(batches)
        for block, rows in enumerate(np.array_split(total, blocks)):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([rows.tobytes()])], ["block", "rows"])

    def add(batches):
        totals = {}
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows").to_pylist()):
                rows = np.frombuffer(rows, np.float32)
                totals[block] = totals[block] + rows if block in totals else rows
        for block, rows in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([rows.tobytes()])], ["block", "rows"])

    parts = docs.mapInArrow(emit, "block int, rows binary").repartition("block").mapInArrow(add, "block int, rows binary")
    found = {r["block"]: np.frombuffer(r["rows"], np.float32) for r in parts.toLocalIterator()}
    return np.concatenate([found[b] for b in sorted(found)]).reshape(shape) if found else np.zeros(shape, np.float32)


def _passages(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Known terms of all texts with the number of the passage they lie in, and how many passages there are."""
    for batch in batches:
        for part in chunks(batch, "text"):
            words, first = text_words(part.column("text"))
            count = -(-np.diff(first) // PASSAGE)
            at, term = _known(words, vocabulary)
            text = np.searchsorted(first, at, "right") - 1
            yield (np.cumsum(count) - count)[text] + (at - first[text]) // PASSAGE, term, int(count.sum())


def sum_by_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sums of the values of each row number."""
    total = np.zeros((rows, values.shape[1]), np.float32)
    if len(row):
        order = np.argsort(row, kind="stable")
        first = np.flatnonzero(np.r_[True, row[order][1:] != row[order][:-1]])
        total[row[order][first]] = np.add.reduceat(values[order], first, axis=0)
    return total


def fit_space(docs: DataFrame, items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted vocabulary and, per term, its weighted direction in the latent space."""
    vocabulary = np.unique(np.concatenate(items))
    size = len(vocabulary)

    def frequencies(batches):
        total = np.zeros((size + 1, 1), np.float32)
        for passage, term, count in _passages(batches, vocabulary):
            pairs = np.unique(passage * size + term)
            total[:size, 0] += np.bincount(pairs % size, minlength=size)
            total[size] += count
        return total

    found = summed(docs, frequencies, (size + 1,))
    passages = max(float(found[-1]), 1.0)
    common = found[:-1] > max(COMMON_SHARE * passages, 1)
    needed = ~common
    for item in items:
        own = np.searchsorted(vocabulary, item)
        if 2 * common[own].sum() > len(own):
            needed[own] = True
    vocabulary = vocabulary[needed]
    weight = np.maximum(np.log((passages + 1) / (found[:-1][needed] + 1)), LEAST_WEIGHT).astype(np.float32)[:, None]
    size = len(vocabulary)
    test = np.random.default_rng(0).standard_normal((size, RANK + 8)).astype(np.float32) * weight

    def sketch(batches):
        total = np.zeros((size, RANK + 8), np.float32)
        for passage, term, count in _passages(batches, vocabulary):
            total += sum_by_row(sum_by_row(test[term], passage, count)[passage], term, size)
        return total

    total = summed(docs, sketch, (size, RANK + 8)) * weight
    rows = np.zeros((len(items), size), np.float32)
    for i, item in enumerate(items):
        np.add.at(rows[i], _known(item, vocabulary)[1], 1)
    own = (rows * weight.T).T @ (rows @ test)
    # The items weigh as much as the corpus, or the space would only tell its languages apart.
    total = total / max(np.linalg.norm(total), 1e-9) + own / max(np.linalg.norm(own), 1e-9)
    found = np.linalg.svd(total, full_matrices=False)[0][:, :RANK]
    space = np.zeros((size, RANK), np.float32)
    space[:, :found.shape[1]] = found * weight
    return vocabulary, space


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, common, answer: documents that hold benchmark items, one row per pair.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  common is
    the share of the item's words that one stretch of the document repeats in
    order; answer is whether the item's last words appear there.  Null and
    wordless texts match nothing; repeated rows are reported again.  The
    benchmark is read in blocks of ``BLOCK_ITEMS`` items.
    """
    id_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_kind}, item_id {item_kind}, cosine double, common double, answer boolean"
    found = docs.sparkSession.createDataFrame([], schema)
    rows = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    while block := list(islice(rows, BLOCK_ITEMS)):
        words, first = text_words(pa.array([r["text"] for r in block], pa.string()))
        items = [words[a:b] for a, b in zip(first, first[1:])]
        ids = [r["item_id"] for r, item in zip(block, items) if len(item)]
        items = [item for item in items if len(item)]
        if items:
            found = found.union(_search(docs, ids, items, schema))
    return found


def _search(docs: DataFrame, ids: list, items: list[np.ndarray], schema: str) -> DataFrame:
    vocabulary, space = fit_space(docs.select("text"), items)
    lengths = np.array([len(item) for item in items])
    vectors = np.zeros((len(items), RANK), np.float32)
    for i, item in enumerate(items):
        vectors[i] = space[_known(item, vocabulary)[1]].sum(axis=0)
    norms = np.linalg.norm(vectors, axis=1)
    vectors /= np.maximum(norms, 1e-9)[:, None]
    # Items are compared with windows of about their own length.
    scale = 2 ** np.ceil(np.log2(np.maximum(lengths, 4))).astype(int)
    groups = [(int(w), np.flatnonzero((scale == w) & (norms > 0))) for w in np.unique(scale)]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, space, vectors, norms, items))

    def candidates(words, first):
        """(text, item, first word, window, cosine) of windows close to an item."""
        vocabulary, space, vectors, norms, _ = shared.value
        at, term = _known(words, vocabulary)
        sums = np.zeros((len(at) + 1, RANK))
        np.cumsum(space[term], axis=0, dtype=np.float64, out=sums[1:])
        for window, chosen in groups:
            if not len(chosen):
                continue
            step = max(window // 4, 1)
            count = np.maximum(-(-(np.diff(first) - window) // step), 0) + (np.diff(first) > 0)
            text = np.repeat(np.arange(len(count)), count)
            start = first[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
            a, b = np.searchsorted(at, start), np.searchsorted(at, np.minimum(start + window, first[text + 1]))
            some = np.flatnonzero(b > a)
            for part in np.array_split(some, len(some) // 20_000 + 1):
                inside = (sums[b[part]] - sums[a[part]]).astype(np.float32)
                dots = inside @ vectors[chosen].T
                size = np.maximum(np.linalg.norm(inside, axis=1), 1e-9)[:, None]
                near = (dots >= LEAST_COSINE * size) & (dots >= LEAST_COSINE * norms[chosen] / 2)
                for i, j in zip(*np.nonzero(near)):
                    yield int(text[part[i]]), int(chosen[j]), int(start[part[i]]), window, float(dots[i, j] / size[i, 0])

    def search(batches):
        items = shared.value[4]
        for batch in batches:
            for part in chunks(batch, "text"):
                words, first = text_words(part.column("text"))
                best: dict[tuple[int, int], tuple] = {}
                for text, item, start, window, cosine in candidates(words, first):
                    wanted = items[item].tolist()
                    near = words[max(start - window // 2, first[text]):min(start + window + window // 2, first[text + 1])].tolist()
                    common = common_words(wanted, near) / len(wanted)
                    if common >= LEAST_WITH_ANSWER:
                        tail = wanted[-ANSWER_WORDS:]
                        answer = any(near[i:i + len(tail)] == tail for i in range(len(near) - len(tail) + 1))
                        if common >= LEAST_COMMON or answer:
                            best[text, item] = max(best.get((text, item), (0.0, 0.0, False)), (common, cosine, answer))
                pairs = list(best)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([t for t, _ in pairs], pa.int64())),
                     pa.array([ids[i] for _, i in pairs]).cast(item_type) if pairs else pa.array([], item_type),
                     pa.array([best[p][1] for p in pairs], pa.float64()), pa.array([best[p][0] for p in pairs], pa.float64()),
                     pa.array([best[p][2] for p in pairs], pa.bool_())], ["doc_id", "item_id", "cosine", "common", "answer"])

    item_type = pa.array(ids).type
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_leaks(*(spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark")))
