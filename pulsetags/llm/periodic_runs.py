"""Periodic runs of words: stretches that repeat one phrase three times or more.

A run is a stretch of words with smallest period ``q`` that no neighbouring
word extends.  Runs are found with two suffix trees, one of the word sequence
and one of its reversal, each built by Ukkonen's algorithm.  An Euler tour of
a tree turns the longest common extension of two positions into a range
minimum, found in constant time.  Every run holds a Lyndon word as long as
its period, under one of the two orders of its words; extending the longest
Lyndon word at each position in both directions therefore finds every run.

Trees are built only where a run can be.  A run of at least 24 words and
three periods repeats some 16 words of its own, and such repeats cover it
without a gap, so stretches without a repeat of 16 words are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsetags.llm.tokens import chunks, mix, span_hashes, text_bytes, word_bounds

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of small numbers, reduced to its leaves in order.

    ``rank`` numbers the suffixes in ascending order.  Of the Euler tour only
    the lowest depth between neighbouring leaves is kept, in tables over
    stretches of 1, 2, 4, ... leaves.
    """

    def __init__(self, word: np.ndarray):
        word = np.append(word + 1, 0)  # an end mark below all words
        order, low = self._tour(*self._build(word.tolist(), int(word.max()) + 1))
        self.rank = np.empty(len(word), np.int64)
        self.rank[order] = np.arange(len(word))
        self.lows = [np.array(low, np.int32)]
        while 2 << (len(self.lows) - 1) <= len(low):
            last, step = self.lows[-1], 1 << (len(self.lows) - 1)
            self.lows.append(np.minimum(last[:-step], last[step:]))

    @staticmethod
    def _build(word: list[int], width: int):
        """Edges as (node * width + first word -> node), the words on each node's edge, and the leaves by suffix."""
        n = len(word)
        first, last, link, leaf = [0], [0], [0], []
        edges: dict[int, int] = {}
        node = edge = length = left = 0
        for i, new in enumerate(word):
            left += 1
            before = 0
            while left:
                if not length:
                    edge = i
                key = node * width + word[edge]
                down = edges.get(key)
                if down is None:
                    edges[key] = len(first)
                    leaf.append(len(first))
                    first.append(i)
                    last.append(n)
                    link.append(0)
                    if before:
                        link[before] = node
                    before = 0
                else:
                    start = first[down]
                    span = (last[down] if last[down] <= i else i + 1) - start
                    if length >= span:
                        edge += span
                        length -= span
                        node = down
                        continue
                    if word[start + length] == new:
                        length += 1
                        if before:
                            link[before] = node
                        break
                    fork = len(first)
                    edges[key] = fork
                    edges[fork * width + word[start + length]] = down
                    edges[fork * width + new] = fork + 1
                    leaf.append(fork + 1)
                    first += (start, i)
                    last += (start + length, n)
                    link += (0, 0)
                    first[down] = start + length
                    if before:
                        link[before] = fork
                    before = fork
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - left + 1
        return edges, first, last, leaf, width

    @staticmethod
    def _tour(edges: dict[int, int], first: list[int], last: list[int], leaf: list[int], width: int):
        """Suffixes in ascending order and the lowest depth on the way from each one's predecessor."""
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        ends = np.fromiter(edges.values(), np.int64, len(edges))
        by_parent = np.argsort(keys)
        below = ends[by_parent][::-1].tolist()
        bounds = (len(keys) - np.searchsorted(keys[by_parent], np.arange(len(first) + 1) * width)).tolist()
        suffix = [-1] * len(first)
        for number, node in enumerate(leaf):
            suffix[node] = number
        depth = [0] * len(first)
        order, low, lowest = [], [], 0
        todo = below[bounds[1]:bounds[0]]
        parents = [0] * len(todo)
        while todo:
            node, parent = todo.pop(), parents.pop()
            if depth[parent] < lowest:
                lowest = depth[parent]
            if suffix[node] >= 0:
                order.append(suffix[node])
                low.append(lowest)
                lowest = len(first)
            else:
                depth[node] = depth[parent] + last[node] - first[node]
                children = below[bounds[node + 1]:bounds[node]]
                todo += children
                parents += [node] * len(children)
        return order, low

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` share from their start; a and b differ."""
        a, b = self.rank[a], self.rank[b]
        start, end = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            found[at] = np.minimum(self.lows[k][start[at]], self.lows[k][end[at] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value, or the end."""
    found, waiting = np.full(len(rank), len(rank)), []
    for i, value in enumerate(rank):
        while waiting and rank[waiting[-1]] > value:
            found[waiting.pop()] = i
        waiting.append(i)
    return found


def runs_of(word: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """start, length and period (columns) of every run of a sequence of numbers 0, 1, 2, ..., in order."""
    n = len(word)
    ahead = SuffixTree(word)
    rank = ahead.rank.tolist()
    at = np.tile(np.arange(n + 1), 2)
    period = np.concatenate((_next_smaller(rank), _next_smaller([-r for r in rank]))) - at
    fits = (at + period < n) & (period * least_periods <= n)
    at, period = np.divmod(np.unique(at[fits] * (n + 1) + period[fits]), n + 1)
    end = at + period + ahead.common(at, at + period)
    del ahead
    # The first Lyndon word of a run starts in its first period, so all but one period lies ahead of it.
    fits = end - at >= np.maximum(least_words - period, (least_periods - 1) * period)
    start, period, end = at[fits], period[fits], end[fits]
    inner = start > 0
    if inner.any():
        behind, at = SuffixTree(word[::-1]), n - start[inner]
        start[inner] -= behind.common(at, at - period[inner])
    fits = end - start >= np.maximum(least_words, least_periods * period)
    start, period, end = start[fits], period[fits], end[fits]
    first = np.unique(start * (n + 1) + period, return_index=True)[1]
    return np.stack((start, end - start, period), axis=1)[first]


def repeating_stretches(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end) of stretches in which some ``width`` words occur twice, without a gap between repeats.

    ``first`` counts the words before each text.
    """
    places = len(words) - width + 1
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if places < 2:
        return
    grams = np.zeros(places, np.uint64)
    for k in range(width):
        grams = mix(grams + words[k:k + places])
    at = np.flatnonzero(text[:places] == text[width - 1:])
    part = text[at]
    # Copies far apart fall into different stretches, so look again within each.
    for _ in range(3):
        keys = mix(grams[at] + mix(part.astype(np.uint64)))
        order = np.argsort(keys)
        same = np.r_[False, keys[order[1:]] == keys[order[:-1]], False]
        twice = np.zeros(len(at), dtype=bool)
        twice[order] = same[1:] | same[:-1]
        at = at[twice]
        if not len(at):
            return
        new = np.r_[True, (at[1:] > at[:-1] + width) | (text[at[1:]] != text[at[:-1]])]
        part = np.cumsum(new)
    starts = np.flatnonzero(new)
    ends = at[np.r_[starts[1:] - 1, len(at) - 1]] + width
    owner = text[at[starts]]
    yield from zip(owner.tolist(), (at[starts] - first[owner]).tolist(), (ends - first[owner]).tolist())


def mark_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """doc_id, n_words, runs and collapsed for every row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) of all runs of at least
    ``least_words`` words and ``least_periods`` periods, in words numbered from
    0, by start and then period.  ``collapsed`` is the text with one period
    left of each run: a word goes if some run holds it after that run's first
    period; the rest is joined by single spaces.  Null, empty and wordless
    texts have no runs and an empty ``collapsed``; repeated rows are kept;
    other columns are ignored.
    """
    # A run of period q repeats least_words - q words if its length is least_words, else (least_periods - 1) * q.
    width = min(max(least_words - q, (least_periods - 1) * q) for q in range(1, least_words + 1))

    def find(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                starts, ends, first = word_bounds(data, bounds)
                words = span_hashes(data, starts, ends, lower=False)
                found: list[list[np.ndarray]] = [[] for _ in range(len(part))]
                for text, a, b in repeating_stretches(words, first, width):
                    inside = words[first[text] + a:first[text] + b]
                    runs = runs_of(np.unique(inside, return_inverse=True)[1], least_words, least_periods)
                    if len(runs):
                        found[text].append(runs + [a, 0, 0])
                collapsed, listed = [], []
                for text, runs in zip(part.column("text").to_pylist(), found):
                    kept = (text or "").encode().split()
                    runs = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
                    if len(runs):
                        gone = np.zeros(len(kept) + 1, np.int64)
                        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
                        kept = [w for w, g in zip(kept, np.cumsum(gone).tolist()) if not g]
                    collapsed.append(b" ".join(kept).decode())
                    listed.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(listed, kind), pa.array(collapsed)],
                    ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words bigint, runs array<{RUN}>, collapsed string")


def strongest_run(runs: str) -> Column:
    """The run of a ``runs`` column with the most periods, by exact ratio; ties to the first; null if there is none."""
    return F.expr(f"aggregate({runs}, cast(null as {RUN}), (best, run) -> "
                  "if(best is null or run.length * best.period > best.length * run.period, run, best))")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its strongest run, and checksums of all runs and of the collapsed text."""
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","), r.period.cast("string"), F.lit("\n"))))
    best = mark_runs(docs).withColumn("best", strongest_run("runs"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
