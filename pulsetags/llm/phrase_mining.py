"""Phrases that occur often and hold together, mined by set-oriented joins.

The corpus is stored once as a relation of word occurrences, sorted by piece
and position and packed into slices of texts.  Phrases grow a word at a time:

1. the occurrences of phrases are merge-joined with their neighbours in the
   same piece, which gives the occurrences of phrases one word longer;
2. these are grouped and counted over all slices;
3. every slice gets the totals of its own phrases back, and occurrences of
   rare phrases are left out of the next join.

Each slice counts a phrase once, so a phrase that a third of the corpus holds
costs one number per slice.  One slice, the first, is asked to write out each
frequent phrase; it knows the totals of all parts by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsetags.llm.hash_counts import equal_runs
from pulsetags.llm.tokens import chunks, mix, span_hashes, text_bytes
from pulsetags.operators.graph import cut_lineage
from pulsetags.sources.tables import table_path

SLICE_BYTES = 1 << 22
# Slices that share one more group of phrase codes; bounds what a task holds of one group.
SLICES_PER_BLOCK = 4
LEAST_BLOCKS = 256

# What each byte is: 0 part of a word, 1 between words, 2 the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

RELATION = "slice bigint, langs array<string>, sizes array<bigint>, words binary, lang_of binary, places binary"


def pack(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes, behind their original size; numbers are laid out byte by byte, which compresses better."""
    raw = values if isinstance(values, bytes) else values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes, kind: str = "u1") -> np.ndarray:
    """The values that :func:`pack` was given."""
    raw = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lang: np.ndarray, langs: pa.Array) -> np.ndarray:
    """A 64-bit code of each word in its language; ``lang`` numbers the entries of ``langs``."""
    names, bounds = text_bytes(langs)
    return mix(span_hashes(data, starts, ends, lower=False) ^ mix(span_hashes(names, bounds[:-1], bounds[1:], lower=False))[lang])


def word_occurrences(docs: DataFrame) -> DataFrame:
    """The relation of all word occurrences of ``docs`` (lang, text), a row for each slice of texts.

    ``places`` lists the words in order of piece and position, as numbers from
    1 in the slice's own list of words, with a 0 after each piece.
    """

    def relate(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                data, bounds = text_bytes(part.column("text"))
                data, kind = _LOWER[data], np.append(_KIND[data], 2)
                inside = np.concatenate(([False], kind == 0))
                edge = np.zeros(len(data) + 1, dtype=bool)
                edge[bounds] = True
                starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
                ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
                if not len(starts):
                    continue
                coded = pc.fill_null(part.column("lang"), "und").dictionary_encode()
                langs = coded.dictionary
                text = np.searchsorted(bounds, starts, "right") - 1
                lang = np.asarray(coded.indices)[text]
                distinct, first, own = np.unique(word_codes(data, starts, ends, lang, langs), return_index=True, return_inverse=True)
                breaks = np.cumsum(kind == 2)[starts]
                last = np.flatnonzero((breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])) + 1
                raw = data.tobytes()
                words = b" ".join([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([langs.to_pylist()], pa.list_(pa.string())),
                     pa.array([np.bincount(lang, minlength=len(langs)).tolist()], pa.list_(pa.int64())), pa.array([pack(words)]),
                     pa.array([pack(lang[first].astype(np.int32))]), pa.array([pack(np.insert(own + 1, last, 0).astype(np.int32))])],
                    ["slice", "langs", "sizes", "words", "lang_of", "places"])
                number += 1

    return docs.select("lang", "text").mapInArrow(relate, RELATION)


class Slice:
    """One slice of the relation: per phrase length, where phrases start and how often each occurs in the corpus."""

    def __init__(self, row: dict, least: int):
        self.langs, self.lang_of = row["langs"], unpack(row["lang_of"], np.int32)
        self.text = unpack(row["words"])
        gaps = np.flatnonzero(self.text == 32)
        self.starts, self.ends = np.r_[0, gaps + 1], np.r_[gaps, len(self.text)]
        self.places = unpack(row["places"], np.int32)
        distinct = word_codes(self.text, self.starts, self.ends, self.lang_of, pa.array(self.langs, pa.string()))
        at = np.flatnonzero(self.places)
        number = self.places[at] - 1
        word = np.zeros(len(self.places), np.uint64)
        word[at] = distinct[number]
        code = word.copy()
        self.starting, self.number, self.codes, self.totals = [at], [number], [distinct], []
        for length, parts in enumerate(row["totals"], 1):
            self.totals.append(np.concatenate([np.zeros(0, np.int64), *(unpack(p, np.int64) for p in parts)]))
            often = np.zeros(len(self.places) + 1, dtype=bool)
            often[at] = np.abs(self.totals[-1][number]) >= least
            at = np.flatnonzero(often[:-1] & often[1:])
            code[at] = mix(code[at] + mix(word[at + length]))
            distinct, number = np.unique(code[at], return_inverse=True)
            self.starting.append(at)
            self.number.append(number)
            self.codes.append(distinct)


    def shortened(self) -> tuple:
        """words, lang_of, places and totals of what is still needed.

        That is all that frequent phrases of the last length cover, and one
        occurrence of each shorter phrase that this slice is to write out.
        """
        kept = np.zeros(len(self.places), dtype=bool)
        for length, totals in enumerate(self.totals, 1):
            at, number = self.starting[length - 1], self.number[length - 1]
            if length == len(self.totals):
                chosen = at[totals[number] != 0]
            else:
                first = np.unique(number, return_index=True)[1]
                chosen = at[first[totals < 0]] if length > 1 else at[:0]
            for k in range(length):
                kept[chosen + k] = True
        new = np.r_[True, np.diff(np.flatnonzero(kept)) > 1] if kept.any() else np.zeros(0, dtype=bool)
        used, number = np.unique(self.places[kept], return_inverse=True)
        raw = self.text.tobytes()
        words = b" ".join([raw[self.starts[w]:self.ends[w]] for w in (used - 1).tolist()])
        row = {"langs": self.langs, "words": pack(words), "lang_of": pack(self.lang_of[used - 1]),
               "places": pack(np.insert(number + 1, np.flatnonzero(new)[1:], 0).astype(np.int32)), "totals": []}
        for codes, totals in zip(self.codes, self.totals):
            now = Slice(row, 1).codes[-1] if len(used) else codes[:0]
            row["totals"].append([pack(totals[np.searchsorted(codes, now)])])
        return row["words"], row["lang_of"], row["places"], row["totals"]


def _slices(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[int, Slice]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["slice"], Slice(row, least)


def with_totals(relation: DataFrame, least: int, blocks: int) -> DataFrame:
    """``relation`` with one more entry in ``totals``: how often the slice's longest phrases occur in all slices.

    A total is negative in the one slice that is to write the phrase out.
    """
    share = np.uint64((1 << 64) // blocks + 1)

    def send(batches):
        for name, own in _slices(batches, least):
            codes, times = own.codes[-1], np.bincount(own.number[-1], minlength=len(own.codes[-1]))
            parts = list(equal_runs(codes // share))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in parts], pa.int64()), pa.array([name] * len(parts), pa.int64()),
                 pa.array([pack(codes[s]) for _, s in parts], pa.binary()),
                 pa.array([pack(times[s].astype(np.int32)) for _, s in parts], pa.binary())],
                ["block", "slice", "codes", "times"])

    def add(batches):
        held, current = [], None
        for batch in batches:
            for block, *row in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if block != current and held:
                    yield answer(current, held)
                    held = []
                current = block
                held.append(row)
        if held:
            yield answer(current, held)

    def answer(block, held):
        parts = [unpack(c, np.uint64) for _, c, _ in held]
        codes = np.concatenate(parts)
        times = np.concatenate([unpack(t, np.int32) for _, _, t in held]).astype(np.int64)
        order = np.argsort(codes, kind="stable")
        new = np.r_[True, codes[order[1:]] != codes[order[:-1]]]
        total = np.add.reduceat(times[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        total[total < least] = 0
        times[order] = np.where(new, -total, total)
        ends = np.cumsum([len(c) for c in parts])
        return pa.RecordBatch.from_arrays(
            [pa.array([name for name, _, _ in held], pa.int64()), pa.array([block] * len(held), pa.int64()),
             pa.array([pack(t) for t in np.split(times, ends[:-1])], pa.binary())], ["slice", "block", "totals"])

    sent = relation.mapInArrow(send, "block bigint, slice bigint, codes binary, times binary")
    answers = (sent.repartition("block").sortWithinPartitions("block", "slice")
               .mapInArrow(add, "slice bigint, block bigint, totals binary"))
    found = answers.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("block", "totals"))).alias("found"))
    more = F.coalesce(F.col("found.totals"), F.array().cast("array<binary>"))
    told = relation.join(found, "slice", "left").select("slice", "langs", "words", "lang_of", "places", F.concat("totals", F.array(more)).alias("totals"))

    def shorten(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = Slice(row, least).shortened()
                if len(unpack(own[2])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["slice"]]), pa.array([row["langs"]], pa.list_(pa.string())), *(pa.array([x]) for x in own[:3]),
                         pa.array([own[3]], pa.list_(pa.list_(pa.binary())))], ["slice", "langs", "words", "lang_of", "places", "totals"])

    return told.mapInArrow(shorten, told.schema)


def written_phrases(relation: DataFrame, least: int) -> DataFrame:
    """lang, phrase, a, l, r, score, code and the codes of all shorter phrases inside, for each frequent phrase."""

    def write(batches):
        for _, own in _slices(batches, least):
            raw = own.text.tobytes()
            for length in range(2, len(own.totals) + 1):
                totals = own.totals[length - 1]
                chosen = np.flatnonzero(totals <= -least)
                if not len(chosen):
                    continue
                number, at = np.unique(own.number[length - 1], return_index=True)
                at = own.starting[length - 1][at[np.searchsorted(number, chosen)]]
                count, code = [], []  # of the phrase of each length that starts at each place
                for k in range(length):
                    count.append(np.zeros(len(own.places), np.int64))
                    code.append(np.zeros(len(own.places), np.int64))
                    count[k][own.starting[k]] = np.abs(own.totals[k])[own.number[k]]
                    code[k][own.starting[k]] = own.codes[k].view(np.int64)[own.number[k]]
                words = np.stack([own.places[at + k] - 1 for k in range(length)], axis=1)
                cuts = np.stack([np.stack((count[k - 1][at], count[length - k - 1][at + k])) for k in range(1, length)], axis=2)
                rows = []
                for n, ids, (left, right) in zip((-totals[chosen]).tolist(), words.tolist(), cuts.transpose(1, 0, 2).tolist()):
                    score, _, l, r = min((1000000 * n * n // (l * r), k, l, r) for k, (l, r) in enumerate(zip(left, right)))
                    phrase = b" ".join([raw[own.starts[w]:own.ends[w]] for w in ids]).decode()
                    rows.append((own.langs[own.lang_of[ids[0]]], phrase, n, l, r, score))
                inner = np.stack([code[k - 1][at + i] for k in range(2, length) for i in range(length - k + 1)], axis=1) \
                    if length > 2 else np.zeros((len(at), 0), np.int64)
                lang, phrase, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(phrase, pa.string()), *(pa.array(x, pa.int64()) for x in numbers),
                     pa.array(code[length - 1][at]), pa.array(inner.tolist(), pa.list_(pa.int64()))],
                    ["lang", "phrase", "a", "l", "r", "score", "code", "inner"])

    return relation.mapInArrow(
        write, "lang string, phrase string, a bigint, l bigint, r bigint, score bigint, code bigint, inner array<bigint>")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``top`` best phrases of every language.

    ``docs`` needs lang and text; other columns are ignored, and a null lang
    counts as ``und``.  Phrases have 2 to ``longest`` words and never cross
    line ends or ``.,;:!?``; A-Z counts as a-z.  ``a`` is how often the phrase
    occurs, at least ``least`` times; ``n`` counts all words of the language.
    Cut in two, its parts occur ``l`` and ``r`` times and give the score
    1000000 * a * a / (l * r), rounded down; the lowest-scoring cut counts.  A
    phrase is left out if a longer one holds it and occurs at least
    ``covered`` percent as often.  Ranks go by score, then a, both descending,
    then by phrase.  Null and empty texts hold no words, repeated rows count
    again, and an empty table gives no phrases.
    """
    relation = cut_lineage(word_occurrences(docs).withColumn("totals", F.array().cast("array<array<binary>>")))
    blocks = LEAST_BLOCKS + relation.count() // SLICES_PER_BLOCK
    sizes = (relation.select(F.explode(F.arrays_zip("langs", "sizes")).alias("s"))
             .groupBy(F.col("s.langs").alias("lang")).agg(F.sum("s.sizes").alias("n")))
    full = relation
    for _ in range(longest):
        full = cut_lineage(with_totals(full, least, blocks))
    phrases = cut_lineage(written_phrases(full, least))
    around = phrases.select(F.explode("inner").alias("code"), F.col("a").alias("more")).groupBy("code").agg(F.max("more").alias("more"))
    apart = phrases.join(around, "code", "left").where(F.col("more").isNull() | (100 * F.col("more") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language of the documents table."""
    return mine_phrases(spark.read.parquet(table_path(data_dir, "documents")))
