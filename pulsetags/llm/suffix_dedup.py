"""Removal of long byte strings that occur more than once, by deep-shallow suffix sorting.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else.  Suffixes are sorted only as far as ``length`` bytes, and only
those that can have an equal: every window of ``length`` bytes names one of
its inner strings as its anchor, chosen by content alone, so equal windows
have equal anchors.  A window also holds the bytes just before or just after
its anchor, and is unique if the anchor occurs once together with them.  The
other windows travel with the bytes around their anchor to the task of that
anchor, where their suffixes are sorted in two stages:

* shallow: a multikey sort, eight bytes at a time, that sets aside suffixes as
  soon as they differ from all others;
* deep: what is left has long common prefixes.  A blind trie orders each
  group: members follow their group's first suffix without being sorted, and
  only the bytes at which they branch off divide them further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.hash_counts import is_set, repeated_hashes
from pulsetags.llm.tokens import chunks, span_hashes, text_bytes
from pulsetags.sources.tables import table_path

# More than 50 words of ordinary length take up at least this much.
PASSAGE_BYTES = 200
# Share of a window that its anchor takes up.
ANCHOR_SHARE = 4
SHALLOW_BYTES = 24
# Bytes of text in which equal surroundings of anchors are gathered before the exchange.
SLICE_BYTES = 1 << 23
# Suffixes sorted at once.
SORT_ROWS = 1 << 19


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: owner text, first and last start, place of the anchor and its hash."""
    width = max(length // ANCHOR_SHARE, 1)
    reach = length - width + 1
    places = len(data) - width + 1
    valid = np.zeros(max(len(data), 1), dtype=bool)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        valid[a:max(b - length + 1, a)] = True
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    hashes = span_hashes(data, slice(places), slice(width, None), lower=False)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(places, dtype=np.uint64)
    span = 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - reach + span], least[reach - span:])[valid[:len(data) - length + 1]]
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])  # places of anchors differ between texts
    last = np.r_[first[1:], len(starts)] - 1
    anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.searchsorted(bounds, starts[first], "right") - 1
    return owner, starts[first], starts[last], anchor, hashes[anchor]


def wide_anchors(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with the bytes before or after them, whichever windows hold: turn, run, before and hash.

    Windows that start at a run's ``turn`` or earlier hold the bytes before its
    anchor, later ones those after it.  ``run``, ``before`` and ``hash`` list
    both kinds for the runs that have such windows.
    """
    width = max(length // ANCHOR_SHARE, 1)
    beside = (length - width) // 2
    turn = anchor - beside
    before, after = np.flatnonzero(first <= turn), np.flatnonzero(last > turn)
    starts = np.concatenate((turn[before], anchor[after]))
    return turn, np.concatenate((before, after)), np.arange(len(starts)) < len(before), span_hashes(
        data, starts, starts + beside + width, lower=False)


def _refine(group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members in order of (group, word), without those alone in theirs, and their new group numbers."""
    if not len(group):
        return np.zeros(0, np.int64), group
    order = np.lexsort((word, group))
    group, word = group[order], word[order]
    new = np.r_[True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])]
    shared = ~(new & np.r_[new[1:], True])
    return order[shared], np.cumsum(new)[shared]


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether the ``length`` bytes there equal those at another start."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data),), ">u8", padded, strides=(1,))
    plain = np.ndarray((len(data),), np.uint64, padded, strides=(1,))  # in the machine's byte order, to compare only

    def word(at: np.ndarray, depth: int | np.ndarray) -> np.ndarray:
        """Eight bytes from ``depth`` on; the last word of a window reaches back to end with it."""
        return words[at + np.minimum(depth, max(length - 8, 0))].astype(np.uint64)

    found = np.zeros(len(starts), dtype=bool)
    member, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    if length < 8:
        raise ValueError("strings must have at least 8 bytes")
    for depth in range(0, min(SHALLOW_BYTES, length), 8):
        kept, group = _refine(group, word(starts[member], depth))
        member = member[kept]
    depth = np.full(len(member), min(SHALLOW_BYTES, length))
    while len(member):
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        leader = np.repeat(member[first], np.diff(np.r_[first, len(member)]))
        branch = np.full(len(member), length)
        along = np.flatnonzero(depth < length)
        own, other, at = starts[member[along]], starts[leader[along]], depth[along]
        while len(along):
            last = np.minimum(at, length - 8)
            same = plain[own + last] == plain[other + last]
            branch[along[~same]] = at[~same]
            at = at + 8
            on = same & (at < length)
            if not on.all():
                along, own, other, at = along[on], own[on], other[on], at[on]
        equal = branch >= length
        followed = np.bincount(np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1, equal)
        found[member[equal]] = np.repeat(followed > 1, np.diff(np.r_[first, len(member)]))[equal]
        member, group, branch = member[~equal], group[~equal], branch[~equal]
        kept, group = _refine(group * (length + 8) + branch, word(starts[member], branch))
        member, depth = member[kept], branch[kept] + 8
    return found


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """owner, first, last: byte ranges of ``docs`` (owner, text) that repeated strings cover, not yet merged."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for part in chunks(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                _, first, last, anchor, _ = anchored_runs(data, bounds, length)
                found.append(wide_anchors(data, first, last, anchor, length)[3])
            yield np.concatenate(found)

    seen = docs.sparkSession.sparkContext.broadcast(repeated_hashes(docs.select("text"), anchors, 255)[0])

    def surroundings(batches):
        """Each different stretch around an anchor once per slice, with all places where it stands."""
        for batch in batches:
            for piece in chunks(batch, "text", SLICE_BYTES):
                places: dict[bytes, list[tuple[int, int]]] = {}
                anchors: dict[bytes, int] = {}
                names = piece.column("owner").to_pylist()
                before = 0
                for part in chunks(piece, "text"):
                    data, bounds = text_bytes(part.column("text"))
                    text, start, last, anchor, code = anchored_runs(data, bounds, length)
                    turn, runs, early, wide = wide_anchors(data, start, last, anchor, length)
                    again = np.zeros((2, len(text)), dtype=bool)
                    found = is_set(seen.value, wide)
                    again[np.where(early, 0, 1)[found], runs[found]] = True
                    start, last = np.where(again[0], start, np.maximum(start, turn + 1)), np.where(again[1], last, np.minimum(last, turn))
                    some = np.flatnonzero(again.any(axis=0))
                    raw = data.tobytes()
                    for i, a, b, code in zip(text[some].tolist(), start[some].tolist(), last[some].tolist(),
                                             code[some].view(np.int64).tolist()):
                        around = raw[a:b + length]
                        places.setdefault(around, []).append((names[before + i], a - int(bounds[i])))
                        anchors[around] = code
                    before += len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.values(), pa.int64()), pa.array(places, pa.binary()),
                     pa.array([np.array(p, np.int64).tobytes() for p in places.values()], pa.binary())],
                    ["anchor", "around", "places"])

    def sort(batches):
        held, size = [], 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            cuts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1], True]).tolist() if len(anchor) else []
            for a, b in zip(cuts, cuts[1:]):
                if size > SORT_ROWS and held[-1].column("anchor")[-1].as_py() != anchor[a]:
                    yield from spans(held)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += int(np.diff(text_bytes(held[-1].column("around"))[1]).sum()) - (b - a) * (length - 1)
        if held:
            yield from spans(held)

    def spans(held):
        gathered: dict[bytes, list[bytes]] = {}
        anchors: dict[bytes, int] = {}
        for batch in held:
            for anchor, around, at in zip(*(batch.column(k).to_pylist() for k in ("anchor", "around", "places"))):
                gathered.setdefault(around, []).append(at)
                anchors[around] = anchor
        data, bounds = text_bytes(pa.array(gathered, pa.large_binary()))
        windows = np.diff(bounds) - length + 1
        source = np.repeat(np.arange(len(windows)), windows)
        inner = np.arange(len(source)) - np.repeat(np.cumsum(windows) - windows, windows)
        places = [np.frombuffer(b"".join(p), np.int64).reshape(-1, 2) for p in gathered.values()]
        copies = np.array([len(p) for p in places])
        # Windows around one place of an anchor all differ, so only anchors with several stretches need sorting.
        _, group, stretches = np.unique(np.array(list(anchors.values())), return_inverse=True, return_counts=True)
        again = (copies > 1)[source]
        rivals = np.flatnonzero((stretches[group] > 1)[source])
        again[rivals] |= repeated_suffixes(data, bounds[source[rivals]] + inner[rivals], length)
        found = np.flatnonzero(again)
        if len(found):
            source, inner = source[found], inner[found]
            new = np.r_[True, (source[1:] != source[:-1]) | (inner[1:] != inner[:-1] + 1)]
            first, last = np.flatnonzero(new), np.flatnonzero(np.r_[new[1:], True])
            times = copies[source[first]]
            owner, start = np.concatenate([places[i] for i in source[first].tolist()]).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array(start + np.repeat(inner[first], times)),
                 pa.array(start + np.repeat(inner[last], times) + length)], ["owner", "first", "last"])

    around = docs.select("owner", "text").mapInArrow(surroundings, "anchor long, around binary, places binary")
    return around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        sort, "owner long, first long, last long")


def merged_spans(owned: DataFrame, length: int, name: str) -> DataFrame:
    """owner, ``name``: all ranges that repeated strings of ``length`` bytes cover in a text, in order."""
    return repeated_spans(owned, length).groupBy("owner").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias(name))


def uncovered(raw: bytes, spans: list[dict[str, int]] | None) -> tuple[bytes, int]:
    """The bytes outside ordered ``spans``, and the number of runs that were cut out."""
    parts, at, runs = [], 0, 0
    for span in spans or []:
        if span["first"] > at or not runs:
            parts.append(raw[at:span["first"]])
            runs += 1
        at = max(at, span["last"])
    return b"".join([*parts, raw[at:]]), runs


def remove_repeats(docs: DataFrame, length: int = 400, passage: int | None = None) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), n_bytes, n_removed and n_spans.

    ``docs`` needs doc_id and text; columns of the new names are replaced.
    All bytes covered by a string of ``length`` bytes that also starts at
    another place of any text, its own included, are removed; strings are
    judged on the texts as given and never cross them.  Null text counts as
    empty.  Repeated rows are copies of each other, so they lose all of a text
    of at least ``length`` bytes.  A cut inside a character leaves its bytes.

    With ``passage``, n_repeated also counts the bytes covered by repeated
    strings of that many bytes.  It reports passages too short to be removed.
    """
    lengths = {"spans": length} if passage is None else {"spans": length, "passages": passage}
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    if passage is not None:
        added["n_repeated"] = "long"
    names = [c for c in docs.columns if c not in added]
    owner = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("code"))
    owned = docs.select(F.xxhash64(owner).alias("owner"), "text")
    inner = [f"given_{k}" for k in range(len(names))]  # whatever the columns are called
    joined = docs.select(*(F.col(f"`{c}`").alias(k) for c, k in zip(names, inner)), F.xxhash64(owner).alias("owner"))
    for name, size in lengths.items():
        joined = joined.join(merged_spans(owned, size, name), "owner", "left")
    text_column = inner[names.index("text")]

    def cut(batches):
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column(text_column).to_pylist()]
            left = [uncovered(raw, found) for raw, found in zip(texts, batch.column("spans").to_pylist())]
            numbers = [[len(raw) for raw in texts], [len(raw) - len(kept) for raw, (kept, _) in zip(texts, left)],
                       [runs for _, runs in left]]
            if passage is not None:
                numbers.append([len(raw) - len(uncovered(raw, found)[0])
                                for raw, found in zip(texts, batch.column("passages").to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in inner), pa.array([kept for kept, _ in left], pa.binary()),
                 *(pa.array(n, pa.int64()) for n in numbers)], [*names, *added])

    schema = docs.select(*(F.col(f"`{c}`") for c in names)).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return joined.drop("owner").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated 400-byte strings leaves of every document, and how much of it shorter passages repeat."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs, passage=PASSAGE_BYTES).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated")
