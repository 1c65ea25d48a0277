"""Packing documents into fixed-length token sequences by cutting-stock column generation.

Documents are tokenised and cut into full sequences plus one remainder each.
How many pieces there are of each length is a small histogram, whatever the
corpus size.  A linear program over patterns (mixes of lengths that fit into
one sequence) says how often to use each pattern; new patterns are priced by a
knapsack dynamic program until none improves the plan.  The rounded plan is
then applied to the pieces by their rank within each length class.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsetags.llm.ranking import inline_rows, number_rows
from pulsetags.llm.tokens import chunks
from pulsetags.sources.tables import table_path

# Piece lengths are rounded up to this many tokens when planning.
GRAIN = 8
LANES = 256
END = 0
# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoder(path: str):
    """The byte-level BPE tokenizer stored at ``path`` (a tokenizers JSON file), run by tiktoken.

    tiktoken gives the same ids several times faster.  The file writes each
    byte as a printable character: itself if it is one, else the next free
    code point from 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("stored", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def load_slow_encoder(path: str):
    """The same tokenizer run by the tokenizers library, which also takes very long runs of white space."""
    import tokenizers

    return tokenizers.Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text, without an end id."""
    try:
        return load_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # white space runs of some 100,000 characters are too deep for tiktoken's expressions
        return np.array(load_slow_encoder(path).encode(text, add_special_tokens=False).ids, np.int64)


def cut_documents(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """doc_id, start, length, ids_crc32, doc_tokens: every document's ids in pieces of at most ``length``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(token_ids(text or "", tokenizer), END).astype("<u4")
                    rows += [(i, at, min(length, len(ids) - at), zlib.crc32(ids[at:at + length].tobytes()), len(ids))
                             for at in range(0, len(ids), length)]
                owner, *numbers = (pa.array(x, pa.int64()) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(owner), *numbers],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(value: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable mix of sizes that fits: an unbounded knapsack over capacities."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = sizes <= room
        if fits.any():
            total = np.where(fits, value + best[np.maximum(room - sizes, 0)], -1.0)
            choice[room] = total.argmax()
            best[room] = total[choice[room]]
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0 and choice[room] >= 0 and best[room] > 0:
        pattern[choice[room]] += 1
        room -= sizes[choice[room]]
    return best[capacity], pattern


def plan_patterns(demand: dict[int, int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pieces of each size, number of sequences) pairs that place exactly ``demand``, sizes ascending."""
    sizes = np.array(sorted(demand))
    need = np.array([demand[s] for s in sizes.tolist()], dtype=np.float64)
    if not len(sizes):
        return []
    # A tiny, distinct surplus per size keeps the simplex steps from cycling.
    shifted = need + 1e-6 * np.arange(1, len(sizes) + 1)
    basis = np.diag(capacity // sizes).astype(np.float64)
    while True:
        amount = np.linalg.solve(basis, shifted)
        gain, pattern = _best_pattern(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, capacity)
        if gain <= 1 + 1e-7:
            break
        entering = np.linalg.solve(basis, pattern.astype(np.float64))
        steps = np.where(entering > 1e-9, amount / np.maximum(entering, 1e-9), np.inf)
        basis[:, steps.argmin()] = pattern
    plan, left = [], need.astype(np.int64)
    for pattern, times in zip(basis.T.round().astype(np.int64), np.floor(amount + 1e-9).astype(np.int64)):
        used = pattern > 0
        times = min([int(times), *(left[used] // pattern[used]).tolist()])
        if times > 0:
            plan.append((pattern, times))
            left = left - times * pattern
    while left.any():  # what rounding left over: largest first, a sequence at a time
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``docs`` needs doc_id and text; null text counts as empty.  Every document
    is its ids and then an end id 0; each id lies in exactly one piece.  Pieces
    of a sequence follow each other without gaps from offset 0 and hold at most
    ``length`` ids together.  An empty table gives no pieces.
    """
    pieces = cut_documents(docs, tokenizer, length).withColumn("size", F.ceil(F.col("length") / GRAIN).cast("int"))
    ranked = number_rows(pieces, "size", LANES)
    demand = {r["size"]: r["last"] + 1 for r in ranked.groupBy("size").agg(F.max("rank").alias("last")).collect()}
    sizes, sequence, taken, places = sorted(demand), 0, dict.fromkeys(demand, 0), []
    for pattern, times in plan_patterns(demand, length // GRAIN):
        for size, each in zip(sizes, pattern.tolist()):
            if each:
                places.append((size, taken[size], taken[size] + each * times - 1, each, sequence))
                taken[size] += each * times
        sequence += times
    plan = inline_rows(docs, places, "at: int, first: bigint, last: bigint, each: bigint, base: bigint")
    here = (F.col("size") == F.col("at")) & F.col("rank").between(F.col("first"), F.col("last"))
    placed = ranked.join(F.broadcast(plan), here).withColumn(
        "sequence_id", F.col("base") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the tokenizer folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"))
