"""Near-duplicate documents by Jaccard similarity of word n-grams.

The document by n-gram incidence matrix is multiplied with its own transpose
in blocks of columns: each task holds the columns of a few hash ranges and
counts, for every pair of rows that meet there, how many columns they share.
Pairs that cannot reach the similarity bound given their sizes are discarded,
the rest are compared on their whole n-gram sets.

Only a prefix of each row takes part.  If all rows list their n-grams in one
common order, two rows with similarity ``t`` share an n-gram among the first
``n - ceil(t * n) + 1`` of each, so leaving out the rest loses no pair.  The
order puts n-grams of many documents last; two bitmaps of fixed size hold
which n-grams are common and which occur more than once at all.  A bitmap
that says "common" or "repeated" too often costs time, never a link.

Equal n-gram sets count as one row throughout, known by a 64-bit signature.
Columns with many rows (a passage or a family of near copies that a large
part of the corpus holds) are never expanded into all pairs: their rows are
linked to the closest of the most typical rows of their columns first, and only
rows outside a column's largest group are compared with its other rows
afterwards, each pair in the first columns that it shares.  Of these, parity
marks rule out most pairs that do not reach the bound: each n-gram flips one of
512 bits of its row, so two rows differ in at least as many n-grams as their
marks differ in bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.hash_counts import BLOCK_BITS, MAP_BITS, equal_runs, is_set, repeated_hashes
from pulsetags.llm.link_groups import link_groups
from pulsetags.llm.tokens import chunks, shingle_sets
from pulsetags.operators.graph import cut_lineage
from pulsetags.sources.tables import table_path

# Rows from which a column counts as common.
COMMON = 32
# Bytes of text that a task turns into one slice of the matrix.
SLICE_BYTES = 1 << 20
# 64-bit words of a row's parity marks.
MARK_WORDS = 8
# Common n-grams before each one that its entry names, to tell whether two rows have met already.
EARLIER = 4


class Rows:
    """The distinct n-gram sets of one slice of texts, end to end: rows of the incidence matrix."""

    def __init__(self, part: pa.RecordBatch, width: int, all_texts: bool = False):
        grams, bounds = shingle_sets(part, "text", width)
        mixed = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64)]
        self.row = (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
        self.size = np.diff(bounds)
        self.grams = grams
        if not all_texts:
            self.keep(np.isin(np.arange(len(self.row)), np.unique(self.row, return_index=True)[1]) & (self.size > 0))

    def keep(self, chosen: np.ndarray) -> None:
        """Leave only the chosen rows."""
        self.grams = self.grams[np.repeat(chosen, self.size)]
        self.row, self.size = self.row[chosen], self.size[chosen]

    def marks(self) -> np.ndarray:
        """Parity marks, one line of words for each row; rows must not be empty."""
        marks = np.zeros((len(self.row), MARK_WORDS), np.uint64)
        if len(self.row):
            place = self.grams % np.uint64(64 * MARK_WORDS)
            bit = np.uint64(1) << (place & np.uint64(63))
            start = np.cumsum(self.size) - self.size
            for word in range(MARK_WORDS):
                here = place >> np.uint64(6) == word
                marks[:, word] = np.bitwise_xor.reduceat(np.where(here, bit, np.uint64(0)), start)
        return marks.view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Rows]:
    for batch in batches:
        for part in chunks(batch, "text", SLICE_BYTES):
            yield Rows(part, width)


def row_signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, row: the size and signature of each document's n-gram set (null row: no words)."""
    kind = docs.schema["doc_id"].dataType

    def sign(batches):
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                rows = Rows(part, width, all_texts=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(rows.size, pa.int64()), pa.array(rows.row, mask=rows.size == 0)],
                    ["doc_id", "n_shingles", "row"])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind.simpleString()}, n_shingles long, row long")


def _least_overlap(a, b, percent: int):
    """Shared n-grams that rows of sizes a and b need: the smallest k with 100k >= percent * (a + b - k)."""
    return -(-(percent * (a + b)) // (100 + percent))


def _pairs_of_columns(grams, rows, sizes, after, percent: int):
    """Pairs of rows that meet in a column, with their shared columns and the most that can follow them."""
    order = np.lexsort((rows, grams))
    grams, rows, sizes, after = grams[order], rows[order], sizes[order], after[order]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])]
    grams, rows, sizes, after = grams[new], rows[new], sizes[new], after[new]
    start = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    length = np.diff(np.r_[start, len(grams)])
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in np.unique(length[length > 1]):
        i, j = np.triu_indices(int(n), 1)
        at = start[length == n][:, None]
        left.append((at + i).ravel())
        right.append((at + j).ravel())
    left, right = np.concatenate(left), np.concatenate(right)
    small, large = np.sort(np.abs((sizes[left], sizes[right])), axis=0)
    fits = 100 * small >= percent * large
    left, right = left[fits], right[fits]
    order = np.lexsort((rows[right], rows[left]))
    left, right = left[order], right[order]
    a, b = rows[left], rows[right]
    first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)])
    if not len(first):
        return (np.zeros(0, np.int64),) * 6
    return (a[first], b[first], np.diff(np.r_[first, len(a)]), sizes[left][first], sizes[right][first],
            np.minimum.reduceat(np.minimum(after[left], after[right]), first))


def _earlier(grams: np.ndarray, rows: np.ndarray) -> pa.ListArray:
    """For each n-gram, up to ``EARLIER`` of those just before it in its row; a row's n-grams lie side by side."""
    at = np.arange(len(rows))
    new = np.r_[True, rows[1:] != rows[:-1]][:len(rows)]
    count = np.minimum(at - np.maximum.accumulate(np.where(new, at, 0)), EARLIER)
    ends = np.r_[0, np.cumsum(count)]
    from_row = np.repeat(at - count - ends[:-1], count) + np.arange(ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)[from_row]))


def meeting_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The blocked product over row prefixes, in two kinds of records.

    Pairs (a, b, shared, size_a, size_b, more) come from ordinary columns:
    shared columns of one task and the most n-grams that can follow the last
    of them.  The size of a row is negative if its prefix also reaches into
    the common columns, which these counts leave out.  Entries (a, b = n-gram,
    0, size_a, 0, more) come from common columns: more is how many ordinary
    n-grams the row has, or -1 less that number if no row of at least the same
    size can reach the bound with this n-gram as the first that both share.
    Entries also carry the parity marks of their row and the common n-grams
    that come just before theirs.
    """
    maps = docs.sparkSession.sparkContext.broadcast(
        repeated_hashes(docs, lambda batches: (rows.grams for rows in _slices(batches, width)), COMMON))

    def deal(batches):
        repeated, common = maps.value
        for rows in _slices(batches, width):
            n, marks = rows.size, rows.marks()
            late = is_set(common, rows.grams)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.argsort(2 * owner + late, kind="stable")
            grams, late = rows.grams[order], late[order]
            place = np.arange(len(grams)) - np.repeat(np.cumsum(n) - n, n)
            own = n - np.bincount(owner, late, len(n)).astype(np.int64)
            prefix = n + 1 - -(-percent * n // 100)
            inside = place < prefix[owner]
            tight = place <= (n - _least_overlap(n, n, percent))[owner]
            more = np.where(late, np.where(tight, own[owner], -1 - own[owner]), n[owner] - 1 - place)
            for kind in (0, 1):
                at = np.flatnonzero(inside & late if kind else inside & ~late & is_set(repeated, grams))
                row = rows.row[owner[at]]
                by = (row.view(np.uint64) if kind else grams[at]) >> np.uint64(64 - BLOCK_BITS)
                order = np.argsort(by, kind="stable")
                at, row = at[order], row[order]
                blocks = list(equal_runs(by[order]))
                size = n[owner[at]] if kind else np.where(own < prefix, -n, n)[owner[at]]
                columns = ((grams[at], "u8"), (row, "i8"), (size, "i4"), (more[at], "i4"),
                           (marks[owner[at]] if kind else marks[:0], "i8"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in blocks], pa.int32()), pa.array([kind] * len(blocks), pa.int32()),
                     *(pa.array([x[s].astype(t).tobytes() for _, s in blocks], pa.binary()) for x, t in columns)],
                    ["block", "common", "grams", "rows", "sizes", "more", "marks"])

    def multiply(batches):
        gathered = []
        for batch in batches:
            for _, kind, *parts in zip(*(batch.column(k).to_pylist() for k in range(7))):
                grams, rows, sizes, more, marks = (
                    np.frombuffer(x, t) for x, t in zip(parts, ("u8", "i8", "i4", "i4", "i8")))
                if kind:
                    zero = np.zeros(len(rows), np.int64)
                    yield record(rows, grams.view(np.int64), zero, sizes, zero, more, marks=marks, earlier=_earlier(grams, rows))
                else:
                    gathered.append((grams, rows, sizes.astype(np.int64), more.astype(np.int64)))
        if gathered:
            yield record(*_pairs_of_columns(*(np.concatenate(x) for x in zip(*gathered)), percent))

    def record(*columns, marks=np.zeros(0, np.int64), earlier=None):
        ends = np.linspace(0, len(marks), len(columns[0]) + 1).astype(np.int32)
        if earlier is None:
            earlier = pa.nulls(len(columns[0]), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([*(pa.array(np.asarray(c, np.int64)) for c in columns),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(marks)), earlier],
                                          ["a", "b", "shared", "size_a", "size_b", "more", "marks", "earlier"])

    dealt = docs.select("text").mapInArrow(
        deal, "block int, common int, grams binary, rows binary, sizes binary, more binary, marks binary")
    met = cut_lineage(dealt.repartition("block").mapInArrow(
        multiply, "a long, b long, shared long, size_a long, size_b long, more long, marks array<long>, earlier array<long>"))
    maps.unpersist()
    return met


def _can_match(percent: int):
    """Whether a pair's shared columns and all that may follow reach the overlap that its sizes ask for.

    At most ``more`` shared n-grams follow the last one seen.  Where both
    whole prefixes were counted, they also lie behind one of the prefixes.
    """
    a, b = F.abs("size_a"), F.abs("size_b")
    behind = F.ceil(percent * F.greatest(a, b) / 100) - 1
    more = F.when((F.col("size_a") > 0) & (F.col("size_b") > 0), F.least("more", behind)).otherwise(F.col("more"))
    return (100 + percent) * (F.col("shared") + more) >= percent * (a + b)


def matching_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """src, dst: the pairs (a, b) of rows whose whole n-gram sets reach the bound.

    Each row's set is fetched once from its documents.  A bitmap of the asked
    rows, fixed in size, keeps most other documents out of the exchange.
    """
    pairs = cut_lineage(pairs)
    asked = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct())
    bit = F.shiftrightunsigned("row", 64 - MAP_BITS)
    bitmap = np.zeros((1 << MAP_BITS >> 15, 4096), np.uint8)
    for bucket, bits in (asked.groupBy(F.shiftright(bit, 15).cast("int").alias("bucket"))
                         .agg(F.expr(f"bitmap_construct_agg(shiftrightunsigned(row, {64 - MAP_BITS}) & 32767)"))
                         .toLocalIterator()):
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    def fetch(batches):
        for rows in _slices(batches, width):
            at = rows.row.view(np.uint64) >> np.uint64(64 - MAP_BITS)
            rows.keep((shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1)
            ends = np.cumsum(rows.size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.row), pa.array([rows.grams[a:b].tobytes() for a, b in zip(ends - rows.size, ends)],
                                              pa.binary())], ["row", "grams"])

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = cut_lineage(docs.select("text").mapInArrow(fetch, "row long, grams binary")
                       .join(asked, "row", "left_semi").dropDuplicates(["row"]))
    both = (pairs.join(sets.select(F.col("row").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("row").alias("b"), F.col("grams").alias("y")), "b"))
    shared.unpersist()
    return cut_lineage(both.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").select(
        F.col("a").alias("src"), F.col("b").alias("dst")))


def row_links(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """node, component: groups of n-gram sets connected by similar pairs; sets without a partner may be left out."""
    met = meeting_rows(docs, width, percent)
    ordinary = (met.where("shared > 0").groupBy("a", "b")
                .agg(F.sum("shared").alias("shared"), F.max("size_a").alias("size_a"),
                     F.max("size_b").alias("size_b"), F.min("more").alias("more"))
                .where(_can_match(percent)).select("a", "b"))
    entries = met.where("shared = 0").select(
        F.col("a").alias("row"), F.col("b").alias("gram"), F.col("size_a").alias("size"),
        (F.col("more") >= 0).alias("tight"),
        F.when(F.col("more") >= 0, F.col("more")).otherwise(-1 - F.col("more")).alias("own"), "marks", "earlier").distinct()
    # Entries that share an ordinary n-gram are among the pairs above.  Any others have all their ordinary
    # n-grams to themselves, so these count against the overlap.
    both = F.col("size") + F.col("other")
    differ = sum(F.bit_count(F.get("marks", F.lit(k)).bitwiseXOR(F.get("other_marks", F.lit(k)))) for k in range(MARK_WORDS))
    fits = ((100 * F.least("size", "other") >= percent * F.greatest("size", "other"))
            & ((100 + percent) * (both - F.col("own") - F.col("other_own")) >= 2 * percent * both)
            & ((100 + percent) * (both - differ) >= 2 * percent * both))
    # Two typical rows of a column: one with the fewest n-grams of its own, and one that also has the most common ones.
    typical = entries.groupBy("gram").agg(
        F.min(F.struct("own", "row", "size", "marks")).alias("least"),
        F.max(F.struct((F.col("size") - 2 * F.col("own")).alias("usual"), "row", "size", "own", "marks")).alias("most"))
    typical = typical.select("gram", F.explode(F.array(*(
        F.struct(F.col(f"{t}.row").alias("to"), F.col(f"{t}.size").alias("other"), F.col(f"{t}.own").alias("other_own"),
                 F.col(f"{t}.marks").alias("other_marks")) for t in ("least", "most")))).alias("t")).select("gram", "t.*")
    central = (entries.join(typical, "gram").where(fits & (F.col("row") != F.col("to")))
               .groupBy("row").agg(F.min(F.struct(differ / both, "to")).alias("t"))
               .select(F.least("row", "t.to").alias("a"), F.greatest("row", "t.to").alias("b")))
    groups = link_groups(matching_pairs(docs, ordinary.union(central).distinct(), width, percent))

    grouped = cut_lineage(entries.join(groups.withColumnRenamed("node", "row"), "row", "left")
                          .withColumn("component", F.coalesce("component", "row")))
    # Of two rows in different groups, one at least lies outside the column's largest group.
    mixed = (grouped.groupBy("gram", "component").count().groupBy("gram")
             .agg(F.max(F.struct("count", "component")).alias("t"), F.count("*").alias("groups"))
             .where("groups > 1").select("gram", F.col("t.component").alias("largest")))
    other = grouped.select("gram", F.col("row").alias("to"), F.col("size").alias("other"), F.col("own").alias("other_own"),
                           F.col("tight").alias("other_tight"), F.col("component").alias("apart"),
                           F.col("marks").alias("other_marks"), F.col("earlier").alias("other_earlier"))
    once = (F.col("apart") == F.col("largest")) | (F.col("row") < F.col("to"))
    tight = F.when(F.col("size") <= F.col("other"), F.col("tight")).otherwise(F.col("other_tight"))
    rest = (grouped.join(mixed, "gram").where("component != largest").join(other, "gram")
            .where((F.col("component") != F.col("apart")) & once & tight & fits & ~F.arrays_overlap("earlier", "other_earlier"))
            .select(F.least("row", "to").alias("a"), F.greatest("row", "to").alias("b")).distinct())
    rest = cut_lineage(rest)
    found = None if rest.isEmpty() else matching_pairs(docs, rest, width, percent)
    if found is None or found.isEmpty():
        return groups
    # What is left to connect are whole groups, and rows without one.
    for end in ("src", "dst"):
        found = found.join(groups.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    further = link_groups(found.select("src", "dst")).select(F.col("node").alias("component"), F.col("component").alias("end"))
    moved = groups.join(further, "component", "left").select("node", F.coalesce("end", "component").alias("component"))
    return moved.union(further.join(groups.select(F.col("node").alias("component")), "component", "left_anti"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id for every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Two documents
    link when 100 * |A & B| >= percent * |A | B| for their sets of word
    n-grams; a text shorter than ``width`` words is one n-gram.  component_id
    is the smallest doc_id that links lead to.  A null or wordless text links
    to nothing and is its own component; repeated rows are kept; an empty
    table gives an empty result.
    """
    signed = cut_lineage(row_signatures(docs, width))
    groups = row_links(docs, width, percent).withColumnRenamed("node", "row")
    lowest = signed.where("row is not null").groupBy("row").agg(F.min("doc_id").alias("lowest"))
    lowest = cut_lineage(lowest.join(groups, "row", "left").withColumn("component", F.coalesce("component", "row")))
    labels = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = lowest.join(labels, "component").select("row", "component_id")
    return signed.join(labels, "row", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: five-word n-grams, similarity 0.75."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
