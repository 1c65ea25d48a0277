"""Toxicity of texts from a learned lexicon, misspelled terms and their surroundings.

1. Words that examples show to stand in toxic texts form the lexicon.  A word
   counts once for each different pair of neighbours, so copies of one text do
   not make its words look telling.
2. The lexicon's trie is intersected with Levenshtein automata for one edit.
   The product is made deterministic, so all words of a slice of texts run
   through one table, a character at a time.
3. Each term found is judged by the examples that hold it, and by the window
   of words around it: quotation marks and words that examples show around
   quoted rather than meant terms lower its score, others raise it.

A text is judged by its worst term and by how many it holds for its length;
a logistic regression on the examples weighs these.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.tokens import chunks, mix, span_hashes, text_bytes
from pulsetags.operators.graph import cut_lineage
from pulsetags.sources.tables import table_path

SLICE_BYTES = 1 << 22
# Labelled texts that the lexicon and its scores are learned from, at most.
EXAMPLES = 20_000
# Terms of the lexicon, at most; terms of fewer characters are left out, or must be spelled exactly.
TERMS = 1000
LEAST_CHARACTERS, MISSPELLED_CHARACTERS = 3, 4
# Words looked at on either side of a term, and how many different ones are remembered.
WINDOW, WINDOW_WORDS = 4, 1000
# Labels of these ids are held out from learning.
FOLDS, HELD_OUT = 3, 1

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MASK = np.zeros(256, dtype=bool)
_MASK[list(b"*@$")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of some texts end to end, lower-cased, and the quotation marks before each byte."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    codes: np.ndarray
    quotes: np.ndarray


def split_words(column: pa.Array) -> Words:
    """Words are runs of letters and digits; ``*``, ``@`` and ``$`` belong to them between two of these."""
    data, bounds = text_bytes(column)
    data = np.concatenate((_LOWER[data], np.zeros(2, np.uint8)))
    mark = (data[:-2] == 0xE2) & ((data[1:-1] == 0x80) | (data[1:-1] == 0x81))  # dashes, quotation marks, wide spaces
    sign = data[:-2] == 0xC2  # signs such as « and §
    quote = (data[:-2] == 34) | mark & (data[2:] >= 0x98) & (data[2:] <= 0x9F) | sign & np.isin(data[1:-1], (0xAB, 0xBB))
    upper = np.r_[False, data[:-3] == 0xC3] & (data[:-2] >= 0x80) & (data[:-2] < 0x9F) & (data[:-2] != 0x97)
    inside = _WORD[data[:-2]]
    for gap, width in ((mark, 3), (sign, 2)):
        for k in range(width):
            inside[k:][gap[:len(gap) - k]] = False
    data = data[:-2].copy()
    data[upper] += 32
    inside = np.concatenate(([False], inside, [False]))
    inside[1:-1] |= _MASK[data] & inside[:-2] & inside[2:]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(bounds, starts, "right") - 1,
                 span_hashes(data, starts, ends, lower=False), np.r_[0, np.cumsum(quote)])


def is_quoted(words: Words, at: np.ndarray) -> np.ndarray:
    """Whether quotation marks stand on both sides of the words at the given places, within the window."""
    first = np.searchsorted(words.text, words.text[at])
    last = np.searchsorted(words.text, words.text[at], "right") - 1
    # A mark may stand right before the first or after the last word of the window.
    before, after = np.maximum(at - WINDOW, first), np.minimum(at + WINDOW, last)
    opened = words.quotes[words.starts[at]] - words.quotes[np.maximum(words.starts[before] - 3, 0)]
    closed = words.quotes[np.minimum(words.ends[after] + 3, len(words.data))] - words.quotes[words.ends[at]]
    return (opened > 0) & (closed > 0)


def spelled(words: Words, at: np.ndarray) -> list[str]:
    """The words at the given places as strings."""
    raw = words.data.tobytes()
    return b"\n".join([raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]).decode().split("\n")


class TermAutomaton:
    """All words within one edit of a lexicon term, as one deterministic automaton.

    Its states are sets of (trie node, edits so far), built from the trie and
    the rules of a Levenshtein automaton.  ``term`` and ``edits`` say which
    term a word that ends in a state means.
    """

    def __init__(self, terms: list[str]):
        self.longest = max(map(len, terms), default=0) + 1
        self.letters = np.array(sorted({ord(c) for t in terms for c in t}), np.uint32)
        children, ending, loose = [{}], {}, [False]
        for number, term in enumerate(terms):
            path = [0]
            for letter in np.searchsorted(self.letters, [ord(c) for c in term]).tolist():
                if letter not in children[path[-1]]:
                    children[path[-1]][letter] = len(children)
                    children.append({})
                    loose.append(False)
                path.append(children[path[-1]][letter])
            ending[path[-1]] = number
            if len(term) >= MISSPELLED_CHARACTERS:
                for node in path:
                    loose[node] = True

        def closed(exact: int | None, edited: set[int]) -> tuple[int, frozenset]:
            """At most one node is reached without edits; its children are reached by leaving a letter out."""
            if exact is not None:
                edited |= {n for n in children[exact].values() if loose[n]}
            return -1 if exact is None else exact, frozenset(edited)

        other = len(self.letters)
        start = closed(0, set())
        states, todo, rows = {start: 1, closed(None, set()): 0}, [start], {0: [0] * (other + 1)}
        while todo:
            state = todo.pop()
            exact, edited = state
            known = set(children[exact]) if exact >= 0 else set()
            known = known.union(*(children[n] for n in edited))
            row = None
            for letter in [other, *known]:
                after = {children[n][letter] for n in edited if letter in children[n] and loose[children[n][letter]]}
                down = None
                if exact >= 0:
                    down = children[exact].get(letter)
                    after |= {n for n in children[exact].values() if n != down and loose[n]}  # another letter
                    if loose[exact]:
                        after.add(exact)  # an added letter
                target = closed(down, after)
                if target not in states:
                    states[target] = len(states)
                    todo.append(target)
                if row is None:
                    row = [states[target]] * (other + 1)
                row[letter] = states[target]
            rows[states[state]] = row
        self.table = np.array([rows[i] for i in range(len(states))], np.int32)
        self.term, self.edits = np.full(len(states), -1), np.zeros(len(states), np.int64)
        for (exact, edited), i in states.items():
            near = [ending[n] for n in edited if n in ending and len(terms[ending[n]]) >= MISSPELLED_CHARACTERS]
            if exact in ending:
                self.term[i] = ending[exact]
            elif near:
                self.term[i], self.edits[i] = min(near), 1

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of the term it means, or -1, and the edits between them."""
        state = np.ones(len(words), np.int64)
        letters = np.array(words, f"U{self.longest + 1}").view(np.uint32).reshape(len(words), -1)
        for column in letters.T:
            at = np.flatnonzero(column)
            place = np.minimum(np.searchsorted(self.letters, column[at]), max(len(self.letters) - 1, 0))
            known = self.letters[place] == column[at] if len(self.letters) else np.zeros(len(at), dtype=bool)
            state[at] = self.table[state[at], np.where(known, place, len(self.letters))]
        return self.term[state], self.edits[state]


class Finds(NamedTuple):
    """Terms found in some texts: their text, place, number and edits, whether quoted, and codes of the words around.

    ``words`` counts the words of every text.
    """

    text: np.ndarray
    place: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray
    near: np.ndarray
    words: np.ndarray


def find_terms(column: pa.Array, automaton: TermAutomaton) -> Finds:
    """All places where a word means a term; places outside the text have code 0 in ``near``."""
    words = split_words(column)
    distinct, first, number = np.unique(words.codes, return_index=True, return_inverse=True)
    term, edits = automaton.match(spelled(words, first)) if len(first) else (np.zeros(0, np.int64),) * 2
    at = np.flatnonzero(term[number] >= 0)
    around = at[:, None] + np.array([k for k in range(-WINDOW, WINDOW + 1) if k])
    inside = (around >= 0) & (around < len(number))
    around = np.where(inside, around, at[:, None])
    inside &= words.text[around] == words.text[at][:, None]
    near = np.where(inside, words.codes[around], np.uint64(0))
    return Finds(words.text[at], words.starts[at], term[number][at], edits[number][at], is_quoted(words, at), near,
                 np.bincount(words.text, minlength=len(column)))


def learn_lexicon(examples: DataFrame, terms: int = TERMS) -> list[str]:
    """Words that mark toxic examples (text, toxic), most telling first.

    Most examples with the word must be toxic, and more of them than chance
    explains for any of the words compared.  Clean texts that only quote the
    word do not speak against it.
    """

    def toxic_words(batches):
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                words = split_words(part.column("text"))
                same = words.text[1:] == words.text[:-1]
                before = np.r_[np.uint64(0), np.where(same, words.codes[:-1], np.uint64(0))][:len(words.codes)]
                after = np.r_[np.where(same, words.codes[1:], np.uint64(0)), np.uint64(0)][:len(words.codes)]
                beside = mix(before + mix(after))
                order = np.lexsort((beside, words.codes, words.text))
                new = np.r_[True, (words.codes[order[1:]] != words.codes[order[:-1]]) |
                            (words.text[order[1:]] != words.text[order[:-1]])][:len(order)]
                at = order[new]
                yield pa.RecordBatch.from_arrays([pa.array(spelled(words, at) if len(at) else [], pa.string()),
                                                  pa.array(beside[at].view(np.int64))], ["word", "beside"])

    found = examples.where("toxic = 1").select("text").mapInArrow(toxic_words, "word string, beside bigint")
    counted = (found.where(F.char_length("word") >= LEAST_CHARACTERS).groupBy("word")
               .agg(F.count_distinct("beside").alias("n")).where("n >= 3").collect())
    words = sorted(r["word"] for r in counted)
    if not words:
        return []
    toxic = np.array([n for _, n in sorted((r["word"], r["n"]) for r in counted)], np.float64)
    encoded = pa.array(words)
    data, bounds = text_bytes(encoded)
    codes = span_hashes(data, bounds[:-1], bounds[1:], lower=False)
    order = np.argsort(codes)
    sorted_codes = codes[order]

    def clean_texts(batches):
        total = np.zeros(len(sorted_codes), np.int64)
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                own = split_words(part.column("text"))
                at = np.minimum(np.searchsorted(sorted_codes, own.codes), len(sorted_codes) - 1)
                held = np.flatnonzero(sorted_codes[at] == own.codes)
                held = held[~is_quoted(own, held)]
                total += np.bincount(np.unique(own.text[held] * len(total) + at[held]) % len(total), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    clean = np.zeros(len(words))
    for r in (examples.where("toxic = 0").select("text").mapInArrow(clean_texts, "at bigint, n bigint")
              .groupBy("at").agg(F.sum("n").alias("n")).toLocalIterator()):
        clean[order[r["at"]]] = r["n"]
    sizes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count_distinct("text").alias("n")).collect()}
    usual = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    share = toxic / (toxic + clean)
    # Chernoff's bound on the chance to see so large a share.
    surprise = toxic * np.log(share / usual) + clean * np.log(np.maximum(1 - share, 1e-300) / max(1 - usual, 1e-9))
    chosen = np.flatnonzero((share > 0.5) & (surprise > np.log(len(words))))
    return [words[i] for i in chosen[np.argsort(-surprise[chosen], kind="stable")][:terms].tolist()]


def _odds(share: np.ndarray | float) -> np.ndarray | float:
    return np.log(share / (1 - share))


class Judgement(NamedTuple):
    """What examples say of terms (clean and toxic texts by term and edits), quotation, nearby words and texts without terms."""

    terms: np.ndarray
    usual: np.ndarray
    quoted: float
    codes: np.ndarray
    shifts: np.ndarray
    without: float

    def odds(self, finds: Finds) -> np.ndarray:
        """Log odds that each term found is meant; terms seen seldom lean towards all terms spelled as well."""
        seen = self.terms[finds.term, finds.edits]
        share = _odds((seen[:, 1] + 2 * self.usual[finds.edits]) / (seen.sum(axis=1) + 2))
        at = np.minimum(np.searchsorted(self.codes, finds.near), len(self.codes) - 1)
        around = np.where(self.codes[at] == finds.near, self.shifts[at], 0.0).mean(axis=1)
        return share + self.quoted * finds.quoted + around


def describe(finds: Finds, judgement: Judgement) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts that hold terms, the place of each one's worst term among ``finds``, and measures of each text."""
    odds = judgement.odds(finds)
    order = np.lexsort((finds.place, -odds, finds.text))
    text, first, times = np.unique(finds.text[order], return_index=True, return_counts=True)
    mean = np.bincount(finds.text, odds, len(finds.words))[text] / times
    return text, order[first], np.stack((np.ones(len(text)), odds[order[first]], mean, np.log(times), np.log(finds.words[text])), axis=1)


def fit_weights(measures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, drawn slightly towards the worst term's own odds."""
    start = np.zeros(measures.shape[1])
    start[1] = 1.0
    weights = start.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))
        slope = measures.T @ (toxic - chance) - (weights - start)
        weights = weights + np.linalg.solve((measures * (chance * (1 - chance))[:, None]).T @ measures + np.eye(len(start)), slope)
    return weights


def judge_terms(examples: DataFrame, automaton: TermAutomaton, terms: int) -> Judgement:
    """Learn from examples (text, toxic) what a term means by its spelling and surroundings."""

    def finds(batches):
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                found = find_terms(part.column("text"), automaton)
                own = part.column("own").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[found.text]), part.column("toxic").take(pa.array(found.text)), pa.array(found.term), pa.array(found.edits),
                     pa.array(found.quoted), pa.array(found.near.view(np.int64).tolist(), pa.list_(pa.int64()))],
                    ["own", "toxic", "term", "edits", "quoted", "near"])

    named = examples.select(F.xxhash64("text").alias("own"), F.col("toxic").cast("int").alias("toxic"), "text")
    found = cut_lineage(named.mapInArrow(
        finds, "own bigint, toxic int, term bigint, edits bigint, quoted boolean, near array<bigint>"))
    counts = np.zeros((max(terms, 1), 2, 2))
    for r in found.groupBy("term", "edits", "toxic").agg(F.count_distinct("own").alias("n")).collect():
        counts[r["term"], r["edits"], r["toxic"]] = r["n"]
    # Without any, misspelled terms are as likely meant as not.
    usual = (counts[:, :, 1].sum(axis=0) + (9, 5)) / (counts.sum(axis=(0, 2)) + 10)
    quotes = np.full((2, 2), 5.0)
    for r in found.groupBy("quoted", "toxic").agg(F.count_distinct("own").alias("n")).collect():
        quotes[int(r["quoted"]), r["toxic"]] += r["n"]
    meant = quotes[:, 1].sum() / quotes.sum()
    near = (found.select("own", "toxic", F.explode(F.array_distinct("near")).alias("code")).where("code != 0").distinct()
            .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
            .where("n >= 10").orderBy(F.desc("n"), "code").limit(WINDOW_WORDS).collect())
    # Code 0 stands for places outside the text and says nothing.
    shifts = {0: 0.0} | {r["code"] % (1 << 64): float(_odds((r["toxic"] + 10 * meant) / (r["n"] + 10)) - _odds(meant)) for r in near}
    codes = np.array(sorted(shifts), np.uint64)
    held = found.groupBy("toxic").agg(F.count_distinct("own").alias("n")).collect()
    left = np.array([0.5, 0.5])
    for r in named.groupBy("toxic").agg(F.count_distinct("own").alias("n")).collect() + [
            {"toxic": r["toxic"], "n": -r["n"]} for r in held]:
        left[r["toxic"]] += r["n"]
    share = quotes[:, 1] / quotes.sum(axis=1)
    return Judgement(counts, usual, float(min(_odds(share[1]) - _odds(share[0]), 0.0)), codes,
                     np.array([shifts[c] for c in codes.tolist()]), float(left[1] / left.sum()))


def score_toxicity(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """``doc_id``, ``score``, ``term``, ``place`` and ``n_terms`` of every row of ``docs`` (doc_id, text).

    ``examples`` holds labelled texts (text, toxic 0 or 1), of which there
    must be few enough to learn from at once.  ``score`` is the chance that the
    text is toxic; ``term`` is the lexicon term behind it, ``place`` the byte of
    the text where it stands, and ``n_terms`` counts all terms found.  A text
    without terms, null and empty ones included, has null term and place and
    scores as such examples do.  Repeated rows are kept, other columns are
    ignored, and without examples every text scores 0.5.
    """
    examples = cut_lineage(examples.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int")))
    lexicon = learn_lexicon(examples)
    automaton = TermAutomaton(lexicon)
    judgement = judge_terms(examples, automaton, len(lexicon))

    def measure(batches):
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                text, _, measures = describe(find_terms(part.column("text"), automaton), judgement)
                yield pa.RecordBatch.from_arrays([part.column("toxic").take(pa.array(text)), pa.array(measures.tolist(), pa.list_(pa.float64()))],
                                                 ["toxic", "measures"])

    rows = examples.select("text", "toxic").mapInArrow(measure, "toxic int, measures array<double>").collect()
    weights = fit_weights(np.array([r["measures"] for r in rows]).reshape(-1, 5), np.array([r["toxic"] for r in rows], np.float64))
    shared = docs.sparkSession.sparkContext.broadcast((automaton, judgement))

    def score(batches: Iterator[pa.RecordBatch]):
        automaton, judgement = shared.value
        names = np.array([*lexicon, None], object)
        for batch in batches:
            for part in chunks(batch, "text", SLICE_BYTES):
                found = find_terms(part.column("text"), automaton)
                text, worst, measures = describe(found, judgement)
                best, term, place = (np.full(len(part), x) for x in (judgement.without, -1, -1))
                best[text] = 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))
                term[text] = found.term[worst]
                place[text] = found.place[worst] - text_bytes(part.column("text"))[1][text]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(best), pa.array(names[term].tolist(), pa.string()),
                     pa.array(place, pa.int64(), mask=place < 0), pa.array(np.bincount(found.text, minlength=len(part)), pa.int64())],
                    ["doc_id", "score", "term", "place", "n_terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, term string, place bigint, n_terms bigint")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels of two thirds of the ids, at most ``EXAMPLES`` of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    labels = (spark.read.parquet(table_path(data_dir, "labels")).where(~held_out & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    examples = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return score_toxicity(docs, examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "term", "place", "n_terms")
