"""Learned decision lists that filter low-quality documents.

Sequential covering: a rule is grown by adding the threshold condition that
gains most on the labelled rows it still covers, pruned by dropping conditions
that do not pay on held-out rows, and then the rows it covers are set aside
before the next rule is grown.  The list is emitted as one ordered Spark
``CASE WHEN``, so applying it costs one projection.

Everything runs on columns of numbers: text statistics are computed once per
document, and each growing step is one small aggregation over the labelled
ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.operators.graph import cut_lineage
from pulsetags.sources.tables import table_path

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Bits that hold a word's position beside the leading bits of its window hash.
POSITION_BITS = 27


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words lying in a window of three that occurs twice or more in the text.

    Windows are sorted by the leading bits of their hash with the position in
    the low bits, so equal windows become neighbours.  The few neighbours that
    agree are compared again on whole hashes.
    """
    low = (1 << POSITION_BITS) - 1
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    at = lambda key: key.bitwiseAND(F.lit(low)).cast("int")
    keys = F.sort_array(F.transform(
        F.slice(words, 1, F.size(words) - 2),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(~low))
        .bitwiseOR(i.cast("bigint"))))
    beside = lambda keys, same: F.filter(keys, lambda key, i: F.coalesce(same(key, F.get(keys, i + 1)), F.lit(False))
                                         | F.coalesce(same(key, F.get(keys, i - 1)), F.lit(False)))
    alike = lambda keys: beside(keys, lambda a, b: a.bitwiseXOR(b) <= low)
    equal = lambda keys: beside(keys, lambda a, b: (a.bitwiseXOR(b) <= low) & (window(at(a)) == window(at(b))))
    covered = lambda places: F.aggregate(
        F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("bigint"), lambda total, x: total + x)
    count = _let(keys, lambda k: _let(alike(k), lambda k: _let(F.sort_array(F.transform(equal(k), at)), covered)))
    return F.when(F.size(words) < 3, F.lit(0).cast("bigint")).otherwise(count)


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns plus counts over each whole text (null text: none of anything).

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows that occur twice or more).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    without = lambda chars: F.char_length(reduce(lambda x, c: F.replace(x, F.lit(c), F.lit("")), chars, text))
    numbers = _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"),
                                             _repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        *keep, numbers.alias("w"), without(WHITE).cast("bigint").alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    ).select(*keep, "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def quality_features() -> dict[str, Column]:
    """Scale-free measures of a text, from the counts of ``text_statistics``."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature > bound`` or ``feature <= bound``."""

    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.bound if self.above else value <= self.bound


def _all(rule: tuple[Condition, ...]) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def learn_rules(labelled: DataFrame, features: list[str], max_rules: int = 8, max_conditions: int = 3,
                steps: int = 32, least_precision: float = 0.9, least_rows: int = 5) -> list[tuple[Condition, ...]]:
    """Ordered rules that pick out the rows with ``bad`` = 1 among those with 0.

    ``labelled`` holds bad, fold (0: growing, 1: pruning) and the features.
    Thresholds are ``steps`` quantiles of each feature.  Learning stops when
    the best rule is right for less than ``least_precision`` of the pruning
    rows it covers, or covers fewer than ``least_rows`` of the bad ones.
    """
    shares = [i / steps for i in range(steps)]
    bounds = labelled.agg(*(F.percentile_approx(f, shares).alias(f) for f in features)).first()
    cuts = {f: sorted(set(bounds[f] or [])) for f in features}
    cuts = {f: c for f, c in cuts.items() if c}
    if not cuts:
        return []
    code = lambda f: sum((F.col(f) > c).cast("int") for c in cuts[f])
    rows = cut_lineage(labelled.select("bad", "fold", *cuts, *(code(f).alias(f"{f}_code") for f in cuts)))

    def tallies(covered: DataFrame) -> dict:
        """Per feature and code, the good and bad rows used for growing."""
        cells = F.explode(F.array(*(F.struct(F.lit(f).alias("f"), F.col(f"{f}_code").alias("code")) for f in cuts)))
        found = {f: [[0, 0] for _ in range(len(cuts[f]) + 1)] for f in cuts}
        counted = covered.where("fold = 0").select("bad", cells.alias("c")).groupBy("c.f", "c.code", "bad").count()
        for r in counted.collect():
            found[r["f"]][r["code"]][r["bad"]] = r["count"]
        return found

    def best_condition(covered: DataFrame) -> Condition | None:
        """The condition with the largest information gain over the covered rows."""
        best = (0.0, None)
        for f, cells in tallies(covered).items():
            good, bad = (sum(c[k] for c in cells) for k in (0, 1))
            if not bad or not good:
                return None
            below = [0, 0]
            for i, bound in enumerate(cuts[f]):
                below = [below[0] + cells[i][0], below[1] + cells[i][1]]
                for above, (g, b) in ((False, below), (True, [good - below[0], bad - below[1]])):
                    if b >= least_rows:
                        gain = b * (log2((b + 1) / (b + g + 2)) - log2((bad + 1) / (bad + good + 2)))
                        best = max(best, (gain, Condition(f, above, bound)), key=lambda x: x[0])
        return best[1]

    def prune(rest: DataFrame, rule: tuple[Condition, ...]) -> tuple[tuple[Condition, ...], int, int]:
        """The leading part of a rule with the best share of bad rows on the pruning fold."""
        sums = [F.sum((_all(rule[:n]) & (F.col("bad") == k)).cast("int"))
                for n in range(1, len(rule) + 1) for k in (0, 1)]
        found = [x or 0 for x in rest.where("fold = 1").agg(*sums).first()]
        scored = [((b + 1) / (g + b + 2), -n, g, b) for n, (g, b) in enumerate(zip(found[::2], found[1::2]), 1)]
        _, n, good, bad = max(scored)
        return rule[:-n], good, bad

    rules, rest = [], rows
    while len(rules) < max_rules:
        rule = ()
        while len(rule) < max_conditions and (condition := best_condition(rest.where(_all(rule)))):
            rule += (condition,)
        if not rule:
            break
        rule, good, bad = prune(rest, rule)
        if bad < least_rows or bad < least_precision * (good + bad):
            break
        rules.append(rule)
        rest = rest.where(~_all(rule))
    return rules


def rule_number(rules: list[tuple[Condition, ...]]) -> Column:
    """The decision list as one expression: the number of the first rule that holds, from 1, else 0."""
    if not rules:
        return F.lit(0)
    found = F.when(_all(rules[0]), 1)
    for n, rule in enumerate(rules[1:], 2):
        found = found.when(_all(rule), n)
    return found.otherwise(0)


def fails_base_checks() -> Column:
    """Fewer than 50 words, or more than half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_quality_rules(counted: DataFrame, labels: DataFrame) -> list[tuple[Condition, ...]]:
    """Rules learned from all labelled documents that pass the base checks.

    ``counted`` holds doc_id and the text statistics, ``labels`` doc_id and
    quality (0 bad, 1 good; null rows are ignored, the lowest of several
    counts).  Without labels of both kinds there are no rules.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    features = quality_features()
    labelled = counted.where(~fails_base_checks()).join(known, "doc_id").select(
        (F.col("quality") < 1).cast("int").alias("bad"),
        F.when(F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0, 1).otherwise(0).alias("fold"),
        *(c.alias(f) for f, c in features.items()))
    return learn_rules(labelled, list(features))


def apply_rules(counted: DataFrame, rules: list[tuple[Condition, ...]]) -> DataFrame:
    """``counted`` with base_failed, rule (the number of the rule that rejects the text, else 0) and kept."""
    features = quality_features()
    return (counted.select("*", *(c.alias(f) for f, c in features.items()))
            .withColumns({"base_failed": fails_base_checks(), "rule": rule_number(rules)}).drop(*features)
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the text statistics, base_failed, rule and kept for every row of ``docs`` (doc_id, text).

    Null text counts as empty and fails the base checks; repeated rows get
    equal verdicts; an empty table gives an empty result.
    """
    counted = cut_lineage(text_statistics(docs, "doc_id"))
    return apply_rules(counted, learn_quality_rules(counted, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their columns."""
    rules = learn_quality_rules(cut_lineage(text_statistics(docs, "doc_id")), labels)
    counted = text_statistics(docs.select(F.struct("*").alias("row"), "text"), "row")
    return apply_rules(counted, rules).where("kept").select("row.*")


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every row of the documents table."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return judge_documents(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
