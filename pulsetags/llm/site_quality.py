"""Document quality by hierarchical empirical Bayes.

The share of good documents is estimated per host and per path of a host.
Both are shrunk: a path toward its host and a host toward the whole corpus, the
more so the fewer labels there are.  How strongly is itself learned from how
much sites differ.  A document's own evidence, the log-likelihood ratios of its
text measures, then moves the odds of its path.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.decision_list import quality_features, text_statistics
from pulsetags.operators.graph import cut_lineage
from pulsetags.sources.tables import table_path

BINS = 16


def text_evidence(labelled: DataFrame, features: list[str]) -> Column:
    """The summed log-likelihood ratio of good against bad over the bins of each feature (``good`` 0 or 1)."""
    bounds = labelled.agg(*(F.percentile_approx(f, [i / BINS for i in range(1, BINS)]).alias(f) for f in features)).first()
    code = {f: sum((F.col(f) > c).cast("int") for c in sorted(set(bounds[f]))) for f in features if bounds[f]}
    if not code:
        return F.lit(0.0)
    cells = F.explode(F.array(*(F.struct(F.lit(f).alias("f"), c.alias("code")) for f, c in code.items())))
    counts = {(r["f"], r["code"], r["good"]): r["count"]
              for r in labelled.select("good", cells.alias("c")).groupBy("c.f", "c.code", "good").count().collect()}
    total = {g: sum(n for (f, _, good), n in counts.items() if good == g and f == next(iter(code))) for g in (0, 1)}
    share = lambda f, k, g: (counts.get((f, k, g), 0) + 1) / (total[g] + BINS)
    return sum((F.get(F.array(*(F.lit(log(share(f, k, 1) / share(f, k, 0))) for k in range(BINS + 1))), c)
                for f, c in code.items()), F.lit(0.0))


def pull(groups: DataFrame, prior: Column) -> float:
    """How many labels the prior of a group counts for: from the spread of the groups' shares beyond chance."""
    row = groups.where("n > 1").select("n", (F.col("good") / F.col("n")).alias("p"), prior.alias("m")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(F.col("p") - F.col("m"), 2)).alias("spread"),
        F.sum(F.col("m") * (1 - F.col("m"))).alias("chance"), F.avg(F.col("m") * (1 - F.col("m"))).alias("unit")).first()
    if not row["n"] or not row["unit"]:
        return 10.0
    between = max((row["spread"] - row["chance"]) / row["n"], 1e-4)
    return min(max(row["unit"] / between - 1, 1.0), 1000.0)


def rate_documents(docs: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """doc_id, host, path, site_share, evidence, quality (probability of good) and kept for every row of ``docs``.

    ``docs`` needs doc_id, text and the columns named by ``host`` and
    ``path``; null hosts or paths form a site of their own.  ``labels`` holds
    doc_id and quality (0 or 1); null rows are ignored.  Without labels every
    document has quality 0.5 and is kept.
    """
    sited = docs.select("doc_id", "text", F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"),
                        F.coalesce(F.col(f"`{path}`").cast("string"), F.lit("")).alias("path"))
    features = quality_features()
    measured = cut_lineage(text_statistics(sited, "doc_id", "host", "path").select(
        "doc_id", "host", "path", *(c.alias(f) for f, c in features.items())))
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("q"))
    labelled = cut_lineage(measured.join(known, "doc_id").withColumn("good", (F.col("q") >= 1).cast("int")))
    total = labelled.agg(F.count("good").alias("n"), F.sum("good").alias("good")).first()
    overall = (total["good"] or 0) + 1
    overall = overall / (total["n"] + 2)

    tally = lambda *keys: labelled.groupBy(*keys).agg(F.count("good").alias("n"), F.sum("good").alias("good"))
    shrink = lambda prior, weight: (F.col("good") + weight * prior) / (F.col("n") + weight)
    hosts = cut_lineage(tally("host"))
    hosts = hosts.select("host", shrink(F.lit(overall), pull(hosts, F.lit(overall))).alias("host_share"))
    paths = cut_lineage(tally("host", "path").join(hosts, "host"))
    paths = paths.select("host", "path", shrink(F.col("host_share"), pull(paths, F.col("host_share"))).alias("path_share"))
    site = F.coalesce("path_share", "host_share", F.lit(overall))
    rated = (measured.withColumn("evidence", text_evidence(labelled, list(features)))
             .join(hosts, "host", "left").join(paths, ["host", "path"], "left").withColumn("site_share", site))
    odds = F.log(F.col("site_share") / (1 - F.col("site_share"))) + F.col("evidence")
    return (rated.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", F.col("quality") >= 0.5)
            .select("doc_id", "host", "path", "site_share", "evidence", "quality", "kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with its source as host and its language section as path."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return rate_documents(docs, labels, "source", "lang")
