"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of tags and words.  Tags score negative; words score by
the element they stand in, positive where labelled pages hold their content.
One linear scan finds the contiguous stretch with the highest total.  The
weights come from the pages that mark their content with an ``article``
element: what stands inside it is content, the rest is not.  Menus and other
parts that are set aside anyway do not count, and links score as their block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsetags.llm.tokens import chunks
from pulsetags.sources.tables import table_path

# A tag that is not closed ends before the next one.  Each part gives nothing back, so damaged pages take no longer.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"""
                   r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"<]*+"|'[^'<]*+'|"[^"]{0,2000}+"|'[^']{0,2000}+'|[^<>])*+)>?|([^<]++|<)""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements and class words whose text is never part of an article.
ASIDE = set("head title nav menu header footer aside form button select textarea dialog iframe object".split())
ASIDE_WORDS = set("ad ads advert advertisement banner breadcrumb comment comments cookie disclaimer footer header menu nav "
                  "navigation notice popup promo related share sidebar social sponsored subscribe toolbar widget".split())
TAG_SCORE = -0.1
# Elements whose weights are kept: those with the most words.
ELEMENTS = 1000


def page_pieces(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(element, text, set aside, inside an article) of every text; tags come as pieces without element.

    A tag's text is a space where it ends a line or block, else empty; it is
    set aside if it stands between texts that are.
    """
    open_: list[tuple[str, bool]] = []
    blocks = ["body"]
    times: Counter[str] = Counter()  # how many elements of each name are open
    asides = 0

    def close(last: str) -> int:
        """Close all elements up to the newest one of this name; gives how many of them set their text aside."""
        ended = 0
        while True:
            name, aside = open_.pop()
            times[name] -= 1
            ended += aside
            if name not in INLINE:
                blocks.pop()
            if name == last:
                return ended

    for found in TOKEN.finditer(page):
        closing, tag, rest, text = found.group(2, 3, 4, 5)
        if text is not None:
            yield blocks[-1], text, asides > 0, times["article"] > 0
        elif tag is not None:
            tag = tag.lower()
            outside = not asides
            if closing:
                if times[tag]:
                    asides -= close(tag)
            elif tag not in VOID:
                if tag not in INLINE and times["p"]:
                    asides -= close("p")
                words = {w for v in NAMED.findall(rest) for w in re.split(r"[\s_-]+", "".join(v).lower())} if rest else set()
                aside = tag in ASIDE or bool(words & ASIDE_WORDS) and tag not in ("html", "body", "article", "main")
                open_.append((tag, aside))
                times[tag] += 1
                asides += aside
                if tag not in INLINE:
                    blocks.append(tag)
            yield "", "" if tag in INLINE else " ", not (outside or not asides), False


def element_weights(pages: DataFrame) -> dict[str, float]:
    """Score of a word by the element around it, from all pages that have an article element."""

    def count(batches):
        for batch in batches:
            inside, outside = Counter(), Counter()
            for page in batch.column("html").to_pylist():
                if page and re.search(r"<article\b", page, re.I):
                    for element, text, aside, content in page_pieces(page):
                        if element and not aside:
                            (inside if content else outside)[element] += len(text.split())
            names = sorted({*inside, *outside})
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64())
                                                                             for c in (inside, outside))],
                                             ["element", "inside", "outside"])

    counted = pages.select("html").mapInArrow(count, "element string, inside long, outside long")
    rows = (counted.groupBy("element").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o"))
            .orderBy(F.desc(F.col("i") + F.col("o")), "element").limit(ELEMENTS).collect())
    return {r["element"]: max(-4.0, min(1.0, log((r["i"] + 1) / (r["o"] + 1)))) for r in rows}


def best_region(page: str, weights: dict[str, float]) -> str:
    """The text of the page's highest-scoring contiguous region, blocks joined by single spaces."""
    pieces = list(page_pieces(page))
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, (element, text, aside, _) in enumerate(pieces):
        words = 0 if aside else len(text.split())
        total += weights.get(element, 0.5) * words if element else 0.0 if aside else TAG_SCORE
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)
    kept = (text for element, text, aside, _ in pieces[region[0]:region[1]] if not aside)
    return " ".join(html.unescape("".join(kept)).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars: the main text of every row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space and blocks are joined by one;
    null or empty pages and pages without content give an empty text.
    """
    weights = element_weights(pages)

    def extract(batches):
        for batch in batches:
            for part in chunks(batch, "html"):
                texts = [best_region(page or "", weights) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_text(spark.read.parquet(table_path(data_dir, "pages")))
