"""Column helpers for framing posts into lines and lines into tokens.

Two tokenisers coexist on purpose.  The trending count splits the raw line at
single spaces, so ``#hawks!`` is not ``#hawks``.  The topic and sentiment jobs
first clean the line (every character except ASCII letters and ``#`` becomes a
space), so ``#hawks!`` and ``#hawks24`` both become ``#hawks``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CR LF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# Characters removed by cleaning: anything that is not an ASCII letter or '#'.
NOT_TAG_CHAR = r"[^a-zA-Z#]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text) -> Column:
    """Array of the lines of ``text``; empty lines are kept, '' gives ['']."""
    return F.split(_col(text), LINE_BREAK, -1)


def tokenize(line) -> Column:
    """Split at every single space U+0020; tabs do not split, empty tokens stay."""
    return F.split(_col(line), " ", -1)


def clean_text(line) -> Column:
    """Replace every character other than A-Z, a-z and '#' with a space."""
    return F.regexp_replace(_col(line), NOT_TAG_CHAR, " ")


def normalize_tag(token) -> Column:
    """Lower-case a token for matching and grouping."""
    return F.lower(_col(token))


def clean_tokens(line) -> Column:
    """Lower-cased tokens of the cleaned line (empty tokens included)."""
    return F.transform(tokenize(clean_text(line)), lambda t: F.lower(t))


def cleaned_words(line, shortest: int = 1) -> Column:
    """The tokens of :func:`clean_tokens` with at least ``shortest`` characters, empty ones never included.

    They are searched for directly, which is several times faster than
    replacing every other character first.
    """
    found = F.regexp_extract_all(_col(line), F.lit(f"[a-zA-Z#]{{{shortest},}}"), F.lit(0))
    return F.transform(found, lambda t: F.lower(t))


def scored_tokens(line) -> Column:
    """Cleaned tokens of two or more characters, case kept (the scorer's input)."""
    return F.filter(tokenize(clean_text(line)), lambda t: F.length(t) >= 2)


def hashtag_tokens(line) -> Column:
    """Lower-cased space-separated tokens that contain '#' anywhere."""
    return F.filter(F.transform(tokenize(line), lambda t: F.lower(t)), lambda t: t.contains("#"))


def round_half_even(value, digits: int = 2) -> Column:
    """Round the exact binary value of a double to ``digits`` places, halves to even.

    This is how Python's ``round`` behaves: 1/8 gives 0.12, 1/40 gives 0.03 and
    3/40 gives 0.07, which neither ``round`` nor ``bround`` reproduces because
    they round the decimal string.  ``format_number`` formats the exact value;
    its thousands separators are removed and ``-0.0`` becomes ``0.0``.
    """
    text = F.regexp_replace(F.format_number(_col(value), digits), ",", "")
    return text.cast("double") + F.lit(0.0)


def python_list_literal(items, quote: bool) -> Column:
    """Render an array as a Python list literal: "['a', 'b']" or '[1, 2]'."""
    arr = _col(items)
    if quote:
        arr = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    else:
        arr = F.transform(arr, lambda x: x.cast("string"))
    return F.concat(F.lit("["), F.array_join(arr, ", "), F.lit("]"))


# Splitting at line breaks and then at spaces yields the same non-empty
# tokens as splitting once at any of CR, LF or space.
TOKEN_BREAK = r"[\r\n ]"


def text_tokens(text) -> Column:
    """Space-separated tokens of every line of ``text`` (empty tokens included)."""
    return F.split(_col(text), TOKEN_BREAK, -1)
