"""Lexicon-and-rules sentiment scoring as Spark column expressions.

The scorer follows the rule-based method of Hutto and Gilbert (ICWSM 2014)
restricted to what survives cleaning: word valences from a lexicon, adjusted
for capitals, degree words, negation and a contrastive "but".  For a line:

1. clean it (non-letters except '#' become spaces), split at single spaces
   and keep tokens of two or more characters;
2. a token whose lower-case form is in the lexicon has valence ``v``
   (``#good`` is not ``good``); other tokens add nothing;
3. an all-capitals token in a line that also has a token that is not all
   capitals adds ``CAPS_INCREMENT * sign(v)``;
4. each booster 1, 2 or 3 tokens earlier adds ``BOOST * sign(v)`` weighted
   by ``BOOST_WEIGHTS``; a dampener subtracts the same amount;
5. each negator among the three previous tokens multiplies by ``NEGATION``;
6. if a contrast word occurs, contributions before the first one are scaled
   by ``BEFORE_CONTRAST`` and those after it by ``AFTER_CONTRAST``;
7. ``compound = round(S / sqrt(S*S + ALPHA), 4)`` of the sum ``S``, and the
   polarity is its sign.

The per-token work is a higher-order function over the token array, so whole
lines are scored inside the JVM with no Python worker and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsetags.functions.lookup import DictionaryTooLarge, MapLookup
from pulsetags.functions.text import scored_tokens

# Published constants of the rule-based scorer.
CAPS_INCREMENT = 0.733
BOOST = 0.293
BOOST_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION = -0.74
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
ALPHA = 15.0
DIGITS = 4

# Role codes of modifier words inside the score expression.
ROLE_CODES = {"booster": 1, "dampener": -1, "negator": 2, "contrast": 3}


@dataclass(frozen=True)
class ScorerRules:
    caps_increment: float = CAPS_INCREMENT
    boost: float = BOOST
    boost_weights: tuple = BOOST_WEIGHTS
    negation: float = NEGATION
    before_contrast: float = BEFORE_CONTRAST
    after_contrast: float = AFTER_CONTRAST
    alpha: float = ALPHA
    digits: int = DIGITS


def _is_caps(token: Column) -> Column:
    """All letters upper-case, with at least one letter (Python's ``isupper``)."""
    return (token == F.upper(token)) & (token != F.lower(token))


_TOK, _VAL, _ROLE, _CAPS, _ANC, _FC = ("_st_tok", "_st_val", "_st_role", "_st_caps", "_st_anc", "_st_fc")


def compound_from_arrays(df: DataFrame, tokens: str, valences: str, roles: str, out: str,
                         rules: ScorerRules = ScorerRules()) -> DataFrame:
    """Add ``out``, the compound score of aligned array columns.

    ``tokens`` holds the kept tokens (case kept), ``valences`` 0.0 for tokens
    outside the lexicon and ``roles`` the codes of ``ROLE_CODES`` (0 for
    ordinary words).  Per-line facts are projected once as columns so that
    the per-token lambda only reads them.
    """
    staged = (df.withColumn(_CAPS, F.transform(F.col(tokens), _is_caps))
                .withColumn(_ANC, F.exists(F.col(_CAPS), lambda c: ~c))
                .withColumn(_FC, F.array_position(F.col(roles), F.lit(ROLE_CODES["contrast"])) - 1))
    caps_col, anc, fc, role_col = F.col(_CAPS), F.col(_ANC), F.col(_FC), F.col(roles)

    val_col = F.col(valences)

    def contribution(i):
        v = F.get(val_col, i)
        sign = F.signum(v)
        caps = F.when(F.get(caps_col, i) & anc, F.lit(rules.caps_increment) * sign).otherwise(F.lit(0.0))
        degree = F.lit(0.0)
        negators = F.lit(0)
        for k, weight in enumerate(rules.boost_weights, start=1):
            role = F.get(role_col, i - k)
            degree = degree + (F.when(role == 1, weight).when(role == -1, -weight).otherwise(0.0))
            negators = negators + F.when(role == 2, 1).otherwise(0)
        value = (v + caps + degree * F.lit(rules.boost) * sign) * F.pow(F.lit(rules.negation), negators)
        scale = (F.when(fc < 0, 1.0)
                 .when(i < fc, rules.before_contrast)
                 .when(i > fc, rules.after_contrast)
                 .otherwise(1.0))
        return value * scale

    # Only positions holding a lexicon word contribute; visit just those.
    n = F.size(val_col)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    scored = F.filter(positions, lambda i: F.get(val_col, i) != 0)
    total = F.aggregate(F.transform(scored, contribution), F.lit(0.0), lambda acc, x: acc + x)
    staged = staged.withColumn("_st_sum", total)
    s = F.col("_st_sum")
    return (staged.withColumn(out, F.round(s / F.sqrt(s * s + F.lit(rules.alpha)), rules.digits))
            .drop(_CAPS, _ANC, _FC, "_st_sum"))


def polarity(compound) -> Column:
    """-1, 0 or 1 by the strict sign of the compound score (no neutral band)."""
    c = F.col(compound) if isinstance(compound, str) else compound
    return F.signum(c).cast("int")


class SentimentScorer:
    """Scores lines with a lexicon table and a modifier-word table.

    Both tables are dictionaries; within the literal bound they are inlined
    and :meth:`score` adds the compound score to any DataFrame, batch or
    streaming, without a join or shuffle.  A lexicon above the bound raises
    :class:`DictionaryTooLarge`; :func:`score_by_join` handles any size.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame,
                 rules: ScorerRules = ScorerRules()):
        self.rules = rules
        lex = lexicon.select(F.lower("token").alias("token"), F.col("valence").cast("double").alias("valence"))
        lex = lex.groupBy("token").agg(F.first("valence").alias("valence"))
        self.lexicon = MapLookup.from_df(lex, "token", "valence", "double")
        self.modifiers = MapLookup.from_df(_role_table(modifiers), "token", "code", "int")

    def score(self, df: DataFrame, line: str, out: str = "compound") -> DataFrame:
        """Add column ``out``: the compound score in [-1, 1] of column ``line``."""
        staged = df.withColumn(_TOK, scored_tokens(F.col(line)))
        staged = (staged
                  .withColumn(_VAL, F.transform(F.col(_TOK), lambda t: F.coalesce(self.lexicon(F.lower(t)), F.lit(0.0))))
                  .withColumn(_ROLE, F.transform(F.col(_TOK), lambda t: F.coalesce(self.modifiers(F.lower(t)), F.lit(0)))))
        return compound_from_arrays(staged, _TOK, _VAL, _ROLE, out, self.rules).drop(_TOK, _VAL, _ROLE)

    def score_polarity(self, df: DataFrame, line: str, compound: str = "compound",
                       out: str = "polarity") -> DataFrame:
        """Add the compound score and its polarity (-1, 0 or 1)."""
        return self.score(df, line, compound).withColumn(out, polarity(compound))


def _role_table(modifiers: DataFrame) -> DataFrame:
    code = F.lit(None).cast("int")
    for name, value in ROLE_CODES.items():
        code = F.when(F.lower("role") == name, F.lit(value)).otherwise(code)
    return (modifiers.select(F.lower("token").alias("token"), code.alias("code"))
            .where(F.col("code").isNotNull())
            .groupBy("token").agg(F.first("code").alias("code")))


def score_by_join(lines: DataFrame, key: str, line: str, lexicon: DataFrame,
                  modifiers: DataFrame, rules: ScorerRules = ScorerRules()) -> DataFrame:
    """Score ``lines`` (unique ``key``) with lexicons of any size.

    Tokens are exploded with their position and joined to the lexicon and the
    modifier table on their lower-case form (Spark picks the join strategy
    from the table sizes), then regrouped per line in token order and scored
    with the same rules as :class:`SentimentScorer`.  Returns ``key`` and
    ``compound``; lines without tokens score 0.
    """
    lex = (lexicon.select(F.lower("token").alias("ltok"), F.col("valence").cast("double").alias("valence"))
           .groupBy("ltok").agg(F.first("valence").alias("valence")))
    roles = _role_table(modifiers).withColumnRenamed("token", "ltok")
    tokens = (lines.select(F.col(key), F.posexplode_outer(scored_tokens(F.col(line))).alias("pos", "tok"))
              .withColumn("ltok", F.lower("tok")))
    joined = tokens.join(lex, "ltok", "left").join(roles, "ltok", "left")
    grouped = joined.groupBy(key).agg(F.array_sort(F.collect_list(F.when(
        F.col("pos").isNotNull(),
        F.struct("pos", "tok", F.coalesce("valence", F.lit(0.0)).alias("valence"),
                 F.coalesce("code", F.lit(0)).alias("code"))))).alias("items"))
    arrays = grouped.select(key, F.col("items.tok").alias(_TOK), F.col("items.valence").alias(_VAL),
                            F.col("items.code").alias(_ROLE))
    return compound_from_arrays(arrays, _TOK, _VAL, _ROLE, "compound", rules).select(key, "compound")


__all__ = ["SentimentScorer", "ScorerRules", "compound_from_arrays", "polarity", "score_by_join",
           "DictionaryTooLarge"]
