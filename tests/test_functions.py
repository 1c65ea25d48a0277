"""Column functions and operators on small hand-made rows, odd cases included."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsetags.functions.sentiment import SentimentScorer, score_by_join
from pulsetags.functions.text import clean_tokens, cleaned_words, python_list_literal, round_half_even, split_lines, tokenize
from pulsetags.operators.aggregates import count_by, topic_totals, watched_occurrences
from pulsetags.operators.sessions import sessionize
from pulsetags.operators.topics import TopicDictionary, topic_dictionary, topic_vocabulary
from pulsetags.sources.feed import ingest

# A small invented lexicon and modifier list for the scorer rules.
LEXICON = [("great", 3.0), ("love", 3.0), ("good", 2.0), ("bad", -2.0), ("sad", -2.0), ("awful", -3.0),
           ("hate", -3.0)]
MODIFIERS = [("very", "booster"), ("slightly", "dampener"), ("not", "negator"), ("never", "negator"),
             ("but", "contrast")]

# line, compound, polarity
SENTIMENT_CASES = [
    ("great game", 0.6124, 1), ("love this team", 0.6124, 1), ("tipoff at 7", 0.0, 0),
    ("awful defense", -0.6124, -1), ("bad call very good shot", 0.0754, 1), ("not good", -0.357, -1),
    ("great start but bad finish", -0.3612, -1), ("BAD call good shot", -0.186, -1),
    ("hate the refs", -0.6124, -1), ("never bad", 0.357, 1), ("good half bad half", 0.0, 0),
    ("sad night", -0.4588, -1), ("isn't good", 0.4588, 1), (":)", 0.0, 0), ("#love", 0.0, 0), ("", 0.0, 0),
]


def _scorer(spark):
    return SentimentScorer(spark.createDataFrame(LEXICON, "token string, valence double"),
                           spark.createDataFrame(MODIFIERS, "token string, role string"))


def test_split_lines_keeps_empty_lines(spark):
    df = spark.createDataFrame([("a\n\nb",), ("a\n",), ("",), ("a\r\nb\rc",)], "t string")
    got = [r[0] for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "", "b"], ["a", ""], [""], ["a", "b", "c"]]


def test_tokenize_only_splits_single_spaces(spark):
    df = spark.createDataFrame([("go\t#hawks  x y",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["go\t#hawks", "", "x y"]


def test_round_half_even_matches_binary_rounding(spark):
    cases = [(1 / 8, 0.12), (1 / 40, 0.03), (3 / 40, 0.07), (-1 / 1000, 0.0), (2 / 3, 0.67), (1234.5678, 1234.57)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [e for _, e in cases]
    assert str(got[3]) == "0.0"


def test_python_list_literal(spark):
    df = spark.createDataFrame([(["#a", "#b"], [4, 2])], "l array<string>, v array<bigint>")
    row = df.select(python_list_literal(F.col("l"), True), python_list_literal(F.col("v"), False)).first()
    assert tuple(row) == ("['#a', '#b']", "[4, 2]")


def test_watched_tokens_follow_raw_split(spark):
    lines = ["#Hawks #HAWKS #hawks", "#hawks!", "#hawks's night", "#hawksé", "go\t#hawks",
             "  #tide  ", "#pines beat #hawks", "go#hawks", ""]
    df = spark.createDataFrame([(x,) for x in lines], "text string")
    got = {r.hashtag: r.mentions for r in count_by(watched_occurrences(df, ["#hawks", "#tide"]), "hashtag").collect()}
    assert got == {"#hawks": 4, "#tide": 1}


def test_topic_of_leftmost_cleaned_tag(spark):
    tags = topic_dictionary(spark, {"hawks": ["#hawks", "#gohawks"], "tide": ["#tide"],
                                    "comets": ["#comets", "#champs2031"]})
    d = TopicDictionary(tags)
    cases = [("#Hawks #HAWKS", "hawks"), ("#hawks!", "hawks"), ("#hawks's night", "hawks"),
             ("#hawksé", "hawks"), ("go\t#hawks", "hawks"), ("#tide beat #hawks", "tide"),
             ("#gohawks24", "hawks"), ("#champs2031", None), ("#tide#hawks", None), ("go#hawks", None),
             ("", None), (None, None)]
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(cases)], "i int, line string")
    got = [r.topic for r in d.assign(df, "line").orderBy("i").collect()]
    assert got == [t for _, t in cases]


def test_topic_vocabulary_resolves_shared_and_unmatchable_tags(spark):
    rows = [("hawks", "#Hawks", 1), ("pines", "#hawks", 5), ("comets", "#champs2031", 2),
            ("comets", "#champs2031", 2), ("pines", "#derby", 5), ("hawks", "#derby", 1)]
    v = {r.tag: r for r in topic_vocabulary(spark.createDataFrame(rows, "topic string, tag string, priority int")).collect()}
    assert (v["#hawks"].topic, v["#hawks"].topics, v["#hawks"].matchable) == ("hawks", 2, True)
    assert (v["#derby"].topic, v["#derby"].priority) == ("hawks", 1)
    assert v["#champs2031"].matchable is False and v["#champs2031"].topics == 1


def test_scorer_rules(spark):
    sc = _scorer(spark)
    df = spark.createDataFrame([(i, x) for i, (x, _, _) in enumerate(SENTIMENT_CASES)], "i int, line string")
    got = sc.score_polarity(df, "line").orderBy("i").collect()
    assert [(r.compound, r.polarity) for r in got] == [(c, p) for _, c, p in SENTIMENT_CASES]


def test_join_scorer_equals_inline_scorer(spark, sf01):
    lex = spark.read.parquet(f"{sf01}/lexicon.parquet")
    mods = spark.read.parquet(f"{sf01}/modifier_words.parquet")
    lines = spark.read.parquet(f"{sf01}/relay_lines.parquet").select(
        F.monotonically_increasing_id().alias("id"), "line").cache()
    inline = SentimentScorer(lex, mods).score(lines, "line").select("id", "compound")
    joined = score_by_join(lines, "id", "line", lex, mods)
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_feed_classification(spark):
    # Messages made up for the test, one per reject reason and two usable ones.
    msgs = ['{"text":"a","id":7,"lang":"en","user":{"id":3,"screen_name":"x"}}', '{"text":""}',
            '{"limit":{"track":1}}', '{"delete":{"status":{"id":1}}}', '{"other":1}', '{"text":null}',
            '{"text":5}', '{"text":[1]}', '[1]', 'null', '{"text":', '',
            '{"text":"b","id":"7","lang":5,"created_at":"Mon Mar 02 20:19:37 +0000 2026",'
            '"coordinates":{"type":"Point","coordinates":[100, -2.5]}}']
    df = spark.createDataFrame([(i, None, m) for i, m in enumerate(msgs)],
                               "arrival_seq long, received_at timestamp, value string")
    posts, rejects = ingest(df)
    reasons = [r.reason for r in rejects.orderBy("arrival_seq").collect()]
    assert reasons == ["notice", "notice", "missing_text", "null_text", "non_string_text", "non_string_text",
                       "not_object", "not_object", "malformed", "malformed"]
    p = {r.arrival_seq: r for r in posts.collect()}
    assert sorted(p) == [0, 1, 12]
    assert (p[0].post_id, p[0].user_id, p[0].handle, p[0].lang) == (7, 3, "x", "en")
    assert (p[12].post_id, p[12].lang, p[12].lon, p[12].lat) == (None, None, 100.0, -2.5)
    assert str(p[12].created_at) == "2026-03-02 20:19:37"


def test_topic_totals_equal_join_of_sums_and_counts(spark):
    rows = [("a", 1), ("a", 0), ("a", -1), ("a", 1), ("b", -1), ("b", 0)]
    df = spark.createDataFrame(rows, "topic string, polarity int")
    totals = topic_totals(df).select("topic", "polarity_sum", "mentions")
    sums = df.groupBy("topic").agg(F.sum("polarity").cast("bigint").alias("polarity_sum"))
    counts = df.groupBy("topic").agg(F.count(F.lit(1)).alias("mentions"))
    assert sorted(totals.collect()) == sorted(sums.join(counts, "topic").collect())


def test_feed_accepts_whole_json_values_only(spark):
    # Messages made up for this test.
    reasons = {'{"text":"a"}': None, ' {"text":"a"} ': None, '{"text":"a","text":"b"}': None, '{"text":"a"} junk': "malformed",
               '{"text":"a"}{"text":"b"}': "malformed", '{"text":"a"},{"text":"b"}': "malformed", '{"text":"a"},1] junk': "malformed",
               "": "malformed", "1],[2": "malformed", "[1]": "not_object", "null": "not_object", '{"text":null}': "null_text"}
    rows = spark.createDataFrame(list(enumerate(reasons)), "arrival_seq long, value string").withColumn(
        "received_at", F.current_timestamp())
    posts, rejects = ingest(rows)
    found = {r["value"]: r["reason"] for r in rejects.collect()}
    assert found == {value: reason for value, reason in reasons.items() if reason}
    assert sorted(r["text"] for r in posts.collect()) == ["a", "a", "b"]


def test_sessions_cross_the_hour(spark):
    minutes = {1: [0, 50, 70, 99, 129, 130, 300], 2: [59, 60, 60, 61], 3: [5]}
    events = spark.createDataFrame([(k, m * 60) for k, found in minutes.items() for m in found], "user long, s long").select(
        "user", F.timestamp_seconds("s").alias("at"))
    got = {tuple(r) for r in sessionize(events, "user", "at", 1800).select(
        "user", (F.unix_seconds("session_start") / 60).cast("int"), (F.unix_seconds("session_end") / 60).cast("int"), "posts").collect()}
    assert got == {(1, 0, 0, 1), (1, 50, 99, 3), (1, 129, 130, 2), (1, 300, 300, 1), (2, 59, 61, 4), (3, 5, 5, 1)}


def test_cleaned_words_are_the_tokens_of_the_cleaned_line(spark):
    lines = ["Go #Hawks24! é#tide", "##a b cd", "", "   ", "\U0001f600ab\U0001f600c", "\u212aelvin İstanbul", "x" * 40, "a\tb\r\nCD", None]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    for shortest in (1, 2):
        expected = F.filter(clean_tokens("line"), lambda t: F.length(t) >= shortest)
        assert df.where(~cleaned_words("line", shortest).eqNullSafe(expected)).count() == 0
