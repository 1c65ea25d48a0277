"""Reference SQL (DuckDB dialect) used by the tests to check the Spark jobs.

Each job module keeps the full reference query for its result beside the
job's code; this module holds the fragments they share.  The fragments state
the rules relationally -- one row per token with its position, window
functions for the neighbouring modifier words -- which is a different route
to the same answer than the array expressions the Spark jobs use.

Views are expected under the table names (``feed_messages``, ``post_archive``,
``relay_lines``, ``watchlist``, ``topic_tags``, ``lexicon``, ``modifier_words``,
``rated_lines``).
"""

# Usable feed posts, typed; every other message is dropped.
FEED_POSTS = r"""
feed_ok AS MATERIALIZED (
  SELECT arrival_seq, received_at, value FROM feed_messages
  WHERE try(json_type(value)) = 'OBJECT' AND try(json_type(value, '$.text')) = 'VARCHAR'
),
feed_posts AS (
  SELECT arrival_seq, received_at,
    CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS post_id,
    CASE WHEN json_type(value, '$.created_at') = 'VARCHAR'
         THEN try_strptime(substr(json_extract_string(value, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y')
    END AS created_at,
    CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(value, '$.user.id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(value, '$.user.screen_name') = 'VARCHAR'
         THEN json_extract_string(value, '$.user.screen_name') END AS handle,
    CASE WHEN json_type(value, '$.lang') = 'VARCHAR' THEN json_extract_string(value, '$.lang') END AS lang,
    CASE WHEN json_type(value, '$.coordinates.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(value, '$.coordinates.coordinates[0]') AS DOUBLE) END AS lon,
    CASE WHEN json_type(value, '$.coordinates.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(value, '$.coordinates.coordinates[1]') AS DOUBLE) END AS lat,
    json_extract_string(value, '$.text') AS text
  FROM feed_ok
)"""

# Reason per rejected message, first match wins.
FEED_REJECTS = r"""
feed_rejects AS (
  SELECT arrival_seq, value,
    CASE WHEN value IS NULL OR NOT json_valid(value) THEN 'malformed'
         WHEN try(json_type(value)) <> 'OBJECT' THEN 'not_object'
         WHEN try(json_type(value, '$.text')) IS NULL
              AND (try(json_type(value, '$.limit')) IS NOT NULL OR try(json_type(value, '$.delete')) IS NOT NULL)
              THEN 'notice'
         WHEN try(json_type(value, '$.text')) IS NULL THEN 'missing_text'
         WHEN try(json_type(value, '$.text')) = 'NULL' THEN 'null_text'
         WHEN try(json_type(value, '$.text')) <> 'VARCHAR' THEN 'non_string_text'
    END AS reason
  FROM feed_messages
)"""

# Dictionary tags lower-cased; a tag shared by topics goes to the lowest
# priority, then the topic name.
VOCAB = r"""
vocab AS (
  SELECT tag, topic, priority FROM (
    SELECT lower(tag) AS tag, topic, priority,
           row_number() OVER (PARTITION BY lower(tag) ORDER BY priority, topic) AS rn
    FROM topic_tags) WHERE rn = 1
)"""

WATCHED = r"""
watched AS (SELECT DISTINCT lower(tag) AS tag FROM watchlist WHERE tag IS NOT NULL)"""


def tracked(posts: str, out: str) -> str:
    """CTE ``out``: rows of ``posts`` whose lower-cased text holds a tracked term."""
    return f"""
{out} AS (
  SELECT p.* FROM {posts} p
  WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT lower(tag) AS term FROM topic_tags) t
                WHERE regexp_matches(lower(p.text), t.term || '([^A-Za-z0-9_]|$)'))
)"""


def lines_of(posts: str, out: str, cols: str = "") -> str:
    """CTE ``out``: one row per line of ``posts.text`` with a unique ``lid``."""
    extra = f"{cols}, " if cols else ""
    return f"""
{out} AS (
  SELECT row_number() OVER () AS lid, {extra}u.line AS line
  FROM {posts} p, unnest(regexp_split_to_array(p.text, '\\r\\n|\\r|\\n')) AS u(line)
)"""


def line_topics(lines: str, out: str) -> str:
    """CTE ``out``: lid, topic of the leftmost cleaned token in ``vocab``."""
    return f"""
{out}_tok AS (
  SELECT l.lid, r.pos, lower(l.arr[r.pos]) AS tok
  FROM (SELECT lid, string_split(regexp_replace(line, '[^a-zA-Z#]', ' ', 'g'), ' ') AS arr FROM {lines}) l,
       range(1, len(l.arr) + 1) AS r(pos)
),
{out} AS (
  SELECT t.lid, arg_min(v.topic, t.pos) AS topic
  FROM {out}_tok t JOIN vocab v ON t.tok = v.tag GROUP BY t.lid
)"""


def line_scores(lines: str, out: str) -> str:
    """CTE ``out``: lid, compound, polarity for every row of ``lines``."""
    return f"""
{out}_lex AS (SELECT lower(token) AS tok, any_value(valence) AS valence FROM lexicon GROUP BY 1),
{out}_mod AS (SELECT lower(token) AS tok, any_value(lower(role)) AS role FROM modifier_words GROUP BY 1),
{out}_tok AS (
  SELECT l.lid, r.pos, l.arr[r.pos] AS tok
  FROM (SELECT lid, list_filter(string_split(regexp_replace(line, '[^a-zA-Z#]', ' ', 'g'), ' '),
                                lambda t: length(t) >= 2) AS arr FROM {lines}) l,
       range(1, len(l.arr) + 1) AS r(pos)
),
{out}_ctx AS (
  SELECT t.lid, t.pos, t.tok, x.valence, m.role,
    (t.tok = upper(t.tok) AND t.tok <> lower(t.tok)) AS caps,
    lag(m.role, 1) OVER w AS r1, lag(m.role, 2) OVER w AS r2, lag(m.role, 3) OVER w AS r3,
    bool_or(NOT (t.tok = upper(t.tok) AND t.tok <> lower(t.tok))) OVER (PARTITION BY t.lid) AS any_not_caps,
    min(CASE WHEN m.role = 'contrast' THEN t.pos END) OVER (PARTITION BY t.lid) AS first_but
  FROM {out}_tok t
  LEFT JOIN {out}_lex x ON lower(t.tok) = x.tok
  LEFT JOIN {out}_mod m ON lower(t.tok) = m.tok
  WINDOW w AS (PARTITION BY t.lid ORDER BY t.pos)
),
{out}_part AS (
  SELECT lid,
    CASE WHEN valence IS NULL OR valence = 0 THEN 0.0 ELSE
      (valence
       + CASE WHEN caps AND any_not_caps THEN 0.733 * sign(valence) ELSE 0.0 END
       + 0.293 * sign(valence) * (
           CASE r1 WHEN 'booster' THEN 1.0 WHEN 'dampener' THEN -1.0 ELSE 0.0 END
         + CASE r2 WHEN 'booster' THEN 0.95 WHEN 'dampener' THEN -0.95 ELSE 0.0 END
         + CASE r3 WHEN 'booster' THEN 0.9 WHEN 'dampener' THEN -0.9 ELSE 0.0 END))
      * pow(-0.74, (CASE WHEN r1 = 'negator' THEN 1 ELSE 0 END) + (CASE WHEN r2 = 'negator' THEN 1 ELSE 0 END)
                   + (CASE WHEN r3 = 'negator' THEN 1 ELSE 0 END))
      * CASE WHEN first_but IS NULL THEN 1.0 WHEN pos < first_but THEN 0.5
             WHEN pos > first_but THEN 1.5 ELSE 1.0 END
    END AS c
  FROM {out}_ctx
),
{out}_sum AS (SELECT lid, sum(c) AS s FROM {out}_part GROUP BY lid),
{out} AS (
  SELECT l.lid, round(coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15.0), 4) AS compound,
         CAST(sign(round(coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15.0), 4)) AS INTEGER)
           AS polarity
  FROM {lines} l LEFT JOIN {out}_sum s ON l.lid = s.lid
)"""


def round2(expr: str) -> str:
    """Python-style rounding of a double to 2 decimals, -0.0 written 0.0."""
    return f"(CAST(printf('%.2f', {expr}) AS DOUBLE) + 0.0)"


def watched_tokens(posts: str, out: str, cols: str = "") -> str:
    """CTE ``out``: one row per token of ``posts.text`` equal (lower-cased) to a watched tag."""
    extra = f"{cols}, " if cols else ""
    return f"""
{out}_lines AS (
  SELECT {extra}u.line FROM {posts} p, unnest(regexp_split_to_array(p.text, '\\r\\n|\\r|\\n')) AS u(line)
),
{out} AS (
  SELECT {extra}lower(v.tok) AS hashtag
  FROM {out}_lines l, unnest(string_split(l.line, ' ')) AS v(tok)
  WHERE lower(v.tok) IN (SELECT tag FROM watched)
)"""


def hash_tokens(rows: str, col: str, out: str, cols: str = "") -> str:
    """CTE ``out``: lower-cased tokens containing '#' of every line of ``rows.col``."""
    extra = f"{cols}, " if cols else ""
    return f"""
{out}_lines AS (
  SELECT {extra}u.line FROM {rows} p, unnest(regexp_split_to_array(p.{col}, '\\r\\n|\\r|\\n')) AS u(line)
),
{out} AS (
  SELECT {extra}lower(v.tok) AS hashtag
  FROM {out}_lines l, unnest(string_split(l.line, ' ')) AS v(tok)
  WHERE contains(v.tok, '#')
)"""
