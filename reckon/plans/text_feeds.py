"""Word-count jobs over ``text_lines`` (lines from socket text feeds).

Tokens follow :mod:`reckon.functions.tokens`; a token's time is its line's
``received_at``.  Windowed outputs give window bounds as epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.render import word_count_line
from reckon.functions.tokens import tokenize as tokenize_lines
from reckon.operators import words
from reckon.operators.ordering import max_before
from reckon.sources.tables import text_lines

# Tokens in DuckDB: strip trailing whitespace, split at each whitespace character.
_TOKENS_SQL = """
WITH stripped AS (
  SELECT *, regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', '') AS s FROM text_lines),
toks AS (
  SELECT *, CASE WHEN value <> '' AND s = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]') END AS arr
  FROM stripped),
tokens AS (
  SELECT line_id, source, received_at, unnest(arr) AS token, generate_subscripts(arr, 1) AS position
  FROM toks)
"""


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line: line id, 1-based position and token."""
    return tokenize_lines(text_lines(spark, tables_dir), keep=["line_id"])


TOKENIZE_SQL = _TOKENS_SQL + "SELECT line_id, CAST(position AS INTEGER) AS position, token FROM tokens"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total occurrences of every distinct token."""
    return words.word_count(text_lines(spark, tables_dir))


WORD_COUNT_SQL = _TOKENS_SQL + "SELECT token AS word, count(*) AS count FROM tokens GROUP BY token"


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token per text feed."""
    return words.word_count(text_lines(spark, tables_dir), by=["source"])


WORD_COUNT_BY_SOURCE_SQL = _TOKENS_SQL + """
SELECT source, token AS word, count(*) AS count FROM tokens GROUP BY source, token"""


def sliding_word_count(spark: SparkSession, tables_dir: str, size: int = 5,
                       slide: int = 1) -> DataFrame:
    """Tokens per word in ``size``-second windows sliding by ``slide`` over arrival time."""
    return words.windowed_word_count(text_lines(spark, tables_dir), "received_at", size, slide)


SLIDING_WORD_COUNT_SQL = _TOKENS_SQL + """
, secs AS (SELECT token, CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS sec FROM tokens)
SELECT sec - k AS window_start, sec - k + 5 AS window_end, token AS word, count(*) AS count
FROM secs, range(5) AS r(k) GROUP BY ALL"""


def tumbling_word_count(spark: SparkSession, tables_dir: str, size: int = 60) -> DataFrame:
    """Tokens per word in fixed one-minute windows of arrival time."""
    return words.windowed_word_count(text_lines(spark, tables_dir), "received_at", size)


TUMBLING_WORD_COUNT_SQL = _TOKENS_SQL + """
, mins AS (SELECT token, CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60 AS ws FROM tokens)
SELECT ws AS window_start, ws + 60 AS window_end, token AS word, count(*) AS count FROM mins GROUP BY ALL"""


def top_words_per_window(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent non-empty words per one-minute window."""
    counts = words.windowed_word_count(text_lines(spark, tables_dir), "received_at", 60,
                                       drop_empty=True)
    return words.top_words(counts, k)


TOP_WORDS_PER_WINDOW_SQL = _TOKENS_SQL + """
, counts AS (
  SELECT CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60 AS window_start, token AS word,
         count(*) AS count
  FROM tokens WHERE token <> '' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank FROM counts)
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, count FROM ranked WHERE rank <= 3"""


def window_word_count_lines(spark: SparkSession, tables_dir: str, size: int = 5,
                            slide: int = 1) -> DataFrame:
    """Sliding-window word counts rendered as ``word : count`` result lines, with window bounds."""
    counts = words.windowed_word_count(text_lines(spark, tables_dir), "received_at", size, slide)
    return counts.select("window_start", "window_end",
                         word_count_line(F.col("word"), F.col("count")).alias("line"))


WINDOW_WORD_COUNT_LINES_SQL = f"""
SELECT window_start, window_end, word || ' : ' || count AS line FROM ({SLIDING_WORD_COUNT_SQL})"""


def distinct_words_per_window_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival time: tokens and an estimate of distinct words."""
    return words.distinct_words_approx(text_lines(spark, tables_dir), "received_at", 3600)


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words that are at least ``share`` of all tokens."""
    return words.heavy_hitters(text_lines(spark, tables_dir), share)


def line_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text feed: lines, empty and blank lines, tokens, empty tokens, most tokens per line."""
    return words.line_stats(text_lines(spark, tables_dir))


LINE_TOKEN_STATS_SQL = _TOKENS_SQL + """
SELECT source, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines,
       count(*) FILTER (WHERE value <> '' AND s = '') AS blank_lines,
       sum(len(arr)) AS tokens, sum(len(list_filter(arr, lambda x: x = ''))) AS empty_tokens,
       max(len(arr)) AS max_tokens
FROM toks GROUP BY source"""


def late_text_lines(spark: SparkSession, tables_dir: str, bucket_ids: int = 1 << 20) -> DataFrame:
    """Lines stamped earlier than some line that landed before them."""
    lines = text_lines(spark, tables_dir).select("line_id", "source", "received_at")
    seen = max_before(lines, [], "line_id", "received_at", bucket_ids, "max_seen_at")
    behind = (F.unix_micros("max_seen_at") - F.unix_micros("received_at")) / F.lit(1_000_000.0)
    return (seen.where(F.col("received_at") < F.col("max_seen_at"))
            .select("line_id", "source", "received_at", "max_seen_at", behind.alias("behind_seconds")))


LATE_TEXT_LINES_SQL = """
WITH seen AS (
  SELECT line_id, source, received_at,
         max(received_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_at
  FROM text_lines)
SELECT line_id, source, received_at, max_seen_at,
       (epoch_us(max_seen_at) - epoch_us(received_at)) / 1e6 AS behind_seconds
FROM seen WHERE received_at < max_seen_at"""
