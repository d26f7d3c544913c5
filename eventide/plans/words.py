"""Word and token jobs: word counts to a tab-separated file, slices, token statistics,
lateral token pairs and running sums per token.

Inputs: ``words`` (word_id, word) and ``token_rows`` (row_id, a, b) where b is a
pipe-separated token list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import first_two, py_slice, split_literal
from eventide.operators import lateral, ordered
from eventide.session import read_table, use_utc
from eventide.sinks import files
from eventide.sources import text

SEP = "|"


def load_words(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "words")


def load_tokens(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "token_rows")


def word_count(words: DataFrame) -> DataFrame:
    """Rows per exact word string (case, spaces and the empty string all distinct); NULL left out."""
    return words.filter(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_file_query(spark: SparkSession, root: str) -> DataFrame:
    return word_count(load_words(spark, root))


def run_word_count(spark: SparkSession, source: str, sink: str) -> DataFrame:
    """Count a headerless one-word-per-row file into tab-separated (word, count) files.

    The input is read with the declared schema ``word STRING``; earlier output is
    replaced.  Returns the written rows read back with the same options.
    """
    words = text.read_delimited(spark, source, "word STRING")
    files.write_delimited(word_count(words), sink, sep="\t")
    return text.read_delimited(spark, sink, "word STRING, count BIGINT", sep="\t")


def word_slices(words: DataFrame, begin: int = 1, end: int = 3) -> DataFrame:
    """``word[begin:end]`` with Python slice rules, for every row."""
    return words.select("word_id", py_slice(F.col("word"), begin, end).alias("slice"))


def word_slices_query(spark: SparkSession, root: str) -> DataFrame:
    return word_slices(load_words(spark, root))


def tokens(rows: DataFrame) -> DataFrame:
    """One row per (row_id, pos, token) of the non-null b; empty tokens kept."""
    return rows.filter(F.col("b").isNotNull()).select(
        "row_id", "a", F.posexplode(split_literal(F.col("b"), SEP)).alias("pos", "token")
    )


def token_counts(rows: DataFrame) -> DataFrame:
    """Occurrences and distinct rows per exact token string."""
    return tokens(rows).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("row_id").alias("rows")
    )


def token_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return token_counts(load_tokens(spark, root))


def token_pairs(rows: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Each row with its first two tokens (c1, c2); rows with fewer are dropped, or kept with NULLs."""
    return lateral.join_lateral(rows.select("row_id", "a", "b"), first_two(F.col("b"), SEP), outer=keep_unmatched)


def token_pairs_lateral_query(spark: SparkSession, root: str) -> DataFrame:
    return token_pairs(load_tokens(spark, root))


def token_pairs_lateral_left_query(spark: SparkSession, root: str) -> DataFrame:
    return token_pairs(load_tokens(spark, root), keep_unmatched=True)


def token_running_sums(rows: DataFrame, rows_per_block: int = 1 << 16) -> DataFrame:
    """After each token, in (row_id, pos) order, the running sum of a + 1 over equal tokens."""
    t = tokens(rows.filter(F.col("a").isNotNull()))
    out = ordered.running(
        t, ["token"], ["row_id", "pos"], ordered.offset_block("row_id", rows_per_block),
        (F.col("a") + 1).cast("long"), "sum", "total",
    )
    return out.select("row_id", F.col("pos").cast("int").alias("pos"), "token", "total")


def token_running_sums_query(spark: SparkSession, root: str) -> DataFrame:
    return token_running_sums(load_tokens(spark, root))


# ---------------------------------------------------------------- SQL over the same tables

WORD_COUNT_FILE_SQL = "SELECT word, COUNT(*) AS count FROM words WHERE word IS NOT NULL GROUP BY word"

WORD_SLICES_SQL = """
SELECT word_id, CASE WHEN word IS NULL THEN NULL ELSE
  substring(word, LEAST(GREATEST(1, 0), length(word)) + 1,
            GREATEST(LEAST(GREATEST(3, 0), length(word)) - LEAST(GREATEST(1, 0), length(word)), 0)) END AS slice
FROM words
"""

_TOKENS = """
SELECT row_id, a, CAST(u.pos - 1 AS INTEGER) AS pos, u.token
FROM token_rows, LATERAL (SELECT unnest(string_split(b, '|')) AS token, generate_subscripts(string_split(b, '|'), 1) AS pos) u
WHERE b IS NOT NULL
"""

TOKEN_COUNTS_SQL = f"""
SELECT token, COUNT(*) AS occurrences, COUNT(DISTINCT row_id) AS rows FROM ({_TOKENS}) GROUP BY token
"""

TOKEN_PAIRS_LATERAL_SQL = """
SELECT row_id, a, b, string_split(b, '|')[1] AS c1, string_split(b, '|')[2] AS c2
FROM token_rows WHERE b IS NOT NULL AND len(string_split(b, '|')) >= 2
"""

TOKEN_PAIRS_LATERAL_LEFT_SQL = """
SELECT row_id, a, b,
  CASE WHEN len(string_split(b, '|')) >= 2 THEN string_split(b, '|')[1] END AS c1,
  CASE WHEN len(string_split(b, '|')) >= 2 THEN string_split(b, '|')[2] END AS c2
FROM token_rows
"""

TOKEN_RUNNING_SUMS_SQL = f"""
SELECT row_id, pos, token,
  SUM(a + 1) OVER (PARTITION BY token ORDER BY row_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM ({_TOKENS}) WHERE a IS NOT NULL
"""


def run_token_running_sums_stream(spark: SparkSession, source: str, sink: str, state: str, checkpoint: str,
                                  trigger: dict | None = None, max_files_per_trigger: int | None = None) -> None:
    """Continuously append (row_id, pos, token, total) for token rows read from ``source`` in row_id order."""
    from eventide.streaming import replay
    from eventide.streaming import state as S

    use_utc(spark)
    rows = tokens(replay.table_stream(spark, source, max_files_per_trigger).filter("a is not null"))
    step = S.running_sum("token", ["row_id", "pos"], (F.col("a") + 1).cast("long"), "total")
    S.run_steps(rows, step, sink, state, checkpoint, trigger)


def token_running_sums_stream_query(spark: SparkSession, root: str) -> DataFrame:
    from eventide.session import run_dir, table_path
    from eventide.streaming import state as S

    work = run_dir(spark, "token-sums-stream")
    run_token_running_sums_stream(spark, table_path(root, "token_rows"), f"{work}/out", f"{work}/state", f"{work}/checkpoint")
    return S.output(spark, f"{work}/out").select("row_id", "pos", "token", "total")
