import pytest
from helpers import assert_same, rows
from pyspark.sql import functions as F

from eventide.functions.strings import py_slice
from eventide.plans import words as W
from eventide.sinks import files
from eventide.sources import text

SQL_CHECKED = ["word_count_file", "word_slices", "token_counts", "token_pairs_lateral", "token_pairs_lateral_left",
           "token_running_sums"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(W, f"{name}_query")(spark, sf001), sf001, getattr(W, f"{name.upper()}_SQL"))


def test_slice_rules(spark):
    df = spark.createDataFrame([("hello",), ("world",), ("plink",), ("stream",), (None,), ("",)], "w string")
    got = [r[0] for r in df.select(py_slice(F.col("w"), 1, 3)).collect()]
    assert got == ["el", "or", "li", "tr", None, ""]
    assert df.select(py_slice(F.col("w"), -3, 99)).first()[0] == "llo"
    assert df.select(py_slice(F.col("w"), 3, 1)).first()[0] == ""
    cases = [(w, b, e) for w in ["hello", "ünï中", "ab"] for b in range(-6, 7) for e in range(-6, 7)]
    src = spark.createDataFrame(cases, "w string, b int, e int")
    for r in src.select("w", "b", "e", py_slice(F.col("w"), F.col("b"), F.col("e")).alias("s")).collect():
        assert r["s"] == r["w"][r["b"]:r["e"]]


def test_running_sums_literal(spark):
    rows_df = spark.createDataFrame([(1, 1, "aaa|bb"), (2, 2, "bb|a"), (3, 3, "aaa|a")], "row_id long, a int, b string")
    got = [(r["token"], r["total"]) for r in W.token_running_sums(rows_df).orderBy("row_id", "pos").collect()]
    assert got == [("aaa", 2), ("bb", 2), ("bb", 5), ("a", 3), ("aaa", 6), ("a", 7)]


def test_running_sums_across_blocks(spark, sf001):
    small_blocks = W.token_running_sums(W.load_tokens(spark, sf001), rows_per_block=7)
    assert_same(small_blocks, sf001, W.TOKEN_RUNNING_SUMS_SQL)


def test_lateral_pairs(spark):
    df = spark.createDataFrame([(1, 0, "hello|word"), (2, 0, "abc"), (3, 0, "|x|y"), (4, 0, None)], "row_id long, a int, b string")
    assert rows(W.token_pairs(df).select("row_id", "c1", "c2")) == [(1, "hello", "word"), (3, "", "x")]
    assert rows(W.token_pairs(df, keep_unmatched=True).select("row_id", "c1", "c2")) == [
        (1, "hello", "word"), (2, None, None), (3, "", "x"), (4, None, None)]


def test_word_count_file_round_trip(spark, tmp_path):
    # Made-up words with separators, quotes, spaces, empty strings and nulls.
    words = ["plink", "pyplink", "plink", "a,b", "tab\there", ' q"uote', "trail ", "", "", None, "plink", "pyplink"]
    src = tmp_path / "words"
    from eventide.sinks import files

    files.write_delimited(spark.createDataFrame([(w,) for w in words], "word string"), str(src))
    out = tmp_path / "counts"
    back = W.run_word_count(spark, str(src), str(out))
    expected = {}
    for w in words:
        if w is not None:
            expected[w] = expected.get(w, 0) + 1
    assert {r["word"]: r["count"] for r in back.collect()} == expected
    again = W.run_word_count(spark, str(src), str(out))
    assert {r["word"]: r["count"] for r in again.collect()} == expected


def test_large_delimited_files_are_split_where_fields_hold_no_line_breaks(spark, tmp_path):
    rows = [(i, w) for i, w in enumerate(["plain", "a,b", 'say "x"', "", None, " kept "] * 200)]
    files.write_delimited(spark.createDataFrame(rows, "id int, word string").coalesce(1), str(tmp_path / "csv"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        split = text.read_delimited(spark, str(tmp_path / "csv"), "id int, word string", line_breaks=False)
        assert split.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, split.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
