import pytest

from eventide.llm.rollups import TokenTotals

SCHEMA = "source string, lang string, tokenizer string, tokens_before long, tokens_after long, documents string"


def changes(spark, *rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def listed(totals):
    return {tuple(r)[:3]: tuple(r)[3:] for r in totals.totals().collect()}


def test_totals_follow_the_changes_and_batches_count_once(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert listed(totals) == {}
    load = changes(spark, ("a", "en", "1", None, 10), ("a", "en", "1", None, 10), (None, None, "1", None, 0), ("b", "fr", "1", None, 7), ("b", "fr", "1", None, None))
    assert totals.commit("load", load) and not totals.commit("load", load)
    assert listed(totals) == {("a", "en", "1"): (2, 20), (None, None, "1"): (1, 0), ("b", "fr", "1"): (1, 7)}
    assert totals.commit("next", changes(spark, ("a", "en", "1", 10, 14), ("b", "fr", "1", 7, None), ("b", "fr", "2", None, 2**40)))
    assert totals.commit("empty", load.limit(0))
    again = TokenTotals(spark, str(tmp_path / "totals"))
    assert listed(again) == {("a", "en", "1"): (2, 24), (None, None, "1"): (1, 0), ("b", "fr", "2"): (1, 2**40)}
    with pytest.raises(ValueError):
        totals.commit("../x", load)


def test_an_unfinished_try_does_not_count(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    rows = changes(spark, ("a", "en", "1", None, 10))
    rows.selectExpr("source", "lang", "tokenizer", "5L documents", "5L tokens").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / "totals" / "batch-load" / "try-0"))
    assert totals.commit("load", rows) and listed(totals) == {("a", "en", "1"): (1, 10)}
