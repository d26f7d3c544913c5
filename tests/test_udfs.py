import pytest
from helpers import assert_same, rows

from eventide.functions import user
from eventide.plans import payments, udfs, weights, words


@pytest.mark.parametrize("form", ["function", "lambda", "object", "partial"])
@pytest.mark.parametrize("deterministic", [True, False])
def test_scalar_forms_equal_native_slice(spark, sf001, form, deterministic):
    assert_same(udfs.udf_scalar_slice(words.load_words(spark, sf001), form, deterministic), sf001, words.WORD_SLICES_SQL)


def test_vectorized_slice(spark, sf001):
    assert_same(udfs.udf_vectorized_slice_query(spark, sf001), sf001, words.WORD_SLICES_SQL)


def test_setup_counter_counts_each_row_once(spark, sf001):
    df, obs = udfs.udf_with_setup(words.load_words(spark, sf001).repartition(5))
    assert_same(df, sf001, words.WORD_SLICES_SQL)
    assert obs.get["rows_seen"] == words.load_words(spark, sf001).count()


def test_teardown_runs_on_failure(spark, tmp_path):
    marker = tmp_path / "closed"

    class Failing(user.RowFunction):
        def eval(self, x):
            raise ValueError("made-up failure")

        def close(self):
            marker.write_text("closed")

    df = spark.createDataFrame([(1,)], "x long")
    out, _ = user.with_setup(df, Failing(), ["x"], "y", "long")
    with pytest.raises(Exception):
        out.collect()
    assert marker.exists()


def test_table_function(spark, sf001):
    tokens = words.tokens(words.load_tokens(spark, sf001)).select("row_id", "a", "pos", "token")
    got = udfs.udtf_token_rows_query(spark, sf001)
    assert rows(got) == rows(tokens)


def test_weighted_avg_literals(spark):
    df = spark.createDataFrame(
        [(1, "Lee", 1, 2, "add"), (2, "Jay", 3, 4, "add"), (3, "Jay", 5, 6, "add"), (4, "Lee", 7, 8, "add"),
         (5, "Z", 4, 1, "add"), (6, "Z", 9, -1, "add"), (7, "N", 4, 1, "add"), (8, "N", None, 5, "add"),
         (9, "W", 1, 2, "add"), (10, "W", 7, 8, "add"), (11, "W", 7, 8, "withdraw")],
        "change_id long, name string, value long, weight long, kind string")
    adds = dict(rows(weights.weighted_avg_by_name(df.filter("name <> 'W'"))))
    assert adds == {"Lee": 5.8, "Jay": 4.2, "Z": 0.0, "N": 4.0}
    with_w = dict(rows(weights.weighted_avg_with_withdrawals(df)))
    assert with_w["W"] == 1.0
    assert dict(rows(udfs.udaf_weighted_avg(df))) == with_w


def test_accumulator_independent_of_partitioning(spark, sf001):
    changes = weights.load(spark, sf001)
    for n in (1, 3, 11):
        assert_same(udfs.udaf_weighted_avg(changes.repartition(n)), sf001, weights.WEIGHTED_AVG_WITH_WITHDRAWALS_SQL)


def test_column_mean(spark, sf001):
    assert_same(udfs.udaf_column_mean_query(spark, sf001), sf001, udfs.UDAF_COLUMN_MEAN_SQL)


def test_table_aggregate_positional_insert(spark, sf001):
    assert_same(udfs.udtaf_top2_query(spark, sf001), sf001, payments.TOP2_PAYMENTS_PER_PROVINCE_SQL)
    got = udfs.udtaf_top2_query(spark, sf001)
    assert got.columns == ["province", "pay_amount"]


def test_top2_accumulator_edge_cases(spark):
    df = spark.createDataFrame([("a", 7.0), ("a", 7.0), ("a", 3.0), ("b", 5.0), ("b", None), ("c", None)],
                               "province string, payAmount double")
    got = rows(user.table_aggregate(df.repartition(3), ["province"], udfs.Top2(), ["payAmount"], "value double"))
    assert got == [("a", 7.0), ("a", 7.0), ("b", 5.0), ("c", None)]


def test_accumulators_get_exact_numbers_and_tell_nan_from_null(spark):
    class Seen(user.Accumulator):
        def create(self):
            return []

        def accumulate(self, acc, n, x):
            return acc + [f"{n}/{x}"]

        def merge(self, acc, other):
            return acc + other

        def result(self, acc):
            return ",".join(sorted(acc))

    data = spark.createDataFrame([("a", 2**53 + 1, 1.0), ("a", None, float("nan")), ("a", 3, None)], "k string, n bigint, x double")
    assert rows(user.aggregate(data, ["k"], Seen(), ["n", "x"], "seen", "string")) == [("a", "3/None,9007199254740993/1.0,None/nan")]
