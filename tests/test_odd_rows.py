"""Every SQL-checked job on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from helpers import assert_same

from eventide.plans import payments, udfs, weights, words


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_user_functions_on_odd_rows(spark, odd):
    assert_same(udfs.udaf_weighted_avg_query(spark, odd), odd, weights.WEIGHTED_AVG_WITH_WITHDRAWALS_SQL)
    assert_same(udfs.udtaf_top2_query(spark, odd), odd, payments.TOP2_PAYMENTS_PER_PROVINCE_SQL)
    assert_same(udfs.udf_scalar_slice_query(spark, odd), odd, words.WORD_SLICES_SQL)
