import pytest
from helpers import rows

from eventide.plans import payments
from eventide.sinks import keyed

# All messages here are made up for the tests.


def messages(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")


@pytest.fixture
def run_totals(spark, tmp_path):
    def run(*values, **options):
        source = str(tmp_path / f"in-{len(list(tmp_path.iterdir()))}")
        messages(spark, *values).write.parquet(source)
        payments.run_payment_totals(spark, source, str(tmp_path / "totals"), str(tmp_path / "bad"), **options)
        return dict(rows(keyed.read(spark, str(tmp_path / "totals"))))
    return run


def test_runs_add_to_the_totals_table(run_totals):
    run_totals('{"payAmount": 2.5, "provinceId": 0}')
    both = run_totals('{"payAmount": 4, "provinceId": 1}', version=7)
    assert sorted(both.values()) == [2.5, 4.0]
    assert run_totals('{"payAmount": 4, "provinceId": 1}', version=7) == both


def test_large_and_small_amounts_are_summed(spark):
    def total(*amounts):
        return rows(payments.payment_totals(messages(spark, *[f'{{"payAmount": {a}, "provinceId": 0}}' for a in amounts])))[0][1]

    assert total("2e22", "1") == 2e22 and total("5e21", "5e21", "5e21") == 1.5e22 and total("1e-17") == 1e-17


def test_a_failed_strict_run_leaves_earlier_output(spark, tmp_path):
    good, bad, out = (str(tmp_path / n) for n in ("good", "bad", "out"))
    messages(spark, '{"payAmount": 1.5}').write.parquet(good)
    messages(spark, '{"payAmount": 1.5}', "no json").write.parquet(bad)
    payments.run_payment_parse_strict(spark, good, out)
    with pytest.raises(Exception, match="msg_offset 1"):
        payments.run_payment_parse_strict(spark, bad, out)
    assert spark.read.parquet(out).count() == 1


def test_one_json_value_and_nothing_after_it(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = ['{"payAmount":5} xyz', '{"payAmount":5}{"a":1}', '{"payAmount":5}] x', '{"payAmount":5},[6', '{"payAmount":5}, 6', "", " "]
    fine = ['{"payAmount":1,"payAmount":5}', ' {"payAmount":5, "x":[1,{"y":"]"}]} ']
    assert {r[0] for r in rows(payments.P.quarantine(messages(spark, *texts, *fine)))} == set(range(len(texts)))
    assert [r[3] for r in rows(payments.P.lenient(messages(spark, *fine)))] == [5.0, 5.0]
