"""Physical-plan shape: native expressions, pruned scans, bounded top-k, no nested loops."""

from eventide.plans import payments


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_payment_scan_reads_only_the_message_text(spark, sf001):
    p = plan(payments.payment_totals_query(spark, sf001))
    assert "ReadSchema: struct<value:string>" in p


def test_spread_only_widens_narrow_inputs(spark):
    from eventide.operators.rows import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert sorted(r[0] for r in spread(narrow).collect()) == list(range(1000))


def test_lateness_parses_each_message_once(spark, sf0001):
    plan = payments.payment_late_messages_query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan and not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]


def test_windows_of_payments_parse_each_message_once(spark, sf0001):
    messages = payments.load(spark, sf0001)
    usable = payments.usable_payments(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in usable and not [line for line in usable.splitlines() if "Filter" in line and "parseJson" in line]
    assert "parseJson" not in plan(payments.payment_sliding_totals(messages))
