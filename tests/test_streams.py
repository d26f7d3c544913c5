"""Continuous jobs: the final state after a stream equals the batch result, across
several micro-batches, a stop and restart from the checkpoint, and a replayed batch."""

import json
import os

from helpers import assert_equal, rows
from pyspark.sql import functions as F

from eventide.plans import devices, payments, trees, users, words
from eventide.session import table_path
from eventide.sinks import keyed
from eventide.streaming.state import output


def split_table(spark, root, name, order_col, parts, folder):
    """Write a table as ``parts`` Parquet files in ``order_col`` order; return their paths."""
    df = spark.read.parquet(table_path(root, name))
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i:03d}")
        df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def stage(paths, src):
    """Move written parts into the stream's source folder (one file per part)."""
    os.makedirs(src, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(src, os.path.basename(p) + ".parquet"))


def forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_payment_totals_stream_restart_and_replay(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "payment_msg", "msg_offset", 5, str(tmp_path / "parts"))
    src, sink, quar, chk = (str(tmp_path / n) for n in ["src", "docs", "quar", "chk"])
    stage(parts[:2], src)
    payments.run_payment_totals_stream(spark, src, sink, quar, chk, max_files_per_trigger=1)
    stage(parts[2:], src)
    payments.run_payment_totals_stream(spark, src, sink, quar, chk, max_files_per_trigger=1)
    expected = rows(payments.payment_totals_query(spark, sf001).select(
        F.coalesce("province", F.lit("n/a")).alias("doc_id"), "province", "pay_amount"))
    assert_equal(rows(keyed.read(spark, sink).select("doc_id", "province", "pay_amount")), expected)
    forget_last_commit(chk)
    payments.run_payment_totals_stream(spark, src, sink, quar, chk, max_files_per_trigger=1)
    assert_equal(rows(keyed.read(spark, sink).select("doc_id", "province", "pay_amount")), expected)
    assert spark.read.parquet(quar).count() == payments.payment_quarantine_query(spark, sf001).count()


def test_top2_stream_across_batches(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "payment_msg", "msg_offset", 4, str(tmp_path / "parts"))
    src, sink, chk = (str(tmp_path / n) for n in ["src", "top2", "chk"])
    stage(parts[:1], src)
    payments.run_top2_stream(spark, src, sink, chk, max_files_per_trigger=1)
    stage(parts[1:], src)
    payments.run_top2_stream(spark, src, sink, chk, max_files_per_trigger=1)
    assert rows(keyed.read(spark, sink)) == rows(payments.top2_padded_per_province_query(spark, sf001).filter(
        (F.col("rank") == 1) | F.col("pay_amount").isNotNull()))


def test_latest_state_stream(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "device_msg", "msg_offset", 4, str(tmp_path / "parts"))
    src, sink, chk = (str(tmp_path / n) for n in ["src", "latest", "chk"])
    stage(parts, src)
    devices.run_latest_state_stream(spark, src, sink, chk, max_files_per_trigger=1)
    forget_last_commit(chk)
    devices.run_latest_state_stream(spark, src, sink, chk, max_files_per_trigger=1)
    want = devices.device_latest_state_query(spark, sf001)
    def norm(df):
        return rows(df.withColumn("result_data", F.to_json("result_data")))

    assert norm(keyed.read(spark, sink)) == norm(want)


def test_tree_score_stream_no_duplicates_after_restart(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "tree_samples", "sample_id", 3, str(tmp_path / "parts"))
    src, out, chk, model = (str(tmp_path / n) for n in ["src", "scores", "chk", "model"])
    trees.train(trees.load(spark, sf001), model)
    stage(parts[:1], src)
    trees.run_tree_score_stream(spark, src, model, out, chk)
    stage(parts[1:], src)
    trees.run_tree_score_stream(spark, src, model, out, chk)
    from pyspark.ml import PipelineModel

    assert rows(spark.read.parquet(out)) == rows(trees.score(PipelineModel.load(model), trees.load(spark, sf001)))


def replayed(spark, job, folder, parts, **options):
    """Run a job over ``parts`` one file a micro-batch, with a stop after the first and the last batch repeated."""
    src, out, state, chk = (str(folder / n) for n in ["src", "out", "state", "chk"])
    for some in (parts[:1], parts[1:]):
        stage(some, src)
        job(spark, src, out, state, chk, max_files_per_trigger=1, **options)
    forget_last_commit(chk)
    job(spark, src, out, state, chk, max_files_per_trigger=1, **options)
    return output(spark, out), state


def test_running_count_stream_equals_batch(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "user_actions", "action_id", 3, str(tmp_path / "parts"))
    out, _ = replayed(spark, users.run_running_count_stream, tmp_path, parts)
    assert rows(out.select("action_id", "name", "count")) == rows(users.user_action_running_count_query(spark, sf001))


def test_token_running_sums_stream(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "token_rows", "row_id", 3, str(tmp_path / "parts"))
    out, _ = replayed(spark, words.run_token_running_sums_stream, tmp_path, parts)
    assert rows(out.select("row_id", "pos", "token", "total")) == rows(words.token_running_sums_query(spark, sf001))


def test_idle_counts_stream_with_out_of_order_files(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "user_actions", "action_id", 4, str(tmp_path / "parts"))
    out, state = replayed(spark, users.run_idle_counts_stream, tmp_path, parts)
    assert out.count() > 0
    got = out.unionByName(users.pending_idle_counts(spark, state))
    assert rows(got) == rows(users.user_idle_counts_query(spark, sf001))


def test_idle_count_of_an_action_behind_the_watermark(spark, tmp_path):
    # Made-up actions of one user; the third comes 40 s after its time, when the watermark has passed it.
    parts = []
    for i, ts in enumerate(["00:00:00", "00:10:00", "00:09:20", "00:20:00"]):
        parts.append(str(tmp_path / f"a{i}"))
        row = spark.createDataFrame([(i, f"2024-03-04 {ts}", "u", "m", "click", 0)],
                                    "action_id long, ts string, name string, sex string, action string, is_delete int")
        row.coalesce(1).write.parquet(parts[-1])
    out, state = replayed(spark, users.run_idle_counts_stream, tmp_path, parts, delay_seconds=0)
    got = out.unionByName(users.pending_idle_counts(spark, state, delay_seconds=0)).withColumn("fire_time", F.date_format("fire_time", "HH:mm:ss"))
    assert rows(got) == rows(spark.createDataFrame([("u", 1, "00:01:00"), ("u", 3, "00:11:00"), ("u", 4, "00:21:00")], got.schema))


def test_device_windows_stream_equals_batch(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "device_msg", "msg_offset", 3, str(tmp_path / "parts"))
    out, state = replayed(spark, devices.run_windows_stream, tmp_path, parts)
    assert out.count() > 0
    got = out.unionByName(devices.open_payloads(spark, state))
    assert rows(got) == rows(devices.device_window_payloads_query(spark, sf001))


def test_sliding_totals_stream_equals_batch(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "payment_msg", "msg_offset", 3, str(tmp_path / "parts"))
    out, state = replayed(spark, payments.run_sliding_totals_stream, tmp_path, parts)
    assert out.count() > 0
    assert_equal(rows(out.unionByName(payments.open_windows(spark, state))), rows(payments.payment_sliding_totals_query(spark, sf001)))


def test_platform_index_adds_up_to_the_totals(spark, sf001, tmp_path):
    parts = split_table(spark, sf001, "payment_msg", "msg_offset", 3, str(tmp_path / "parts"))
    src, sink, quar, chk = (str(tmp_path / n) for n in ["src", "docs", "quar", "chk"])
    stage(parts, src)
    keys, figures = ("province", "platform"), ("payments", "pay_amount")
    payments.run_payment_totals_stream(spark, src, sink, quar, chk, max_files_per_trigger=1, keys=keys, figures=figures)
    index = keyed.read(spark, sink)
    total = index.groupBy("province").agg(F.sum("pay_amount").alias("pay_amount"))
    assert_equal(rows(total), rows(payments.payment_totals_query(spark, sf001)))
    one = index.where("province = 'Beijing' and platform = 0").first()
    assert one["doc_id"] == "Beijing$0"
    assert json.loads(one["body"]) == {"province": "Beijing", "platform": 0, "payments": one["payments"], "pay_amount": one["pay_amount"]}
