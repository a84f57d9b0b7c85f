"""Streaming jobs give the batch results, whatever the batch split, restarts included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditflow.operators import counters as C
from creditflow.operators import metrics as M
from creditflow.operators import orders as O
from creditflow.sinks.topic import publish_to_landing
from creditflow.sources import tables as TB
from creditflow.sources.dictionary import province_dictionary
from creditflow.streaming import live
from creditflow.streaming import metrics_job as MJ
from creditflow.streaming.resume import group_positions, unread_messages
from creditflow.streaming.source import landing_stream


class Stop(RuntimeError):
    pass


@pytest.fixture(scope="module")
def log_dir(data_root):
    return f"{data_root}/sf0.001"


def _landing(spark, log_dir, scratch, files=4):
    path = f"{scratch}/landing"
    publish_to_landing(TB.read_table(spark, log_dir, TB.MESSAGES), path, files=files)
    return path


def _dictionary_reader(spark, log_dir):
    def lines():
        return TB.read_table(spark, log_dir, TB.PROVINCE_LINES)

    return lines


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_metrics_stream_equals_batch(spark, log_dir, scratch_dir):
    landing = _landing(spark, log_dir, scratch_dir)
    lines = _dictionary_reader(spark, log_dir)
    q = MJ.start_metrics_stream(
        spark, landing_stream(spark, landing, 1), f"{scratch_dir}/out", lines, available_now=True
    )
    q.awaitTermination()
    messages = TB.read_table(spark, log_dir, TB.MESSAGES)
    orders = O.order_table(messages)
    _same(MJ.read_counters(spark, f"{scratch_dir}/out"), C.counter_table(orders))
    _same(MJ.read_quarantine(spark, f"{scratch_dir}/out"), O.order_rejects(messages))
    dictionary = province_dictionary(lines())
    _same(MJ.read_snapshot(spark, f"{scratch_dir}/out"), M.province_top10(orders, dictionary))
    deltas = MJ.read_output(spark, f"{scratch_dir}/out", MJ.PROVINCES)
    assert deltas.select("batch_id").distinct().count() == 4
    _same(MJ.read_province_totals(spark, f"{scratch_dir}/out"), M.province_daily_orders(orders, dictionary).drop("success_rate"))
    _same(MJ.read_hourly_totals(spark, f"{scratch_dir}/out"), M.hourly_revenue(orders))
    positions = MJ.read_positions(spark, f"{scratch_dir}/out").select("topic", "msg_partition", "next_offset")
    ends = messages.groupBy("topic", "msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
    _same(positions, ends)


def test_restart_replays_batches_without_double_counting(spark, log_dir, scratch_dir):
    landing = _landing(spark, log_dir, scratch_dir)
    lines = _dictionary_reader(spark, log_dir)
    out = f"{scratch_dir}/out"
    full = MJ.MetricsBatchWriter(spark, out, lines)

    def stop_after_outputs(batch, batch_id):
        full(batch, batch_id)
        if batch_id == 1:
            raise Stop("after outputs")

    for writer in (stop_after_outputs, None):
        q = MJ.start_metrics_stream(
            spark, landing_stream(spark, landing, 1), out, lines, available_now=True, writer=writer
        )
        try:
            q.awaitTermination()
        except Exception as err:
            assert "after outputs" in str(err)
    orders = O.order_table(TB.read_table(spark, log_dir, TB.MESSAGES))
    _same(MJ.read_counters(spark, out), C.counter_table(orders))
    _same(MJ.read_daily_kpis(spark, out), M.daily_kpis(orders))


def test_live_aggregations_equal_batch(spark, log_dir, scratch_dir):
    landing = _landing(spark, log_dir, scratch_dir)
    orders = O.order_table(TB.read_table(spark, log_dir, TB.MESSAGES))
    cases = [
        ("daily", live.live_daily_kpis, ["day"], M.daily_kpis(orders)),
        ("minute", live.live_minute_orders, ["minute"], M.orders_per_minute(orders)),
        ("counters", live.live_counters, ["metric", "bucket"], C.counter_table(orders)),
    ]
    for name, build, keys, expected in cases:
        stream = live.stream_orders(landing_stream(spark, landing, 1))
        q = live.start_update_stream(build(stream), f"{scratch_dir}/{name}", available_now=True)
        q.awaitTermination()
        got = live.read_latest(spark, f"{scratch_dir}/{name}", keys)
        got = got.select(*[F.col(c).cast(t) for c, t in expected.dtypes])
        _same(got, expected)


def test_the_quarantine_job_stores_no_order_columns(spark, log_dir, scratch_dir, monkeypatch):
    messages, found, outputs_with = TB.read_table(spark, log_dir, TB.MESSAGES), [], MJ.outputs_with

    def noted(tables, base, judged, *rest):
        found.append(set(judged.columns))
        return outputs_with(tables, base, judged, *rest)

    monkeypatch.setattr(MJ, "outputs_with", noted)
    MJ.MetricsBatchWriter(spark, f"{scratch_dir}/out", None)(messages, 0)
    assert found == [{*MJ.QUARANTINE_SCHEMA.names, "counts"}]
    _same(MJ.read_quarantine(spark, f"{scratch_dir}/out"), O.order_rejects(messages))


def test_live_totals_remember_ranges_and_not_messages(spark, log_dir, scratch_dir):
    messages, out = TB.read_table(spark, log_dir, TB.MESSAGES), f"{scratch_dir}/out"
    totals = live.live_daily_kpis(live.stream_orders(landing_stream(spark, _landing(spark, log_dir, scratch_dir), 1)))
    q = live.start_update_stream(totals, out, available_now=True)
    q.awaitTermination()
    assert sum(state["numRowsTotal"] for state in q.lastProgress["stateOperators"]) < 100 < messages.count()
    partitions = messages.select("topic", "msg_partition").distinct().count()
    assert MJ.TableSet(spark, out).read(live.CONSUMED, live.CONSUMED_SCHEMA).count() == partitions
    # Copies of the whole log, long after their first delivery.
    before = sorted(map(tuple, live.read_latest(spark, out, ["day"]).collect()))
    live.TotalsWriter(totals, out)(messages, 9)
    assert sorted(map(tuple, live.read_latest(spark, out, ["day"]).collect())) == before


def test_leaderboard_ranks_cumulative_totals(spark, log_dir, scratch_dir):
    landing = _landing(spark, log_dir, scratch_dir)
    lines = _dictionary_reader(spark, log_dir)
    stream = live.stream_orders(landing_stream(spark, landing, 1))
    q = live.start_leaderboard_stream(stream, lines, f"{scratch_dir}/lb", available_now=True)
    q.awaitTermination()
    orders = O.order_table(TB.read_table(spark, log_dir, TB.MESSAGES))
    expected = M.province_top10(orders, province_dictionary(lines()))
    _same(live.read_leaderboard(spark, f"{scratch_dir}/lb"), expected)


def test_resume_reads_only_unread_offsets(spark, scratch_dir):
    # Made-up envelope rows: two partitions of a topic whose name contains '-'.
    rows = [("top-ups", p, o, None, None, "{}") for p in (0, 1) for o in range(5)]
    source = spark.createDataFrame(
        rows, "topic string, msg_partition int, msg_offset long, msg_ts timestamp, msg_key string, value string"
    )
    saved = spark.createDataFrame(
        [("g1", "top-ups-0", "3"), ("g1", "old-topic-1", "2"), ("g2", "top-ups-1", "4")],
        "group_id string, tp_key string, next_offset string",
    )
    kept = unread_messages(source, group_positions(saved, "g1", "top-ups"))
    got = sorted((r.msg_partition, r.msg_offset) for r in kept.collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]


def test_kafka_starting_offsets_from_positions(spark):
    from creditflow.streaming.source import kafka_starting_offsets

    saved = spark.createDataFrame(
        [("g1", "top-ups-0", "12"), ("g1", "top-ups-2", "7"), ("g2", "top-ups-1", "4"), ("g1", "other-1", "5")],
        "group_id string, tp_key string, next_offset string",
    )
    assert kafka_starting_offsets(saved, "g1", "top-ups", 3) == '{"top-ups": {"0": 12, "1": -2, "2": 7}}'


def test_copies_in_the_same_and_in_later_batches_count_once(spark, log_dir, scratch_dir):
    messages = TB.read_table(spark, log_dir, TB.MESSAGES)
    landing = f"{scratch_dir}/landing"
    publish_to_landing(messages.unionAll(messages.limit(50)), landing, files=2, each_once=False)
    publish_to_landing(messages.limit(100), landing, files=1, each_once=False)
    out, lines = f"{scratch_dir}/out", _dictionary_reader(spark, log_dir)
    source = landing_stream(spark, landing, 1)
    MJ.start_metrics_stream(spark, source, out, lines, available_now=True).awaitTermination()
    expected = C.counter_table(O.order_table(messages))
    _same(MJ.read_counters(spark, out), expected)
    ends = messages.groupBy("topic", "msg_partition").agg(F.max("msg_offset") + 1)
    _same(MJ.read_positions(spark, out).select("topic", "msg_partition", "next_offset"), ends)

    # The last batch runs again, as after a stop before the stream noted it.
    MJ.MetricsBatchWriter(spark, out, lines)(messages.limit(100), 2)
    _same(MJ.read_counters(spark, out), expected)

    live_out = f"{scratch_dir}/live"
    hourly = live.live_hourly_failures(live.stream_orders(landing_stream(spark, landing, 1)))
    live.start_update_stream(hourly, live_out, available_now=True).awaitTermination()
    _same(live.read_latest(spark, live_out, ["hour"]), M.failures_per_hour(O.order_table(messages)))


def _outputs(spark, root):
    return [
        sorted(map(tuple, read(spark, root).collect()))
        for read in (MJ.read_counters, MJ.read_province_totals, MJ.read_hourly_totals, MJ.read_snapshot, MJ.read_quarantine, MJ.read_positions)
    ]


def test_a_rebuild_half_way_through_the_stream(spark, log_dir, scratch_dir):
    landing, lines, out = _landing(spark, log_dir, scratch_dir), _dictionary_reader(spark, log_dir), f"{scratch_dir}/out"
    messages = TB.read_table(spark, log_dir, TB.MESSAGES)
    early = messages.where("msg_ts < '2026-05-08'")
    full = MJ.MetricsBatchWriter(spark, out, lines)

    def stop_after_two(batch, batch_id):
        if batch_id == 2:
            raise Stop("half way")
        full(batch, batch_id)

    def stream(writer=None):
        return MJ.start_metrics_stream(spark, landing_stream(spark, landing, 1), out, lines, available_now=True, writer=writer)

    with pytest.raises(Exception, match="half way"):
        stream(stop_after_two).awaitTermination()
    stored = _outputs(spark, out)
    with pytest.raises(ValueError, match="lacks"):
        MJ.rebuild_outputs(spark, out, lambda: early.limit(10), lines)
    assert _outputs(spark, out) == stored
    # The log grows while the rebuild reads it, and the stream commits before the rebuild does.
    reads = []

    def growing_log():
        reads.append(1)
        if len(reads) == 1:
            return early
        return messages.where("msg_partition != 1 or msg_ts < '2026-05-12'").unionByName(spark.read.parquet(landing)) if len(reads) == 2 else messages

    MJ.rebuild_outputs(spark, out, growing_log, lines)
    stream().awaitTermination()
    MJ.rebuild_outputs(spark, f"{scratch_dir}/whole", lambda: messages, lines)
    whole = _outputs(spark, f"{scratch_dir}/whole")
    assert _outputs(spark, out) == whole
    orders = O.order_table(messages)
    assert whole[0] == sorted(map(tuple, C.counter_table(orders).collect()))
    MJ.rebuild_outputs(spark, out, lambda: messages, lines)
    assert _outputs(spark, out) == whole


def test_increments_are_folded_while_the_stream_runs(spark, log_dir, scratch_dir):
    messages = TB.read_table(spark, log_dir, TB.MESSAGES).where("msg_offset % 5 = 0")
    landing, lines, out = f"{scratch_dir}/landing", _dictionary_reader(spark, log_dir), f"{scratch_dir}/out"
    publish_to_landing(messages, landing, files=20)
    MJ.start_metrics_stream(spark, landing_stream(spark, landing, 1), out, lines, available_now=True).awaitTermination()
    folders = MJ.TableSet(spark, out).current().tables
    assert all(len(folders[name]) <= 8 for name in MJ.KEYS) and len(folders[MJ.QUARANTINE]) <= 14
    before = _outputs(spark, out)
    assert before[0] == sorted(map(tuple, C.counter_table(O.order_table(messages)).collect()))
    MJ.MetricsBatchWriter(spark, out, lines)(messages, 19)
    assert _outputs(spark, out) == before and MJ.TableSet(spark, out).current().tables == folders


def test_offsets_with_many_gaps_are_not_broadcast(spark):
    from creditflow.streaming.consumed import merged, offset_ranges, unseen

    rows = spark.range(3_000_000, 3_020_000).selectExpr("'t' as topic", "cast(id % 2 as int) as msg_partition", "id as msg_offset")
    seen = offset_ranges(rows.where("msg_offset % 3 = 0")).unionByName(
        spark.createDataFrame([("t", 1, 0, 3_000_101), ("u", 0, 0, 9_000_000)], "topic string, msg_partition int, first_offset long, end_offset long")
    )
    left = unseen(rows, merged(seen), max_broadcast_bytes=0)
    assert "Broadcast" not in left._jdf.queryExecution().optimizedPlan().toString()
    _same(left, rows.where("msg_offset % 3 != 0 and not (msg_partition = 1 and msg_offset < 3000101)"))


def test_the_audit_shows_changed_values(spark, log_dir, scratch_dir):
    from creditflow.streaming.audit import OUTPUTS, audit_outputs

    messages, out = TB.read_table(spark, log_dir, TB.MESSAGES), f"{scratch_dir}/out"
    MJ.rebuild_outputs(spark, out, lambda: messages, _dictionary_reader(spark, log_dir))
    right = audit_outputs(spark, out, messages).collect()
    days = O.order_table(messages).select("day").distinct().count()
    assert len(right) == len(OUTPUTS) * days and not any(r.difference for r in right)
    assert all(r.recounted > 0 for r in right if r.output == "up_orders")
    # Made up: a day without orders, and one order too many on another.
    tables = MJ.TableSet(spark, out)
    wrong = spark.createDataFrame([("up_orders", "20260503", 1), ("moneys", "20260601", 7)], "metric string, bucket string, value int")
    base = tables.current()
    folders = [*base.tables[MJ.COUNTERS], tables.write(MJ.COUNTERS, wrong.withColumn("value", F.col("value").cast("decimal(38,2)")))]
    tables.commit(base, {MJ.COUNTERS: folders})
    found = audit_outputs(spark, out, messages).where("difference != 0").collect()
    assert sorted((r.day, r.output, int(r.difference)) for r in found) == [("20260503", "up_orders", 1), ("20260601", "moneys", 7)]
    assert audit_outputs(spark, out, messages).where("day = '20260601'").count() == len(OUTPUTS)


def test_the_first_batch_is_not_shuffled_to_find_what_was_counted(spark, log_dir, scratch_dir):
    counted = MJ.TableSet(spark, f"{scratch_dir}/out").read(MJ.CONSUMED, MJ.CONSUMED_SCHEMA)
    assert counted.schema == MJ.CONSUMED_SCHEMA and counted.isEmpty()
    messages = TB.read_table(spark, log_dir, TB.MESSAGES)
    first = MJ.unseen(messages, counted)
    assert "Exchange hashpartitioning" not in first._jdf.queryExecution().executedPlan().toString()
    assert first.count() == messages.count()


def test_offsets_travel_as_few_ranges_and_not_one_by_one(spark):
    from creditflow.streaming.consumed import _pieces, offset_ranges, with_offsets

    # Made-up offsets: whole words of 64, single ones at their borders, gaps, and copies of all.
    offsets = {*range(0, 20_000), 20_031, *range(20_095, 20_097), *range(20_100, 20_160, 2), 1 << 40, (1 << 40) + 63}
    rows = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, msg_partition int, msg_offset long")
    rows = rows.unionAll(rows)
    runs, expected = sorted(offsets), []
    for o in runs:
        if expected and expected[-1][3] == o:
            expected[-1] = (*expected[-1][:3], o + 1)
        else:
            expected.append(("t", 0, o, o + 1))
    assert sorted(map(tuple, offset_ranges(rows).collect())) == expected
    assert _pieces(rows, None).count() < 400
    odd, even = rows.where("msg_offset % 2 = 1"), rows.where("msg_offset % 2 = 0")
    assert sorted(map(tuple, with_offsets(offset_ranges(odd), even).collect())) == expected
    counted = with_offsets(offset_ranges(odd, "rows"), even, "rows").select("first_offset", "end_offset", "rows")
    assert sorted(map(tuple, counted.collect())) == [(a, b, 2 * (b - a)) for _, _, a, b in expected]
