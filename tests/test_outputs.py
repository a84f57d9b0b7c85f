"""Outputs that are replaced or merged: running a job twice leaves the same contents."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditflow.plans import rebuild
from creditflow.sinks import delta_table
from creditflow.sinks import versioned as V
from creditflow.operators.deltas import PROVINCE_DELTA_SCHEMA
from creditflow.streaming.metrics_job import PROVINCES, read_output


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_counter_merge_adds_a_log_once(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    first = _rows(rebuild.counter_merge(spark, data, f"{scratch_dir}/store"))
    again = _rows(rebuild.counter_merge(spark, data, f"{scratch_dir}/store"))
    assert first == again
    assert len(V.versions(spark, f"{scratch_dir}/store")) == 1


def test_a_grown_log_adds_only_its_new_messages(spark, data_root, scratch_dir):
    from creditflow.sources.tables import read_messages

    data = f"{data_root}/sf0.001"
    messages = read_messages(spark, data)
    whole = _rows(rebuild.counter_merge(spark, data, f"{scratch_dir}/whole"))
    store = f"{scratch_dir}/grown"
    # Every third message arrives first, so the others fill gaps.
    rebuild.merge_messages(spark, store, data, messages.where("msg_offset % 3 = 0"))
    grown = _rows(rebuild.counter_merge(spark, data, store))
    assert [r[:2] for r in grown] == [r[:2] for r in whole]
    for a, b in zip(grown, whole, strict=True):
        assert a[2] == b[2] or abs(a[2] - b[2]) < 1e-6 * abs(b[2])
    assert len(V.versions(spark, store)) == 2


def test_goods_counters_share_the_store(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    counters = _rows(rebuild.counter_merge(spark, data, f"{scratch_dir}/store"))
    rebuild.goods_revenue_counters(spark, data, f"{scratch_dir}/store")
    assert _rows(rebuild.counter_merge(spark, data, f"{scratch_dir}/store")) == counters
    assert len(V.versions(spark, f"{scratch_dir}/store")) == 2


def test_backfill_twice_gives_the_same_outputs(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    out = f"{scratch_dir}/backfill"
    first = _rows(rebuild.metrics_backfill(spark, data, out))
    deltas = _rows(read_output(spark, out, PROVINCES))
    assert _rows(rebuild.metrics_backfill(spark, data, out)) == first
    assert _rows(read_output(spark, out, PROVINCES)) == deltas


def test_batch_rewrite_replaces_its_rows(spark, scratch_dir):
    root = f"{scratch_dir}/deltas"
    rows = spark.createDataFrame([(7, "A", "20260501", 2, 1)], PROVINCE_DELTA_SCHEMA)
    delta_table.write_batch(spark, root, rows, 7)
    delta_table.write_batch(spark, root, rows, 7)
    other = spark.createDataFrame([(8, "A", "20260501", 1, 1)], PROVINCE_DELTA_SCHEMA)
    delta_table.write_batch(spark, root, other, 8)
    got = delta_table.read_all(spark, root, PROVINCE_DELTA_SCHEMA).agg(F.sum("orders")).collect()[0][0]
    assert got == 3


def test_readers_see_only_committed_versions(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    V.replace_table(spark, root, spark.range(3))
    V._fs(spark, f"{root}/v=1")[0].mkdirs(V._fs(spark, f"{root}/v=1")[1])
    assert V.read_current(spark, root).count() == 3
    V.replace_table(spark, root, spark.range(5))
    assert V.current_version(spark, root) == 2 and V.read_current(spark, root).count() == 5


def test_rewriting_a_batch_after_a_rebuild_replaces_its_rows(spark, scratch_dir):
    root = f"{scratch_dir}/rebuilt"
    base = spark.createDataFrame([(1, "A", "d", 5, 5), (2, "A", "d", 3, 1)], PROVINCE_DELTA_SCHEMA)
    delta_table.replace_all(spark, root, base)
    again = spark.createDataFrame([(2, "A", "d", 4, 2)], PROVINCE_DELTA_SCHEMA)
    delta_table.write_batch(spark, root, again, 2)
    rows = sorted(tuple(r) for r in delta_table.read_all(spark, root, PROVINCE_DELTA_SCHEMA).collect())
    assert rows == [(1, "A", "d", 5, 5), (2, "A", "d", 4, 2)]
    nothing = again.limit(0)
    for batch_id in (1, 2):
        delta_table.write_batch(spark, root, nothing, batch_id)
    assert delta_table.read_all(spark, root, PROVINCE_DELTA_SCHEMA).count() == 0


def test_two_sales_logs_of_equal_size_are_told_apart(spark):
    first = spark.createDataFrame([(1, "u t a 1 2"), (2, "u t b 1 3")], "line_no long, line string")
    second = spark.createDataFrame([(1, "u t a 1 9"), (2, "u t b 1 3")], "line_no long, line string")
    ids = [rebuild._goods_identity(x).first()[0] for x in (first, second, first.orderBy("line"))]
    assert ids[0] == ids[2] != ids[1]


def test_offset_progress_is_stored_under_the_group(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    store = f"{scratch_dir}/offsets"
    first = _rows(rebuild.offset_progress(spark, data, store, "g1"))
    rebuild.offset_progress(spark, data, store, "g2")
    stored = V.read_current(spark, store)
    assert sorted(r.group_id for r in stored.select("group_id").distinct().collect()) == ["g1", "g2"]
    assert _rows(rebuild.offset_progress(spark, data, store, "g1")) == first
    assert stored.count() == 2 * len(first)


def test_merge_rules_for_stored_values(spark, scratch_dir):
    # Made-up store entries and increments.
    root = f"{scratch_dir}/store"
    entries = spark.createDataFrame(
        [("a", None, "1.5e1"), ("b", None, "abc"), ("c", None, " 2 "), ("d", "x", "Infinity")], rebuild.STORE_SCHEMA
    )
    increments = spark.createDataFrame([("a", None, 1.0), ("b", None, 2.0), ("e", "y", 3.5)], "store_key string, field string, value double")
    nothing = spark.createDataFrame([], rebuild.LEDGER_SCHEMA)
    rebuild._merge_into_store(spark, root, (entries, nothing), nothing, increments)
    stored = {(r.store_key, r.field): r.value for r in rebuild._current_entries(spark, root).collect()}
    assert stored == {("a", None): "16.0", ("b", None): "abc", ("c", None): " 2 ", ("d", "x"): "Infinity", ("e", "y"): "3.5"}


def test_the_order_table_is_the_same_for_any_split(spark, data_root, scratch_dir):
    from creditflow.plans import order_table as OT
    from creditflow.sources import tables as TB

    data = f"{data_root}/odd"
    messages = TB.read_messages(spark, data)

    def lines():
        return TB.read_table(spark, data, TB.PROVINCE_LINES)

    whole = _rows(OT.order_table_upsert(spark, data, f"{scratch_dir}/whole", loads=1))
    root = f"{scratch_dir}/pieces"
    for rest in (2, 0, 1, 2):  # the last piece comes first, and once more
        OT.load_orders(spark, root, messages.where(F.xxhash64("msg_offset") % 3 == rest), lines)
        OT.load_orders(spark, root, messages.where(F.xxhash64("msg_offset") % 3 == -rest), lines)
    assert _rows(OT.read_orders(spark, root)) == whole
    day = whole[0][-1]
    one_day = OT.read_orders(spark, root, days=[day])
    assert _rows(one_day) == [r for r in whole if r[-1] == day]
    assert all(f"_part={day}" in path for path in one_day.inputFiles())
