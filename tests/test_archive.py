"""The archive holds every message once, as delivered, whatever the batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditflow.operators import metrics as M
from creditflow.operators import orders as O
from creditflow.sources import tables as TB
from creditflow.sources.messages import ENVELOPE_SCHEMA
from creditflow.streaming.archive import ArchiveWriter, read_archive, read_consumed_ranges, start_archive_stream
from creditflow.streaming.source import landing_stream


def _rows(spark, offsets, day=1, partition=0, value="x"):
    at = dt.datetime(2026, 5, day, 12, tzinfo=dt.UTC)
    return spark.createDataFrame([("t", partition, k, at, None, value) for k in offsets], ENVELOPE_SCHEMA)


def _ranges(spark, root):
    return sorted(tuple(r)[1:] for r in read_consumed_ranges(spark, root).collect())


def test_gaps_close_and_copies_count(spark, scratch_dir):
    add = ArchiveWriter(spark, scratch_dir)
    for _ in range(2):  # the second time as after a stop between the commit and the stream's own note
        add(_rows(spark, [5, 6, 6, 9]), 0)
    assert _ranges(spark, scratch_dir) == [(0, 5, 6, 1), (0, 9, 9, 0)]
    late = _rows(spark, [7, 8, 5], day=3).unionByName(_rows(spark, [1], partition=1, value=""))
    for _ in range(2):
        add(late, 1)
    assert _ranges(spark, scratch_dir) == [(0, 5, 9, 2), (1, 1, 1, 0)]
    found = sorted((r.msg_partition, r.msg_offset, r.arrival_day, r.value) for r in read_archive(spark, scratch_dir).collect())
    assert found == [
        (0, 5, "20260501", "x"), (0, 6, "20260501", "x"), (0, 7, "20260503", "x"), (0, 8, "20260503", "x"),
        (0, 9, "20260501", "x"), (1, 1, "20260501", ""),
    ]
    assert read_archive(spark, scratch_dir, ["20260503"]).count() == 2
    add(_rows(spark, [6, 6]), 2)  # nothing but copies
    assert _ranges(spark, scratch_dir)[0] == (0, 5, 9, 4) and read_archive(spark, scratch_dir).count() == 6


def test_many_batches_stay_in_few_folders(spark, scratch_dir):
    add = ArchiveWriter(spark, scratch_dir)
    for batch in range(17):
        add(_rows(spark, [batch]), batch)
    folders = add.tables.current().tables["arrival_day=20260501"]
    assert len(folders) < 9 and read_archive(spark, scratch_dir).count() == 17
    assert _ranges(spark, scratch_dir) == [(0, 0, 16, 0)]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_archive_stands_in_for_the_topic(spark, data_root, scratch_dir, data):
    messages = TB.read_table(spark, f"{data_root}/{data}", TB.MESSAGES).select(*ENVELOPE_SCHEMA.names)
    messages.repartition(3).write.parquet(f"{scratch_dir}/landing")
    source = landing_stream(spark, f"{scratch_dir}/landing", 1)
    start_archive_stream(source, f"{scratch_dir}/archive", available_now=True).awaitTermination()
    archive = read_archive(spark, f"{scratch_dir}/archive")
    expected = messages.dropDuplicates(["topic", "msg_partition", "msg_offset"])
    assert archive.drop("arrival_day").exceptAll(expected).isEmpty() and archive.count() == expected.count()
    kpis = [sorted(map(tuple, M.daily_kpis(O.order_table(log)).collect())) for log in (archive, messages)]
    assert kpis[0] == kpis[1]
    total = read_consumed_ranges(spark, f"{scratch_dir}/archive").agg(F.sum("redeliveries")).first()[0]
    assert total == messages.count() - expected.count()
