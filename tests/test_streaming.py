"""Streaming jobs over a small arrival feed built here, with stops and restarts.

Each feed is landed in arrival order, a few files at a time, and the job is
restarted between landings; the final tables must equal the batch results.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from quayside.plans.orders import customer_daily, daily_status_totals
from quayside.sources.schemas import ORDER_LINES
from quayside.streaming import orders as streams
from quayside.streaming.sources import order_line_stream

D = dt.date
T = dt.datetime


def line(order_id, item, customer, status, price, total, ds, arrived):
    return (order_id, customer, "name", "Premium", status, item, f"item {item}", price, total, ds, arrived)


# Made-up order lines in three arrival waves.  Odd rows: a NULL status, a NULL
# total, a NULL customer, an exact copy, and a line arriving ten days late.
WAVES = [
    [line(1, "A", 7, "shipped", 10.0, 10.0, D(2025, 6, 1), T(2025, 6, 2, 1, 5)),
     line(1, "B", 7, "shipped", 20.0, 30.0, D(2025, 6, 1), T(2025, 6, 2, 1, 5)),
     line(2, "A", None, None, 10.0, None, D(2025, 6, 1), T(2025, 6, 2, 2, 59, 59, 999999)),
     line(2, "A", None, None, 10.0, None, D(2025, 6, 1), T(2025, 6, 2, 2, 59, 59, 999999))],
    [line(3, "C", 8, "pending", 5.5, 5.5, D(2025, 6, 2), T(2025, 6, 3, 0, 0)),
     line(4, "A", 7, "SHIPPED", 10.0, 10.0, D(2025, 6, 3), T(2025, 6, 4, 3, 0))],
    [line(5, "B", 8, "pending", 20.0, -20.0, D(2025, 6, 1), T(2025, 6, 11, 4, 0)),
     line(6, "C", 9, "pending", 5.5, 5.5, D(2025, 6, 2), T(2025, 6, 4, 23, 59, 59)),
     line(7, "D", 9, "new", 1.25, 1.25, D(2025, 6, 2), T(2025, 6, 5, 0, 0))],
]


def all_lines(spark):
    return spark.createDataFrame([r for wave in WAVES for r in wave], ORDER_LINES)


def replay(spark, folder, start_and_wait):
    """Land each wave, then (re)start the job on the landing folder until it has caught up."""
    landing = os.path.join(folder, "landing")
    for wave in WAVES:
        spark.createDataFrame(wave, ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
        start_and_wait(order_line_stream(spark, landing))


def rows(df, order):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in (r[c] for c in order)))


def run_update(spark, folder, build, table):
    def start_and_wait(stream):
        query = streams.start_update_query(build(stream), table, os.path.join(folder, "checkpoint"))
        streams.await_caught_up(query)
    replay(spark, folder, start_and_wait)
    return table.current(spark)


def test_daily_status_counts_equal_batch_after_restarts(spark, scratch):
    table = streams.daily_status_table(os.path.join(scratch, "table"))
    result = run_update(spark, scratch, streams.daily_status_counts, table)
    expected = daily_status_totals(all_lines(spark))
    keys = ["ds", "order_status"]
    assert rows(result, keys) == rows(expected.select(*result.columns), keys)
    # The ten-day-late line updated its own day, June 1, status pending.
    late = result.where((F.col("ds") == D(2025, 6, 1)) & (F.col("order_status") == "pending")).first()
    assert (late.orders, late.gross) == (1, -20.0)
    nulls = result.where(F.col("order_status").isNull()).first()
    assert (nulls.orders, nulls.gross) == (2, None)


def test_restart_without_new_files_changes_nothing(spark, scratch):
    table = streams.daily_status_table(os.path.join(scratch, "table"))
    before = rows(run_update(spark, scratch, streams.daily_status_counts, table), ["ds", "order_status"])
    batches = table.updates(spark).select("batch_id").distinct().count()
    query = streams.start_update_query(streams.daily_status_counts(
        order_line_stream(spark, os.path.join(scratch, "landing"))), table, os.path.join(scratch, "checkpoint"))
    streams.await_caught_up(query)
    assert table.updates(spark).select("batch_id").distinct().count() == batches
    assert rows(table.current(spark), ["ds", "order_status"]) == before


def test_a_replayed_batch_replaces_its_first_attempt(spark, scratch):
    table = streams.daily_status_table(os.path.join(scratch, "table"))
    first = spark.createDataFrame([(D(2025, 6, 1), "shipped", 2, 30.0)], streams.DAILY_STATUS)
    table.write_batch(first, 0)
    second = spark.createDataFrame([(D(2025, 6, 1), "shipped", 3, 40.0), (D(2025, 6, 2), None, 1, None)],
                                   streams.DAILY_STATUS)
    table.write_batch(second, 1)
    table.write_batch(second, 1)  # the same batch again, as after a crash before its commit
    result = rows(table.current(spark), ["ds", "order_status"])
    assert [tuple(r) for r in result] == [(D(2025, 6, 1), "shipped", 3, 40.0), (D(2025, 6, 2), None, 1, None)]
    assert table.updates(spark).count() == 3


def test_customer_features_equal_batch_and_are_laid_out_by_day(spark, scratch):
    table = streams.customer_day_table(os.path.join(scratch, "table"))
    result = run_update(spark, scratch, streams.customer_day_features, table)
    expected = customer_daily(all_lines(spark)).select(*result.columns)
    assert rows(result, ["customer_id", "ds"]) == rows(expected, ["customer_id", "ds"])
    assert sorted(d for d in os.listdir(table.path) if d.startswith("ds=")) == [
        "ds=2025-06-01", "ds=2025-06-02", "ds=2025-06-03"]


def test_a_batch_writes_one_file_into_each_day_folder(spark, scratch):
    landing = os.path.join(scratch, "landing")
    made_up = [line(i, "a", i, "shipped", 1.0, 1.0, D(2025, 6, 1 + i % 3), T(2025, 6, 4, 1)) for i in range(60)]
    spark.createDataFrame(made_up, ORDER_LINES).write.parquet(landing)
    table = streams.customer_day_table(os.path.join(scratch, "table"))
    streams.await_caught_up(streams.start_update_query(streams.customer_day_features(order_line_stream(spark, landing)), table,
                                                       os.path.join(scratch, "checkpoint")))
    files = [os.path.dirname(f) for f in table.updates(spark).inputFiles()]
    assert len(files) == len(set(files)) == 3 and table.current(spark).count() == 60


def test_arrival_hourly_windows_align_to_wall_clock_hours(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # a zone half an hour off whole hours
    try:
        table = streams.arrival_hourly_table(os.path.join(scratch, "table"))
        result = rows(run_update(spark, scratch, streams.arrival_hourly, table), ["window_start"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = [(r.window_start, r.window_end, r.lines, r.revenue) for r in result]
    hour = dt.timedelta(hours=1)
    assert got == [
        (T(2025, 6, 2, 1), T(2025, 6, 2, 1) + hour, 2, 30.0),
        (T(2025, 6, 2, 2), T(2025, 6, 2, 2) + hour, 2, 20.0),
        (T(2025, 6, 3, 0), T(2025, 6, 3, 0) + hour, 1, 5.5),
        (T(2025, 6, 4, 3), T(2025, 6, 4, 3) + hour, 1, 10.0),
        (T(2025, 6, 4, 23), T(2025, 6, 5, 0), 1, 5.5),
        (T(2025, 6, 5, 0), T(2025, 6, 5, 1), 1, 1.25),
        (T(2025, 6, 11, 4), T(2025, 6, 11, 5), 1, 20.0),
    ]
    assert sum(g[2] for g in got) == sum(len(w) for w in WAVES)


def test_late_cutoff_counts_accept_only_lines_before_the_cutoff(spark, scratch):
    table = streams.late_cutoff_table(os.path.join(scratch, "table"))
    run_update(spark, scratch, streams.late_cutoff_counts, table)
    result = streams.read_late_cutoff_counts(spark, table)
    got = [tuple(r) for r in rows(result, ["ds"])]
    # June 2: a line at 23:59:59 on June 4 counts, one at midnight starting June 5 is dropped.
    assert got == [(D(2025, 6, 1), 4, 50.0, 1), (D(2025, 6, 2), 2, 11.0, 1), (D(2025, 6, 3), 1, 10.0, 0)]


def test_dedup_emits_each_distinct_line_once_across_restarts(spark, scratch):
    out = os.path.join(scratch, "table")

    def start_and_wait(stream):
        streams.await_caught_up(streams.start_distinct_query(stream, out, os.path.join(scratch, "checkpoint")))

    replay(spark, scratch, start_and_wait)
    # A copy of the newest emitted line arrives in a later run; the restored state knows it.
    landing = os.path.join(scratch, "landing")
    spark.createDataFrame([WAVES[2][0]], ORDER_LINES).write.mode("append").parquet(landing)
    start_and_wait(order_line_stream(spark, landing))
    result = streams.read_distinct_lines(spark, out)
    expected = all_lines(spark).distinct().select(*result.columns)
    assert result.count() == 8
    assert any(d.startswith("batch=") for d in os.listdir(out))
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_dedup_writes_one_file_per_arrival_day_and_batch(spark, scratch):
    """Made-up lines of five arrival days and of none; the second landing repeats half of the first."""
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("landing", "table", "checkpoint"))

    def catch_up():
        streams.await_caught_up(streams.start_distinct_query(order_line_stream(spark, landing), out, checkpoint))

    def land(numbers):
        lines = [line(n, "A", None, "new", 1.5, None, D(2025, 6, 1), T(2025, 6, n % 6, 12) if n % 6 else None) for n in numbers]
        spark.createDataFrame(lines, ORDER_LINES).write.mode("append").parquet(landing)
        catch_up()

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        land(range(600))
        land(range(300, 900))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for batch in (0, 1):
        assert len(glob.glob(f"{out}/batch={batch}/arrival_day=*")) == len(glob.glob(f"{out}/batch={batch}/*/*.parquet")) == 6
    for name in ("1", ".1.crc"):  # as if the last run had stopped before it could note its end
        os.remove(os.path.join(checkpoint, "commits", name))
    catch_up()
    assert sorted(r.order_id for r in streams.read_distinct_lines(spark, out).collect()) == list(range(900))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time_round_trips_the_wall_clock(spark, zone):
    from quayside.functions.columns import event_time, wall_clock
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(T(2025, 3, 9, 2, 30),), (T(2025, 11, 2, 1, 30),)], "t timestamp_ntz")
        back = [r[0] for r in df.select(wall_clock(event_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert back == [T(2025, 3, 9, 2, 30), T(2025, 11, 2, 1, 30)]


def test_late_cutoff_day_is_final_once_its_cutoff_has_passed(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table = streams.late_cutoff_table(os.path.join(scratch, "table"))
    waves = [  # made-up lines for June 1 (cutoff: midnight starting June 4) and a later day
        [line(1, "A", 7, "shipped", 10.0, 10.0, D(2025, 6, 1), T(2025, 6, 1, 9, 0))],
        [line(2, "A", 7, "shipped", 20.0, 20.0, D(2025, 6, 1), T(2025, 6, 3, 23, 0)),
         line(3, "B", 8, "shipped", 5.0, 5.0, D(2025, 6, 4), T(2025, 6, 4, 1, 0))],
        [line(4, "C", 8, "shipped", 7.0, 7.0, D(2025, 6, 1), T(2025, 6, 4, 0, 0))],
        [line(5, "D", 9, "pending", 9.0, 9.0, D(2025, 6, 1), T(2025, 6, 20, 0, 0))],
    ]
    for wave in waves:
        spark.createDataFrame(wave, ORDER_LINES).write.mode("append").parquet(landing)
        streams.await_caught_up(streams.start_update_query(
            streams.late_cutoff_counts(order_line_stream(spark, landing)), table, os.path.join(scratch, "ckpt")))
    june_first = [tuple(r) for r in table.updates(spark).where(F.col("ds") == D(2025, 6, 1))
                  .orderBy("batch_id").select("batch_id", "lines", "revenue", "dropped").collect()]
    assert [r[1:] for r in june_first] == [(1, 10.0, 0), (2, 30.0, 0), (2, 30.0, 1), (2, 30.0, 2)]


def test_a_day_is_appended_once_after_its_cutoff(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    waves = [  # made-up lines; the cutoff of June 1 is midnight at the start of June 4
        ([line(1, "A", 7, "shipped", 10.0, 10.0, D(2025, 6, 1), T(2025, 6, 1, 9, 0))], []),
        ([line(2, "A", 7, "shipped", 20.0, 20.0, D(2025, 6, 1), T(2025, 6, 3, 23, 59, 59, 999999)),
          line(3, "B", 8, "shipped", 5.0, 5.0, D(2025, 6, 2), T(2025, 6, 3, 1, 0))], []),
        ([line(4, "C", 8, "shipped", 7.0, 7.0, D(2025, 6, 1), T(2025, 6, 4, 0, 0)),
          line(4, "C", 8, "shipped", 7.0, 7.0, D(2025, 6, 3), T(2025, 6, 4, 0, 0))], [(D(2025, 6, 1), 2, 30.0)]),
        ([line(5, "D", 9, "new", 1.5, 1.5, D(2025, 6, 3), T(2025, 6, 4, 0, 0))], [(D(2025, 6, 1), 2, 30.0)]),
        ([line(6, "D", 9, "new", 9.0, 9.0, D(2025, 6, 1), T(2025, 6, 20, 0, 0))],
         [(D(2025, 6, 1), 2, 30.0), (D(2025, 6, 2), 1, 5.0), (D(2025, 6, 3), 2, 8.5)]),
    ]
    for wave, final in waves:
        spark.createDataFrame(wave, ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
        streams.await_caught_up(streams.start_final_days_query(order_line_stream(spark, landing), out, os.path.join(scratch, "ckpt")))
        assert sorted(tuple(r) for r in streams.read_final_days(spark, out).collect()) == final


@pytest.mark.parametrize("files", [1, 3])
def test_final_days_do_not_depend_on_batch_sizes(spark, scratch, files):
    landing, out, table = (os.path.join(scratch, x) for x in ("landing", "out", "table"))
    days = [D(2025, 6, 1) + dt.timedelta(i) for i in range(12)]
    feed = sorted((line(i, "A", i % 3, "new", 1.25 * (i % 7), 1.0, days[i % 12], dt.datetime.combine(days[i % 12], dt.time(i % 24)) + dt.timedelta(i % 5))
                   for i in range(240)), key=lambda r: r[-1])
    for start in range(0, 240, 40):
        spark.createDataFrame(feed[start : start + 40], ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
        if start in (80, 200):
            stream = order_line_stream(spark, landing, max_files_per_trigger=files)
            streams.await_caught_up(streams.start_final_days_query(stream, out, os.path.join(scratch, "a")))
    counts = streams.late_cutoff_table(table)
    streams.await_caught_up(streams.start_update_query(streams.late_cutoff_counts(order_line_stream(spark, landing)), counts, os.path.join(scratch, "b")))
    newest = max(r[-1] for r in feed)
    expected = [r[:3] for r in rows(counts.current(spark), ["ds"]) if dt.datetime.combine(r.ds + dt.timedelta(3), dt.time()) <= newest]
    assert [tuple(r) for r in rows(streams.read_final_days(spark, out), ["ds"])] == expected and len(expected) == 12


def test_lines_that_arrive_days_out_of_order_are_kept(spark, scratch):
    # Made-up lines: the second wave is days behind the first and repeats one of its lines.
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    new = line(1, "A", 7, "shipped", 10.0, 10.0, D(2025, 6, 5), T(2025, 6, 5, 9, 0))
    late = [line(2, "A", None, "shipped", 5.0, 5.0, D(2025, 6, 1), T(2025, 6, 1, 9, 0)),
            line(3, "A", 7, "shipped", 5.0, 5.0, D(2025, 6, 2), T(2025, 6, 2, 9, 30))]
    hourly = streams.arrival_hourly_table(os.path.join(scratch, "hourly"))
    for wave in ([new], [*late, late[0], new]):
        spark.createDataFrame(wave, ORDER_LINES).write.mode("append").parquet(landing)
        streams.await_caught_up(streams.start_distinct_query(order_line_stream(spark, landing), out, os.path.join(scratch, "a")))
        streams.await_caught_up(streams.start_update_query(
            streams.arrival_hourly(order_line_stream(spark, landing)), hourly, os.path.join(scratch, "b")))
    assert sorted(r.order_id for r in streams.read_distinct_lines(spark, out).collect()) == [1, 2, 3]
    assert sum(r.lines for r in hourly.current(spark).collect()) == 5


def test_crash_after_writing_a_batch_replays_it_without_double_counting(spark, scratch):
    table = streams.daily_status_table(os.path.join(scratch, "table"))
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")

    def crash_after_writing(updates, batch_id):
        table.write_batch(updates, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after the write, before the batch was committed")

    for wave_number, wave in enumerate(WAVES):
        spark.createDataFrame(wave, ORDER_LINES).write.mode("append").parquet(landing)
        aggregate = streams.daily_status_counts(order_line_stream(spark, landing))
        if wave_number == 1:
            query = (aggregate.writeStream.outputMode("update").foreachBatch(crash_after_writing)
                     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
            with pytest.raises(Exception):
                streams.await_caught_up(query)
        streams.await_caught_up(streams.start_update_query(aggregate, table, checkpoint))
    expected = daily_status_totals(all_lines(spark))
    keys = ["ds", "order_status"]
    assert rows(table.current(spark), keys) == rows(expected.select(*table.schema.fieldNames()), keys)
