import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import incremental as inc
from quayside.sinks.state import MarkerStore
from tests.compare import assert_same_rows

CASES = [
    (inc.incremental_detect, inc.INCREMENTAL_DETECT_SQL),
    (inc.incremental_publish, inc.INCREMENTAL_PUBLISH_SQL),
    (inc.incremental_restart, inc.INCREMENTAL_PUBLISH_SQL),
    (inc.incremental_catch_up, inc.INCREMENTAL_CATCH_UP_SQL),
    (inc.incremental_missed_late_rows, inc.INCREMENTAL_MISSED_LATE_ROWS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


D = dt.date


def _lines(spark, rows):
    """Made-up lines: (ds, status, total, arrival day, hour)."""
    data = [(i, d, s, t, dt.datetime.combine(a, dt.time(h))) for i, (d, s, t, a, h) in enumerate(rows)]
    return spark.createDataFrame(data, "order_id long, ds date, order_status string, total double, arrived_at timestamp_ntz")


def test_marker_store(spark, scratch):
    store = MarkerStore(spark, f"{scratch}/state")
    assert store.read() == D(2024, 1, 1)
    store.save(D(2025, 1, 2))
    store.save(D(2025, 1, 5))
    assert store.read() == D(2025, 1, 5)
    with open(f"{scratch}/meta.json", "w") as f:
        f.write('{"last_ds": "2025-10-31"}')
    assert MarkerStore(spark, scratch + "/meta.json").read() == D(2025, 10, 31)


def test_runs_noop_new_day_and_late_row(spark, scratch):
    store, out = MarkerStore(spark, f"{scratch}/state"), f"{scratch}/delta"
    assert inc.publish(_lines(spark, []), out, store) is None
    store.save(D(2025, 1, 1))
    first = _lines(spark, [(D(2025, 1, 1), "a", 1.0, D(2025, 1, 1), 1), (D(2025, 1, 2), "a", 2.0, D(2025, 1, 2), 1)])
    assert inc.publish(first, out, store) == D(2025, 1, 2)
    assert [(r.ds, r.orders) for r in spark.read.parquet(out).collect()] == [(D(2025, 1, 2), 1)]
    assert inc.publish(first, out, store) is None
    assert store.read() == D(2025, 1, 2)
    late = first.unionByName(_lines(spark, [(D(2025, 1, 2), "b", 5.0, D(2025, 1, 9), 1)]))
    assert inc.publish(late, out, store) is None


def test_catch_up_equals_replayed_runs(spark, scratch):
    rows = [(D(2025, 6, 1), "a", 1.0, D(2025, 6, 2), 1), (D(2025, 6, 1), "b", None, D(2025, 6, 2), 3),
            (D(2025, 6, 2), "a", 2.0, D(2025, 6, 3), 1), (D(2025, 6, 1), "a", 4.0, D(2025, 6, 5), 2),
            (D(2025, 6, 4), None, 8.0, D(2025, 6, 5), 1), (D(2025, 6, 3), "a", 16.0, D(2025, 6, 5), 9),
            (D(2025, 6, 6), "a", -1.0, D(2025, 6, 7), 1), (D(2025, 6, 5), "a", 32.0, D(2025, 6, 9), 1)]
    lines = _lines(spark, rows)
    store = MarkerStore(spark, f"{scratch}/state")
    store.save(D(2025, 5, 31))
    replayed = []
    for day in sorted({r[3] for r in rows}):
        visible = lines.where(F.to_date("arrived_at") <= F.lit(day))
        out = f"{scratch}/delta-{day}"
        if inc.publish(visible, out, store) is not None:
            replayed += [(day, r.ds, r.order_status, r.orders, r.gross) for r in spark.read.parquet(out).collect()]
    got = [(r.run_day, r.ds, r.order_status, r.orders, r.gross) for r in inc.catch_up(lines).collect()]
    key = lambda t: (t[0], t[1], t[2] or "")
    assert sorted(got, key=key) == sorted(replayed, key=key)
    missed = sum(r.lines for r in inc.missed_late_rows(lines).collect())
    assert missed + sum(t[3] for t in got) == len(rows)


def test_catch_up_keeps_each_run_delta_under_its_run_day(spark, sf_dir, scratch):
    import os
    result = inc.incremental_catch_up(spark, sf_dir, work_dir=scratch).cache()
    run_days = sorted(r[0] for r in result.select("run_day").distinct().collect())
    folders = sorted(d for d in os.listdir(f"{scratch}/deltas") if d.startswith("run_day="))
    assert folders == [f"run_day={d.isoformat()}" for d in run_days]
    newest = spark.read.parquet(f"{sf_dir}/order_lines.parquet").agg(F.max("ds")).first()[0]
    assert MarkerStore(spark, f"{scratch}/state").read() == newest
