"""Restating days with late lines: against SQL, against one run a day, and what a run leaves alone."""

import datetime as dt
import os
import random

import pytest

from quayside.plans import corrections
from quayside.sinks.state import MarkerStore
from tests.compare import assert_same_rows

D = dt.date
SCHEMA = "ds date, order_status string, total double, arrived_at timestamp_ntz"


@pytest.mark.parametrize("tables,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_matches_sql(spark, request, tables, con):
    df = corrections.incremental_late_corrections(spark, request.getfixturevalue(tables))
    assert_same_rows(df, request.getfixturevalue(con), corrections.INCREMENTAL_LATE_CORRECTIONS_SQL)


def made_up_lines(seed=1, count=200):
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        ds = D(2025, 6, 1) + dt.timedelta(draw.randrange(12))
        arrival = ds + dt.timedelta(draw.choice([1, 1, 1, 2, 9]))
        rows.append((ds, draw.choice(["new", "SHIPPED", None]), draw.choice([None, 1.25, 10.0, -3.5]), dt.datetime.combine(arrival, dt.time(draw.randrange(24)))))
    return rows


def replayed(rows):
    """One run for each arrival day, in plain Python."""
    published, history = {}, {}
    for day in sorted({r[3].date() for r in rows}):
        for ds in {r[0] for r in rows if r[3].date() == day}:
            seen = [r for r in rows if r[0] == ds and r[3].date() <= day]
            figures = {}
            for _, status, total, _ in seen:
                count, gross = figures.get(status, (0, None))
                figures[status] = (count + 1, gross if total is None else (gross or 0) + total)
            published[ds] = figures
            history.setdefault(ds, []).append((day, figures))
    return sorted((str((ds, status)), count, gross, history[ds][0][0], history[ds][-1][0], len(history[ds]), history[ds][0][1].get(status, (0,))[0])
                  for ds, figures in published.items() for status, (count, gross) in figures.items())


def report(spark, work):
    return sorted((str((r.ds, r.order_status)), *r[2:]) for r in corrections.changes(spark, work).collect())


@pytest.mark.parametrize("step", [1, 5, 400])
def test_any_number_of_runs_at_once_gives_the_daily_result(spark, scratch, step):
    rows = made_up_lines()
    lines = spark.createDataFrame(rows, SCHEMA)
    days = sorted({r[3].date() for r in rows})
    for until in [*days[step - 1 :: step], None]:
        corrections.publish_arrivals(lines, scratch, until)
    assert report(spark, scratch) == replayed(rows)
    assert corrections.publish_arrivals(lines, scratch) is None


def files_by_day(folder):
    return {d: sorted((f, os.stat(f"{folder}/{d}/{f}").st_mtime_ns) for f in os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if d.startswith("ds=")}


def test_a_run_replaces_only_days_with_new_lines(spark, scratch):
    at = lambda day: dt.datetime(2025, 6, day, 2)
    first = [(D(2025, 6, d), "new", 1.0, at(d + 1)) for d in (1, 2, 3)]
    corrections.publish_arrivals(spark.createDataFrame(first, SCHEMA), scratch)
    before = files_by_day(f"{scratch}/days")
    late = [*first, (D(2025, 6, 2), "late", 5.0, at(9)), (D(2025, 6, 8), "new", 1.0, at(9))]
    assert corrections.publish_arrivals(spark.createDataFrame(late, SCHEMA), scratch) == D(2025, 6, 9)
    after = files_by_day(f"{scratch}/days")
    assert {d for d in after if after[d] != before.get(d)} == {"ds=2025-06-02", "ds=2025-06-08"}
    assert [r[5:] for r in report(spark, scratch)] == [(1, 1), (2, 0), (2, 1), (1, 1), (1, 1)]


def test_a_run_stopped_before_its_state_is_saved_can_be_repeated(spark, scratch, monkeypatch):
    rows = made_up_lines(2)
    lines = spark.createDataFrame(rows, SCHEMA)
    corrections.publish_arrivals(lines, scratch, D(2025, 6, 6))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MarkerStore, "save", stop)
        corrections.publish_arrivals(lines, scratch, D(2025, 6, 10))
    corrections.publish_arrivals(lines, scratch)
    assert report(spark, scratch) == replayed(rows)
