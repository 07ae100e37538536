"""Types detected in CSV exports; the values are made up for the test."""

import glob

from quayside.plans.type_detection import detect_types, load_untyped_csv
from quayside.sinks.files import write_csv


def test_one_misfit_rules_a_type_out(spark, scratch):
    rows = [("1", "1", "1.5", "2025-01-31", "2025-01-31T01:02:03.000004", " ", None),
            ("-2", "9223372036854775808", "1E7", "2025-02-28", "2025-02-28 00:00:00", "1", ""),
            (None, "3", "7", "", None, "2", None)]
    names = ["whole", "too_long", "real", "day", "time", "blank", "none"]
    write_csv(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).repartition(2), f"{scratch}/csv")
    found = load_untyped_csv(spark, f"{scratch}/csv", "detected.odd_values", scratch)
    assert [tuple(r) for r in found.orderBy("position").collect()] == [
        ("whole", 1, "bigint", 2, 1), ("too_long", 2, "double", 3, 0), ("real", 3, "double", 3, 0), ("day", 4, "date", 2, 1),
        ("time", 5, "timestamp", 2, 1), ("blank", 6, "string", 3, 0), ("none", 7, "string", 0, 3)]
    stored = spark.table("detected.odd_values")
    assert [t for _, t in stored.dtypes] == ["bigint", "double", "double", "date", "timestamp_ntz", "string", "string"]
    assert stored.where("day is null").count() == 1 and stored.agg({"whole": "sum"}).first()[0] == -1


def test_large_exports_are_split_over_files(spark, scratch):
    write_csv(spark.range(1000).selectExpr("id", "'two\nlines' as text").coalesce(1), f"{scratch}/csv", rows_per_file=100)
    assert len(glob.glob(f"{scratch}/csv/*.csv")) == 10
    found = load_untyped_csv(spark, f"{scratch}/csv", "detected.split", scratch, multiline=True)
    assert [(r.detected_type, r.filled) for r in found.orderBy("position").collect()] == [("bigint", 1000), ("string", 1000)]


def test_columns_of_mixed_and_odd_texts(spark):
    columns = {"bigint": ["7", "-07", "9223372036854775807", "", None], "double": ["7", "+7", ".5", "7.", "-1e-3", "9223372036854775808"],
               "date": ["2025-01-31", "", "2024-02-29"], "timestamp": ["2025-01-31 00:00:00", "2025-01-31T23:59:59.5"]}
    texts = [["7", "2025-01-31"], ["2025-01-31", "2025-01-31 00:00:00"], ["2025-02-30"], ["7", "e"], ["-"], [":"], [" 7"], ["NaN"], ["é"], ["", None]]
    cases = [*columns.items(), *[("string", values) for values in texts]]
    rows = [tuple(values[i] if i < len(values) else None for _, values in cases) for i in range(6)]
    found = detect_types(spark.createDataFrame(rows, ", ".join(f"`c.{i}` string" for i in range(len(cases))))).collect()
    filled = [sum(bool(value) for value in values) for _, values in cases]
    assert [tuple(r) for r in found] == [(f"c.{i}", i + 1, kind, filled[i], 6 - filled[i]) for i, (kind, _) in enumerate(cases)]


def test_columns_of_an_empty_table_are_reported(spark):
    found = detect_types(spark.createDataFrame([], "a string, b string"))
    assert [tuple(r) for r in found.collect()] == [("a", 1, "string", 0, 0), ("b", 2, "string", 0, 0)]


def test_types_take_one_shuffle(spark):
    plan = detect_types(spark.createDataFrame([("1", "x")], "a string, b string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "rangepartitioning" not in plan
