import datetime as dt
import os

from pyspark.sql import functions as F
from quayside.sinks.named import write_named_files
from quayside.sources.schemas import ORDER_LINES


def _awkward_lines(spark):
    """Made-up lines whose text needs quoting: commas, quotes, newlines, padding, accents, NULL vs empty."""
    texts = ["plain", "a,b", 'say "hi"', "two\nlines", "  padded  ", "", None, "Zoë Łukasz", "00501"]
    rows = []
    for i, t in enumerate(texts):
        day = dt.date(2025, 1 + i % 2, 1 + i)
        rows.append((i, None if i == 3 else 10000 + i, t, t, t, f"ITM{i:03d}", t, 10.5 + i, None if i == 4 else 1.25 * i,
                     day, dt.datetime(2025, 1 + i % 2, 2 + i, 3, 4, 5, 123456)))
    return spark.createDataFrame(rows, ORDER_LINES)


def test_named_files_leave_other_names_alone(spark, scratch):
    rows = spark.createDataFrame([(3, "x"), (1, "x"), (2, "y")], "n int, name string")
    write_named_files(rows, F.col("name"), scratch, "parquet", order_by=["n"])
    before = os.stat(f"{scratch}/y.parquet").st_mtime_ns
    assert [r.n for r in spark.read.parquet(f"{scratch}/x.parquet").collect()] == [1, 3]
    assert write_named_files(rows.where("n = 3"), F.col("name"), scratch, "parquet") == ["x"]
    assert os.stat(f"{scratch}/y.parquet").st_mtime_ns == before and spark.read.parquet(f"{scratch}/*.parquet").count() == 2
