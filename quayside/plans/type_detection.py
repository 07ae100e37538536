"""Loading CSV exports that come without a schema.

The narrowest type of every value of every column is found in one aggregate over the
files, so a single misfit anywhere rules a type out, wherever it stands.  The files
are then read once more and stored as a table with the types found, which are known
only after the last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sinks.catalog import ensure_layer, replace_table
from quayside.sources.files import read_csv, read_csv_header

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPES = ["bigint", "double", "date", "timestamp", "string"]


def type_tests(value: Column) -> dict[str, Column]:
    """Whether a text reads as each type, narrowest type first."""
    return {
        "bigint": value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(NUMBER),
        "date": value.rlike(f"^{DAY}$") & value.try_cast("date").isNotNull(),
        "timestamp": value.rlike(rf"^{DAY}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?$") & value.try_cast("timestamp_ntz").isNotNull(),
    }


def narrowest_type(value: Column) -> Column:
    """Position in ``TYPES`` of the first type that a text reads as; NULL for NULL and empty text."""
    # Numbers and dates start with a sign, a point or a digit, which all sort between + and :.
    kind = F.when(~value.between("+", ":"), TYPES.index("string"))
    for name, fits in type_tests(value).items():
        kind = kind.when(fits, TYPES.index(name))
    return F.when(F.length(value) > 0, kind.otherwise(TYPES.index("string")))


def detect_types(texts: DataFrame) -> DataFrame:
    """One row per column of ``texts`` (all strings): column_name, position, detected_type, filled, missing.

    NULL and empty text are missing.  The type is the first that every filled value
    fits, else (and without filled values) string.
    """
    names = F.array(*[F.lit(name) for name in texts.columns])
    columns = texts.sparkSession.range(0, 1, 1, 1).select(F.posexplode(names).alias("at", "column_name"))
    cells = texts.select(F.posexplode(F.array(*[F.col(f"`{name}`") for name in texts.columns])).alias("at", "value"))
    counts = (cells.select("at", narrowest_type(F.col("value")).alias("type")).groupBy("at")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("type").alias("filled"), F.min("type").alias("least"), F.max("type").alias("most")))
    # Values of two types are texts, unless all are numbers: whole ones read as double, too.
    fits_all = (F.col("least") == F.col("most")) | (F.col("most") == TYPES.index("double"))
    kind = F.when(fits_all, F.get(F.array(*[F.lit(name) for name in TYPES]), F.col("most"))).otherwise("string")
    filled = F.coalesce("filled", F.lit(0))
    return columns.join(F.broadcast(counts), "at", "left").select(  # one row per column
        "column_name", (F.col("at") + 1).alias("position"), kind.alias("detected_type"), filled.alias("filled"),
        (F.coalesce("rows", F.lit(0)) - filled).alias("missing")).orderBy("position")


def load_untyped_csv(spark: SparkSession, csv_path: str, table: str, root: str, multiline: bool = False) -> DataFrame:
    """Store CSV files with a header as ``table`` under the types their values fit; return the types found.

    Values that hold line breaks need ``multiline``, which reads each file in one task.
    """
    header = read_csv_header(spark, csv_path)
    texts = read_csv(spark, csv_path, T.StructType([T.StructField(name, T.StringType()) for name in header]), multiline=multiline)
    report = detect_types(texts).collect()  # one row per column
    cast = {"timestamp": "timestamp_ntz"}
    typed = [F.col(f"`{r.column_name}`") if r.detected_type == "string" else
             F.nullif(F.col(f"`{r.column_name}`"), F.lit("")).cast(cast.get(r.detected_type, r.detected_type)).alias(r.column_name)
             for r in report]
    layer = table.split(".")[0]
    ensure_layer(spark, layer, f"{root}/{layer}")
    replace_table(texts.select(*typed), table, root)
    return spark.createDataFrame(report, "column_name string, position int, detected_type string, filled long, missing long")
