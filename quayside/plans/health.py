"""Country-year life-expectancy panel: header mapping, cleaning, checks, publishing.

The panel arrives as CSV files whose headers carry capitals, spaces and
punctuation.  Cleaning maps them to snake case and drops rows missing a
required value; validation rules then guard publication.  The panel is small
and of fixed size, but the jobs are written like the large ones: one pass to
aggregate and count rule violations, a gate on that small result, then the
write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import PANEL_STATUSES, is_one_of, outside, snake_case_mapping
from quayside.operators.quality import enforce, rule_counts
from quayside.session import new_work_dir
from quayside.sinks.files import write_parquet
from quayside.sources.files import read_csv, read_csv_header
from quayside.sources.schemas import LIFE_EXPECTANCY
from quayside.sources.tables import read_table

REQUIRED = ["country", "year", "status", "life_expectancy", "population"]
PANEL_RULES = ["invalid_life_expectancy", "invalid_years", "invalid_status"]


def panel_rules() -> dict:
    """Validation rules: true for a breaking row, NULL values break nothing."""
    return {"invalid_life_expectancy": outside("life_expectancy", 0, 120),
            "invalid_years": outside("year", 1800, 2100),
            "invalid_status": F.col("status").isNotNull() & ~is_one_of("status", PANEL_STATUSES)}


def header_table(spark: SparkSession, headers: list[str]) -> DataFrame:
    """(position, raw_header, clean_name) per header; raises if two headers collide."""
    return spark.createDataFrame(snake_case_mapping(headers), "position int, raw_header string, clean_name string")


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all panel CSV files under ``path`` as one typed table with snake-case columns.

    The header is mapped to snake case and each column gets its declared type.
    Every file's header must match (checked by the reader), and a value that
    does not parse fails the read.
    """
    headers = read_csv_header(spark, path)
    mapping = snake_case_mapping(headers)
    types = {f.name: f.dataType for f in LIFE_EXPECTANCY.fields}
    missing = [name for name in types if name not in {clean for _, _, clean in mapping}]
    if missing:
        raise ValueError(f"panel files lack columns {missing}")
    schema = T.StructType([T.StructField(raw, types.get(clean, T.StringType())) for _, raw, clean in mapping])
    return read_csv(spark, path, schema).toDF(*[clean for _, _, clean in mapping]).select(*types)


def clean_panel(panel: DataFrame) -> DataFrame:
    """Rows with country, year, status, life expectancy and population all present; values unchanged."""
    cond = F.lit(True)
    for name in REQUIRED:
        cond = cond & F.col(name).isNotNull()
    return panel.where(cond)


def raw_rule_counts(panel: DataFrame) -> DataFrame:
    """One row of rule-violation counts over the raw panel (0 when nothing breaks a rule)."""
    return rule_counts(panel, panel_rules())


def by_country(clean: DataFrame) -> DataFrame:
    """Mean life expectancy and summed population (over all years) per country."""
    return clean.groupBy("country").agg(F.avg("life_expectancy").alias("avg_life_expectancy"),
                                        F.sum("population").alias("total_population"))


def publish_by_country(clean: DataFrame, output_dir: str, staging_dir: str) -> DataFrame:
    """Validate the cleaned panel and publish per-country figures as ZSTD Parquet.

    One pass computes the per-country figures with per-country rule counts; the
    gate reads that staged result and fails, writing nothing, when no row is
    left or any rule is broken.
    """
    spark = clean.sparkSession
    staged = clean.groupBy("country").agg(
        F.avg("life_expectancy").alias("avg_life_expectancy"), F.sum("population").alias("total_population"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(cond).alias(name) for name, cond in panel_rules().items()])
    write_parquet(staged, staging_dir)
    staged = spark.read.parquet(staging_dir)
    counts = staged.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in PANEL_RULES]).first()
    enforce(counts, PANEL_RULES, row_count="rows")
    write_parquet(staged.select("country", "avg_life_expectancy", "total_population"), output_dir,
                  compression="zstd")
    return spark.read.parquet(output_dir)


def quarantine(panel: DataFrame) -> DataFrame:
    """Every row with at least one reason to be dropped or rejected, reasons in a fixed order."""
    reasons = [("missing_country", F.col("country").isNull()), ("missing_year", F.col("year").isNull()),
               ("missing_status", F.col("status").isNull()),
               ("missing_life_expectancy", F.col("life_expectancy").isNull()),
               ("missing_population", F.col("population").isNull()),
               ("life_expectancy_range", outside("life_expectancy", 0, 120)),
               ("year_range", outside("year", 1800, 2100)),
               ("status_value", F.col("status").isNotNull() & ~is_one_of("status", PANEL_STATUSES))]
    listed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons]), lambda r: r.isNotNull())
    return (panel.select("country", "year", "status", "life_expectancy", "population", listed.alias("reasons"))
            .where(F.size("reasons") > 0))


def status_year(clean: DataFrame) -> DataFrame:
    """Per (status, year): distinct countries, mean life expectancy, summed population."""
    return clean.groupBy("status", "year").agg(
        F.count_distinct("country").alias("countries"), F.avg("life_expectancy").alias("avg_life_expectancy"),
        F.sum("population").alias("total_population"))


# ---------------------------------------------------------------- runners

def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "life_expectancy")


def header_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw panel headers mapped to snake-case names; fails if two would collide."""
    return header_table(spark, _panel(spark, source_dir).columns)


def life_expectancy_clean_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    return clean_panel(read_panel_csv(spark, csv_path))


def life_expectancy_etl(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Raw panel CSV files to validated, published figures per country."""
    staging = f"{new_work_dir(spark, 'life_expectancy_etl')}/staging"
    return publish_by_country(life_expectancy_clean_from_csv(spark, csv_path), output_dir, staging)


def check_life_expectancy_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule-violation counts on the raw panel: life expectancy, year and status."""
    return raw_rule_counts(_panel(spark, source_dir))


def life_expectancy_by_country(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validated panel published as mean life expectancy and summed population per country."""
    work = new_work_dir(spark, "life_expectancy_by_country")
    return publish_by_country(clean_panel(_panel(spark, source_dir)), output_dir or f"{work}/out", f"{work}/staging")


def life_expectancy_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write quarantined rows and the remaining clean rows to separate folders; return the quarantine."""
    out = output_dir or new_work_dir(spark, "life_expectancy_quarantine")
    panel = _panel(spark, source_dir)
    held = quarantine(panel)
    write_parquet(held, f"{out}/quarantine")
    rules = panel_rules()
    passing = clean_panel(panel).where(~(rules["invalid_life_expectancy"] | rules["invalid_years"]
                                         | rules["invalid_status"]))
    write_parquet(passing, f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def life_expectancy_status_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries, mean life expectancy and total population per development status and year."""
    return status_year(clean_panel(_panel(spark, source_dir)))


# ------------------------------------------------------------ oracle SQL

_CLEAN_SQL = """(SELECT * FROM life_expectancy WHERE country IS NOT NULL AND year IS NOT NULL
    AND status IS NOT NULL AND life_expectancy IS NOT NULL AND population IS NOT NULL)"""

LIFE_EXPECTANCY_CLEAN_SQL = f"SELECT * FROM {_CLEAN_SQL}"

CHECK_LIFE_EXPECTANCY_RAW_SQL = """
SELECT COUNT(*) FILTER (WHERE life_expectancy < 0 OR life_expectancy > 120) AS invalid_life_expectancy,
       COUNT(*) FILTER (WHERE year < 1800 OR year > 2100) AS invalid_years,
       COUNT(*) FILTER (WHERE status NOT IN ('Developed', 'Developing')) AS invalid_status
FROM life_expectancy
"""

LIFE_EXPECTANCY_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT country, year, status, life_expectancy, population,
         list_filter([CASE WHEN country IS NULL THEN 'missing_country' END,
                      CASE WHEN year IS NULL THEN 'missing_year' END,
                      CASE WHEN status IS NULL THEN 'missing_status' END,
                      CASE WHEN life_expectancy IS NULL THEN 'missing_life_expectancy' END,
                      CASE WHEN population IS NULL THEN 'missing_population' END,
                      CASE WHEN life_expectancy < 0 OR life_expectancy > 120 THEN 'life_expectancy_range' END,
                      CASE WHEN year < 1800 OR year > 2100 THEN 'year_range' END,
                      CASE WHEN status NOT IN ('Developed', 'Developing') THEN 'status_value' END],
                     lambda r: r IS NOT NULL) AS reasons
  FROM life_expectancy)
WHERE len(reasons) > 0
"""

LIFE_EXPECTANCY_STATUS_YEAR_SQL = f"""
SELECT status, year, COUNT(DISTINCT country) AS countries, AVG(life_expectancy) AS avg_life_expectancy,
       SUM(population) AS total_population
FROM {_CLEAN_SQL} GROUP BY ALL
"""

LIFE_EXPECTANCY_BY_COUNTRY_SQL = f"""
SELECT country, AVG(life_expectancy) AS avg_life_expectancy, SUM(population) AS total_population
FROM {_CLEAN_SQL} GROUP BY country
"""
