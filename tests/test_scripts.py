"""Scripts of SQL over files: statements, bound parameters and stored results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import scripts
from quayside.plans.orders import gross_by_segment
from quayside.sinks.named import write_named_files

REPORT = """
-- A comment; with a semicolon in the middle
CREATE TEMPORARY VIEW dim AS SELECT * FROM parquet.`{tables}/dim_customer.parquet`;
SELECT f.ds, f.customer_id, d.segment, CAST(SUM(CAST(ROUND(f.total * 100) AS BIGINT)) / 100 AS DOUBLE) AS gross
FROM parquet.`{files}/orders_*.parquet` f JOIN dim d USING (customer_id)
WHERE f.ds BETWEEN :first AND :last GROUP BY ALL;
SELECT ';' AS mark, :first AS day
"""


def test_report_over_a_glob_equals_the_job(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet").where("ds between '2025-09-28' and '2025-10-20'")
    write_named_files(lines, F.concat(F.lit("orders_"), F.col("ds").cast("string")), f"{scratch}/files", "parquet")
    script = REPORT.format(tables=sf_dir, files=f"{scratch}/files")
    window = {"first": dt.date(2025, 10, 1), "last": dt.date(2025, 10, 15), "unused": 1}
    results = scripts.run_script(spark, script, f"{scratch}/results", window)
    assert [r.statement for r in results] == [2, 3]
    report, expected = spark.read.parquet(results[0].path), gross_by_segment(spark, sf_dir)
    assert report.exceptAll(expected).count() == 0 and expected.exceptAll(report).count() == 0 and report.count() > 50
    assert [tuple(r) for r in spark.read.parquet(results[1].path).collect()] == [(";", dt.date(2025, 10, 1))]
    found = {r.statement: (r.rows, r.gross) for r in scripts.summary(spark, results).collect()}
    assert found[2] == (report.count(), pytest.approx(report.agg(F.sum("gross")).first()[0])) and found[3] == (1, None)
    assert not spark.catalog.tableExists("dim")


def test_values_are_bound_not_pasted(spark, scratch):
    # A made-up value that would change the statement if it were pasted.
    value = "x' OR '1' = '1"
    results = scripts.run_script(spark, "SELECT id FROM range(5) WHERE CAST(id AS STRING) = :wanted;", scratch, {"wanted": value})
    assert spark.read.parquet(results[0].path).count() == 0


def test_a_failing_statement_keeps_earlier_results(spark, scratch):
    with pytest.raises(Exception, match="missing_table"):
        scripts.run_script(spark, "SELECT 1 AS n;\nSELECT * FROM missing_table;\n", scratch)
    assert spark.read.parquet(f"{scratch}/1").count() == 1


def test_summary_reads_only_the_amounts(spark, scratch):
    script = ("SELECT id, NULLIF(id, 1) * 1.5D AS gross FROM range(4);\nSELECT id FROM range(7) ORDER BY id DESC;\n"
              "SELECT id FROM range(3) WHERE id > 5;\nSELECT id AS gross FROM range(3) WHERE id > 5;\nVALUES (1, NULL), (1, 'a');\n")
    found = scripts.summary(spark, scripts.run_script(spark, script, scratch))
    assert [tuple(r) for r in found.collect()] == [(1, 4, 7.5), (2, 7, None), (3, 0, None), (4, 0, None), (5, 2, None)]
    assert dict(found.dtypes) == {"statement": "int", "rows": "bigint", "gross": "double"}
    assert {path.split("/")[-2] for path in found.inputFiles()} == {"1", "4"}
