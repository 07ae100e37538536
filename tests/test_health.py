import os

import pytest

from quayside.functions.columns import snake_case, snake_case_mapping
from quayside.operators.quality import QualityGateError
from quayside.plans import health
from quayside.sinks.files import write_csv
from quayside.sources.schemas import LIFE_EXPECTANCY, LIFE_EXPECTANCY_RAW_HEADERS
from tests.compare import assert_same_rows

CASES = [
    (health.check_life_expectancy_raw, health.CHECK_LIFE_EXPECTANCY_RAW_SQL),
    (health.life_expectancy_quarantine, health.LIFE_EXPECTANCY_QUARANTINE_SQL),
    (health.life_expectancy_status_year, health.LIFE_EXPECTANCY_STATUS_YEAR_SQL),
    (health.life_expectancy_by_country, health.LIFE_EXPECTANCY_BY_COUNTRY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_header_names():
    assert snake_case("HIV/AIDS") == "hiv_aids"
    assert snake_case("thinness  1-19 years") == "thinness_1_19_years"
    assert snake_case(" under-five deaths ") == "under_five_deaths"
    assert [c for _, _, c in snake_case_mapping(LIFE_EXPECTANCY_RAW_HEADERS)] == LIFE_EXPECTANCY.fieldNames()
    with pytest.raises(ValueError):
        snake_case_mapping(["Life expectancy", "life-expectancy"])


def test_header_mapping_of_table(spark, sf_dir):
    rows = health.header_mapping(spark, sf_dir).collect()
    assert [r.position for r in rows] == list(range(1, 23))
    assert [r.clean_name for r in rows] == LIFE_EXPECTANCY.fieldNames()


def test_csv_files_read_as_one_clean_table(spark, sf_dir, duck, scratch):
    panel = spark.read.parquet(f"{sf_dir}/life_expectancy.parquet")
    write_csv(panel.toDF(*LIFE_EXPECTANCY_RAW_HEADERS).repartition(3), f"{scratch}/csv")
    got = health.life_expectancy_clean_from_csv(spark, f"{scratch}/csv/*.csv")
    assert_same_rows(got, duck, health.LIFE_EXPECTANCY_CLEAN_SQL)


def test_files_disagreeing_on_columns_fail(spark, sf_dir, scratch):
    panel = spark.read.parquet(f"{sf_dir}/life_expectancy.parquet").limit(20)
    write_csv(panel.toDF(*LIFE_EXPECTANCY_RAW_HEADERS), f"{scratch}/csv/a")
    swapped = LIFE_EXPECTANCY_RAW_HEADERS[:]
    swapped[4], swapped[6] = swapped[6], swapped[4]
    write_csv(panel.toDF(*swapped), f"{scratch}/csv/b")
    with pytest.raises(Exception):
        health.life_expectancy_clean_from_csv(spark, f"{scratch}/csv/*/*.csv").collect()


def _panel_rows(spark, rows):
    base = {f.name: None for f in LIFE_EXPECTANCY.fields}
    data = [dict(base, **r) for r in rows]
    return spark.createDataFrame(data, LIFE_EXPECTANCY)


def test_gate_bounds_and_failures(spark, scratch):
    ok = [{"country": "A", "year": 1800, "status": "Developed", "life_expectancy": 0.0, "population": 1.0},
          {"country": "A", "year": 2100, "status": "Developing", "life_expectancy": 120.0, "population": 2.0}]
    out = health.publish_by_country(_panel_rows(spark, ok), f"{scratch}/out", f"{scratch}/s1").collect()
    assert [(r.country, r.avg_life_expectancy, r.total_population) for r in out] == [("A", 60.0, 3.0)]
    for bad in ({"life_expectancy": 120.1}, {"year": 1799}, {"status": "developed"}):
        rows = [dict(ok[0], **bad)]
        with pytest.raises(QualityGateError):
            health.publish_by_country(_panel_rows(spark, rows), f"{scratch}/out2", f"{scratch}/s-{len(bad)}")
        assert not os.path.exists(f"{scratch}/out2")
    with pytest.raises(QualityGateError):
        health.publish_by_country(_panel_rows(spark, ok).limit(0), f"{scratch}/out3", f"{scratch}/s3")
