"""The command-line runner finds every job and runs one end to end."""

from __future__ import annotations

import pytest

from quayside.__main__ import discover_jobs, main


def test_every_plan_runner_is_a_job():
    jobs = discover_jobs()
    for name in ["shop_top_segments", "orders_monthly_publish", "incremental_catch_up", "customer_activity_model",
                 "generate_customer_dimension_like", "warehouse_revenue_by_category", "life_expectancy_by_country"]:
        assert name in jobs
    assert "values_per_order" not in jobs  # a DataFrame transformation, not a job


def test_runs_share_their_progress_in_a_lasting_folder(spark, sf_dir, scratch):
    run = ["incremental_publish", sf_dir, "--set", f"work_dir={scratch}/work", "--output"]
    assert main([*run, f"{scratch}/first"]) == 0 and main([*run, f"{scratch}/second"]) == 0
    assert spark.read.parquet(f"{scratch}/first").count() > 0
    assert spark.read.parquet(f"{scratch}/second").count() == 0


def test_runs_a_job_and_writes_its_rows(spark, sf_dir, scratch):
    assert main(["shop_top_segments", sf_dir, "--output", f"{scratch}/top"]) == 0
    written = spark.read.parquet(f"{scratch}/top")
    assert written.columns == ["country", "segment", "gmv", "orders", "rank_in_country"]
    assert written.count() > 0


def test_streaming_jobs_go_on_where_the_last_run_stopped(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet")
    landing = f"{scratch}/landing"
    for job in ("feed_daily_status_counts", "feed_final_days"):
        assert job in discover_jobs()
    for number, part in enumerate(("arrived_at < '2025-07-01'", "arrived_at >= '2025-07-01' and arrived_at < '2025-08-01'")):
        lines.where(part).coalesce(1).write.mode("append").parquet(landing)
        for job in ("feed_daily_status_counts", "feed_final_days"):
            assert main([job, landing, "--set", f"work_dir={scratch}/{job}", "--output", f"{scratch}/{job}-{number}"]) == 0
    counts = spark.read.parquet(f"{scratch}/feed_daily_status_counts-1")
    assert counts.agg({"orders": "sum"}).first()[0] == lines.where("arrived_at < '2025-08-01'").count()
    first, second = (spark.read.parquet(f"{scratch}/feed_final_days-{n}") for n in (0, 1))
    assert first.count() > 20 and first.exceptAll(second).count() == 0 and second.select("ds").distinct().count() == second.count() > first.count()
