import os

from quayside.plans import activity_model


def test_beats_majority_class_on_held_out_customers(spark, sf_dir, scratch):
    scores = activity_model.customer_activity_model(spark, sf_dir, output_dir=scratch).cache()
    dim_rows = spark.read.parquet(f"{sf_dir}/dim_customer.parquet").where("is_active IS NOT NULL").count()
    assert scores.count() == dim_rows
    metrics = activity_model.evaluate(scores)
    assert metrics["held_out"] > 0
    assert metrics["auc"] > 0.7
    assert metrics["accuracy"] >= metrics["majority_accuracy"] + 0.1
    assert os.path.isdir(os.path.join(scratch, "model", "stages"))
