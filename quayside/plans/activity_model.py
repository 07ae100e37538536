"""A model predicting whether a dimension customer is active from profile attributes.

Recency (last order date, days since it) defines the label, so it is left
out of the features; the model sees segment, customer type, loyalty tier,
region, acquisition channel, credit limit, lifetime value, average order
value, order count and tenure.  Training is Spark ML (gradient-boosted trees),
distributed over the executors.  Customers are split into training and
held-out sets by a hash of their id, so the split does not depend on
partitioning and a customer stays on the same side between runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.calendar import as_date
from quayside.session import new_work_dir
from quayside.sources.tables import read_table

CATEGORIES = ["segment", "customer_type", "loyalty_tier", "region", "acquisition_channel"]
NUMBERS = ["credit_limit", "lifetime_value", "average_order_value", "total_orders", "tenure_days"]
HELD_OUT_BUCKETS = 5  # one bucket in five is held out


def activity_features(dim: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Profile features, the label and the train/test side of every customer with a known label."""
    return (dim.where(F.col("is_active").isNotNull())
            .select("customer_id", *CATEGORIES,
                    *[F.col(c).cast("double").alias(c) for c in NUMBERS if c != "tenure_days"],
                    F.datediff(F.lit(as_date(as_of)), F.col("acquisition_date")).cast("double").alias("tenure_days"),
                    F.col("is_active").cast("double").alias("label"),
                    F.when(F.pmod(F.xxhash64("customer_id"), F.lit(HELD_OUT_BUCKETS)) == 0, F.lit("test"))
                    .otherwise(F.lit("train")).alias("split")))


def activity_pipeline(seed: int = 7) -> Pipeline:
    indexed = [f"{c}_index" for c in CATEGORIES]
    encoded = [f"{c}_onehot" for c in CATEGORIES]
    imputed = [f"{c}_filled" for c in NUMBERS]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=NUMBERS, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed),
    ])


def train(features: DataFrame, seed: int = 7) -> PipelineModel:
    return activity_pipeline(seed).fit(features.where(F.col("split") == "train"))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """customer_id, split, is_active, probability_active, predicted_active for every customer."""
    return (model.transform(features)
            .select("customer_id", "split", (F.col("label") == 1.0).alias("is_active"),
                    vector_to_array("probability")[1].alias("probability_active"),
                    (F.col("prediction") == 1.0).alias("predicted_active")))


def evaluate(scores: DataFrame) -> dict:
    """Held-out accuracy, area under ROC and the accuracy of always predicting the majority class."""
    held = scores.where(F.col("split") == "test")
    row = held.agg(F.avg((F.col("is_active") == F.col("predicted_active")).cast("double")).alias("accuracy"),
                   F.avg(F.col("is_active").cast("double")).alias("active_rate"), F.count(F.lit(1)).alias("n")).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_active", labelCol="label").evaluate(
        held.select("probability_active", F.col("is_active").cast("double").alias("label")))
    return {"accuracy": row.accuracy, "auc": auc, "majority_accuracy": max(row.active_rate, 1 - row.active_rate),
            "held_out": row.n}


def customer_activity_model(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31",
                            output_dir: str | None = None) -> DataFrame:
    """Train on four fifths of the dimension, save the model, and score every customer with the saved model.

    The fitted pipeline (encoders, imputer medians and trees) is written under
    ``<output_dir>/model`` and read back, so the scores come from the same
    artifact a later scoring job would load.
    """
    out = output_dir or new_work_dir(spark, "customer_activity_model")
    features = activity_features(read_table(spark, source_dir, "dim_customer"), as_of).cache()
    train(features).write().overwrite().save(f"{out}/model")
    return score(PipelineModel.load(f"{out}/model"), features)
