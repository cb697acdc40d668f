"""Predict payment failures with logistic regression.

Features are limited to what is known when the attempt starts, since receipts and update times would leak the
label. Categorical features are hashed, so the model has a fixed size and handles unseen values.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import count_total, currency, payment_method, revenue_type
from farelake.records import has_status
from farelake.scratch import materialize_with_metric

FEATURES = [
    "method",
    "hour",
    "method_hour",
    "magnitude",
    "currency",
    "revenue_type",
    "franchise_id",
]
NUM_HASH_FEATURES = 1 << 14


def examples(payments: DataFrame) -> DataFrame:
    """Return each failed or successful attempt with its `failed` label and categorical features."""
    hour = F.hour("created_at").cast("string")
    return payments.filter(
        has_status("failed", "successful") & F.col("created_at").isNotNull()
    ).select(
        F.col("id").alias("payment_id"),
        "created_at",
        has_status("failed").alias("failed"),
        payment_method().alias("method"),
        hour.alias("hour"),
        F.concat_ws("@", payment_method(), hour).alias("method_hour"),
        F.floor(F.log10("amount")).cast("string").alias("magnitude"),
        currency().alias("currency"),
        revenue_type().alias("revenue_type"),
        "franchise_id",
    )


def train(train_df: DataFrame, path: str) -> None:
    """Fit and save a model on `examples` rows, falling back to a smoothed failure rate if a class is missing."""
    # Collapse identical examples into weighted rows so iteration cost does not grow with payment volume.
    weighted_examples, (num_attempts, num_failures) = materialize_with_metric(
        train_df.groupBy(*FEATURES, F.col("failed").cast("int").alias("label")).count(),
        F.array(count_total("count"), count_total(F.col("count") * F.col("label"))),
    )
    if 0 < num_failures < num_attempts:
        stages = [
            FeatureHasher(
                inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASH_FEATURES
            ),
            # Disable standardization so that rare categories are regularized most strongly.
            LogisticRegression(
                weightCol="count",
                regParam=10 / num_attempts,
                standardization=False,
                maxIter=40,
                tol=1e-4,
            ),
        ]
    else:
        rate = (num_failures + 1) / (num_attempts + 2)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({rate}) AS failure_probability FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(weighted_examples).save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add `failure_probability` to `examples` rows using the saved model."""
    scored = PipelineModel.load(path).transform(df)
    if "probability" in scored.columns:
        scored = scored.withColumn(
            "failure_probability", vector_to_array("probability")[1]
        )
    return scored.select(*df.columns, "failure_probability")
