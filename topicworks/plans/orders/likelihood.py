"""Logistic regression for the probability that an order is paid within the payment window."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.functions.clock import HOUR, period_index
from topicworks.plans.orders.matching import mark_paid
from topicworks.plans.orders.pricing import look_up_profile
from topicworks.plans.orders.records import METADATA_COLUMNS
from topicworks.sources.scratch import materialize
from topicworks.sources.topics import keyed

# Feature hashing keeps the model size fixed regardless of profile cardinality.
HASHED_FEATURES = 1 << 12


def order_features(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build point-in-time features for each order with a non-null key."""
    keyed_orders = keyed(orders).select(
        *METADATA_COLUMNS, "order_id", "amount", F.size("products").alias("units")
    )
    return (
        look_up_profile(keyed_orders, profiles)
        .withColumns(_feature_columns())
        .drop("profile_ts")
    )


def with_paid_label(features: DataFrame, paid_reports: DataFrame) -> DataFrame:
    """Add a `paid` label indicating whether the order was paid within the payment window."""
    return materialize(mark_paid(materialize(features), paid_reports))


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model on labelled orders."""
    hasher = FeatureHasher(
        inputCols=list(_feature_columns()),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    labelled = examples.select(
        *_feature_columns(), F.col("paid").cast("double").alias("label")
    )
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted `probability` of on-time payment."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(features).select(*features.columns, probability)


def _feature_columns() -> dict[str, Column]:
    return {
        "log_amount": F.log1p(F.greatest("amount", F.lit(0.0))),
        "log_units": F.log1p("units"),
        "utc_hour": F.pmod(period_index("msg_ts", HOUR), F.lit(24)).cast("string"),
        "profile": F.col("profile"),
        # Profiles with the same prefix tend to behave alike, which helps generalise to rare ones.
        "profile_family": F.lower(F.substring_index("profile", "_", 1)),
    }
