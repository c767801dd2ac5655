"""Cluster accounts into segments by usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.sources.scratch import materialize

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def build_account_features(movements: DataFrame) -> DataFrame:
    """Compute each account's movement count, mean absolute amount and share of debits."""
    return movements.groupBy("account").agg(
        F.count("*").alias("movements"),
        F.avg(F.abs("movement")).alias("mean_size"),
        F.avg((F.col("movement") < 0).cast("int")).alias("debit_share"),
    )


def segment_accounts(movements: DataFrame, num_segments: int) -> DataFrame:
    """Return each account's features and a `segment` from k-means on the standardised features."""
    features = materialize(build_account_features(movements))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    # Counts and amounts span orders of magnitude, so log-transform them before computing distances.
    log_features = {
        "log_movements": F.log("movements"),
        "log_size": F.log1p("mean_size"),
    }
    assembler = VectorAssembler(
        inputCols=[*log_features, "debit_share"], outputCol="point"
    )
    vectors = assembler.transform(features.withColumns(log_features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    standardised = scaler.fit(vectors).transform(vectors)
    kmeans = KMeans(k=num_segments, tol=1e-2, predictionCol="segment")
    models = [kmeans.setSeed(seed).fit(standardised) for seed in SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(standardised).select(*features.columns, "segment")
