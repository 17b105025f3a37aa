"""K-means customer segmentation by transaction frequency and amount."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.money import sum_absolute
from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_settled
from payflow.models.holdout import Evaluation, report

_FEATURE_COLUMNS = ("log_count", "log_amount")
_MAX_INITIALIZATIONS = 5
# Accept a run if no cluster is empty and inertia is at most this share of the total sum of squares.
_TARGET_INERTIA_RATIO = 0.5


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Compute ln(1 + count) and ln(1 + mean absolute amount) of settled transactions per customer."""
    count = F.count("*")
    return (
        transactions.filter(is_settled() & all_not_null("customer_id", "amount"))
        .groupBy("customer_id")
        .agg(
            F.log(1 + count).alias("log_count"),
            F.log(1 + sum_absolute().cast("double") / count).alias("log_amount"),
        )
    )


@dataclass(frozen=True)
class Segments:
    """Cluster centres as (log_count, log_amount), indexed in ascending order of amount."""

    centres: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, count: int = 4) -> Segments:
        """Fit k-means, retrying with a new seed if it converges to a poor local optimum.

        With fewer distinct points than ``count``, each point becomes its own segment.
        """
        distinct_points = (
            features.select(*_FEATURE_COLUMNS).distinct().limit(count + 1).collect()
        )
        if len(distinct_points) <= count:
            return cls._numbered(distinct_points)
        total_ss = features.agg(
            F.count("*") * sum(F.var_pop(name) for name in _FEATURE_COLUMNS)
        ).first()[0]
        vectors = features.select(
            array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
        )
        attempts = []
        for seed in range(_MAX_INITIALIZATIONS):
            model = KMeans(k=count, seed=seed, maxIter=300, tol=1e-4).fit(vectors)
            empty_clusters = count - sum(
                size > 0 for size in model.summary.clusterSizes
            )
            inertia = model.summary.trainingCost
            attempts.append(((empty_clusters, inertia), model.clusterCenters()))
            if not empty_clusters and inertia <= _TARGET_INERTIA_RATIO * total_ss:
                break
        return cls._numbered(min(attempts, key=lambda attempt: attempt[0])[1])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Segments:
        """Load the cluster centres written by ``save``."""
        return cls(storage.read_json(spark, f"{folder}/centres.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the centres for assigning new customers. The folder must not already contain any."""
        storage.write_json_atomic(spark, f"{folder}/centres.json", self.centres)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest cluster centre."""
        distances = F.array(*map(_squared_distance, self.centres)).cast("array<double>")
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return features.withColumn("segment", nearest_index.cast("int"))

    @classmethod
    def _numbered(cls, centres: list) -> Segments:
        float_centres = ([float(value) for value in centre] for centre in centres)
        return cls(sorted(float_centres, key=lambda centre: centre[::-1]))


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(_FEATURE_COLUMNS, centre)
    )


def train_and_evaluate(
    transactions: DataFrame, folder: str, count: int = 4
) -> Evaluation:
    """Fit and save the cluster centres, then report each customer's features and segment."""
    spark = transactions.sparkSession
    features = storage.materialize(build_customer_features(transactions), "points")
    Segments.fit(features, count).save(spark, folder)
    assignments = Segments.load(spark, folder).assign(features)
    sizes = sorted(assignments.groupBy("segment").count().collect())
    return report(
        assignments, {"customers_per_segment": [size for _, size in sizes]}, folder
    )


def apply_saved(transactions: DataFrame, folder: str) -> DataFrame:
    """Return each customer's features and nearest segment from the saved model."""
    return Segments.load(transactions.sparkSession, folder).assign(
        build_customer_features(transactions)
    )
