"""Account clustering by the distribution of post, like, repost and follow events."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.session import run_concurrently
from feedtally.sources.scratch import materialize
from feedtally.vocabulary import EVENT_TYPES

SHARE_COLUMNS = [f"{name}_share" for name in EVENT_TYPES]


def segment_authors(
    events: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Return each `author`'s share of every event type and their k-means `segment`.

    K-means is fitted on distinct feature vectors, weighted by author count. This gives the same
    objective with far fewer points, since most accounts have only a few events.
    """
    shares = materialize(
        events.where(F.col("event_type").isin(*EVENT_TYPES))
        .groupBy("author")
        .agg(
            *(
                (F.count_if(F.col("event_type") == event_type) / F.count("*")).alias(
                    share_col
                )
                for event_type, share_col in zip(
                    EVENT_TYPES, SHARE_COLUMNS, strict=True
                )
            )
        )
    )
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    weighted_points = materialize(shares.groupBy(SHARE_COLUMNS).count()).withColumn(
        "features", features
    )
    num_clusters = min(num_segments, weighted_points.count())
    if num_clusters < 2:
        return shares.withColumn("segment", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        # Random initialisation picks distinct points, so no cluster starts out empty.
        kmeans = KMeans(
            k=num_clusters, seed=seed, initMode="random", weightCol="count", tol=1e-3
        )
        return kmeans.setPredictionCol("segment").fit(weighted_points)

    best_model = min(
        run_concurrently(events.sparkSession, fit, range(num_restarts)),
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(shares.withColumn("features", features)).drop(
        "features"
    )
