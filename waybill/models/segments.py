"""Segment suppliers by their order and delay patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.aggregates import total, weighted_delay_days
from waybill.functions.frames import union_all
from waybill.session import cached, run_in_parallel
from waybill.sources.scratch import snapshot_with_count

_FEATURES = ("log_orders", "delays_per_order", "delay_days")


def segment_suppliers(
    orders: DataFrame,
    delays: DataFrame,
    n_segments: int = 4,
    min_orders: int = 10,
    n_init: int = 3,
) -> DataFrame:
    """Cluster the suppliers in the order and delay facts by volume, delay frequency and delay length.

    The three features are standardised and clustered with k-means. Because k-means can converge to a poor local
    optimum, ``n_init`` initialisations run in parallel and the model with the lowest training cost is kept.
    """
    profiles, n_suppliers = snapshot_with_count(
        union_all([orders, delays])
        .groupBy("supplier_id")
        .agg(
            F.sum("total_orders").alias("orders"),
            total("delayed_orders").alias("delays"),
            F.coalesce(weighted_delay_days(), F.lit(0.0)).alias("delay_days"),
        )
        .filter(F.col("orders") >= min_orders)
        .selectExpr(
            "supplier_id",
            "ln(orders) AS log_orders",
            "delays / orders AS delays_per_order",
            "delay_days",
        )
    )
    if not n_suppliers:
        return profiles.withColumn("segment", F.lit(0))

    feature_stats = profiles.select(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES)
    ).first()
    standardised = (
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    )
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    with cached(points):
        estimators = {
            seed: KMeans(k=n_segments, seed=seed, maxIter=100, tol=5e-3)
            for seed in range(n_init)
        }
        models = run_in_parallel(
            points.sparkSession,
            {
                seed: partial(estimator.fit, points)
                for seed, estimator in estimators.items()
            },
        )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("segment").transform(points).drop("features")
