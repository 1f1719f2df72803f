"""Predict which SKUs will run low on stock in the coming week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.models.common import fit_logistic
from waybill.operators.silver import is_type
from waybill.schemas import INVENTORY_LOW, ORDER_CREATED, ORDER_DELAYED
from waybill.sources.scratch import snapshot


def predict_low_stock(
    events: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the probability of an alert within ``horizon``, and the outcome, for each SKU seen before ``cutoff``.

    A logistic regression is trained as of ``cutoff - horizon``, where labels are already known: features come
    from each SKU's history up to then, and the label is whether an alert followed before ``cutoff``. Training
    and scoring features are computed in a single pass over the events.
    """
    sku_features = snapshot(
        events.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            _features_and_label_as_of(cutoff - horizon, horizon).alias("earlier"),
            _features_and_label_as_of(cutoff, horizon).alias("now"),
        )
    )
    examples = sku_features.select("earlier.*").filter("known")
    probability = fit_logistic(
        examples, examples.drop("known", "had_alert").columns, "had_alert"
    )
    current_features = sku_features.select("sku", "now.*").filter("known")
    return current_features.select(
        "sku", probability.alias("alert_probability"), "had_alert"
    )


def _features_and_label_as_of(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate a SKU's events before ``as_of`` into features, labelled by any alert in the next ``horizon``."""
    event_time = F.col("timestamp")
    is_before = event_time < as_of
    is_alert = is_type(INVENTORY_LOW)
    feature_conditions = {
        "alerts": is_alert,
        "recent_alerts": is_alert & (event_time >= as_of - horizon),
        "last_day_alerts": is_alert & (event_time >= as_of - timedelta(days=1)),
        "orders": is_type(ORDER_CREATED),
        "delays": is_type(ORDER_DELAYED),
    }
    return F.struct(
        *(
            F.log1p(F.count_if(is_before & condition)).alias(name)
            for name, condition in feature_conditions.items()
        ),
        F.bool_or(is_before).alias("known"),
        F.bool_or(is_alert & ~is_before & (event_time < as_of + horizon)).alias(
            "had_alert"
        ),
    )
