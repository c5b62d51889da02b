"""Purchase propensity scoring for recent visitors."""

from datetime import UTC, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import any_row, is_action, present
from shoptrail.functions.times import DAY, WEEK, micros, micros_between
from shoptrail.schema import Action
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize, measure

PREDICTION_CUTOFF = datetime(2025, 3, 31, tzinfo=UTC)


def predict_purchase_propensity(
    hits: DataFrame, cutoff: datetime = PREDICTION_CUTOFF, period: timedelta = 4 * WEEK
) -> DataFrame:
    """Predict next-period purchase probability for visitors in the ``period`` before ``cutoff``.

    A logistic regression is trained on the same task shifted back one period, so its labels are
    known by the cutoff. ``bought`` is the actual outcome and is never used to compute ``score``.
    """
    valid_hits = hits.filter(present("full_visitor_id", "hit_time"))
    history = valid_hits.filter(col("hit_time") < cutoff)
    training_cutoff = cutoff - period
    training_set = materialize(
        _with_label(
            _build_features(history, training_cutoff, period),
            history,
            training_cutoff,
            period,
        ).select("features", col("bought").cast("double").alias("label"))
    )
    counts = measure(
        training_set, visitors=count("*"), buyers=count_if(col("label") == 1)
    )
    inference_set = _build_features(history, cutoff, period)
    if 0 < counts.buyers < counts.visitors:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
            training_set
        )
        scored = model.transform(inference_set).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        base_rate = (counts.buyers + 1) / (counts.visitors + 2)
        scored = inference_set.withColumn("score", lit(base_rate))
    return _with_label(
        scored.select("full_visitor_id", "score"), valid_hits, cutoff, period
    )


def _build_features(hits: DataFrame, cutoff: datetime, period: timedelta) -> DataFrame:
    """Build log-scaled features over a two-period lookback for visitors seen in the last period."""
    is_recent = col("hit_time") >= cutoff - period
    days_ago = micros_between("hit_time", lit(cutoff)) / micros(DAY)
    feature_exprs = [
        F.min(days_ago),
        F.max(days_ago) - F.min(days_ago),
        count_distinct("visit_id"),
        count("*"),
        count_if(is_recent),
        count_if(is_action(Action.ADD_TO_CART)),
        count_if(is_action(Action.CHECKOUT)),
        count_if(is_action(Action.PURCHASE)),
        greatest(F.max("session_quality_dim"), lit(0.0)),
    ]
    return (
        hits.filter(
            (col("hit_time") >= cutoff - 2 * period) & (col("hit_time") < cutoff)
        )
        .groupBy("full_visitor_id")
        .agg(
            array(*map(log1p, feature_exprs)).alias("scaled"),
            any_row(is_recent).alias("active"),
        )
        .filter("active")
        .select("full_visitor_id", array_to_vector("scaled").alias("features"))
    )


def _with_label(
    visitors: DataFrame, hits: DataFrame, cutoff: datetime, period: timedelta
) -> DataFrame:
    in_period = (col("hit_time") >= cutoff) & (col("hit_time") < cutoff + period)
    buyers = (
        hits.filter(is_action(Action.PURCHASE) & in_period)
        .select("full_visitor_id")
        .distinct()
    )
    labeled = visitors.join(
        buyers.withColumn("bought", lit(True)), "full_visitor_id", "left"
    )
    return labeled.fillna(False, ["bought"])


@query()
def predict_return_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent visitors by their probability of purchasing in the next four weeks."""
    return predict_purchase_propensity(Dataset(spark, data_dir).hits())
