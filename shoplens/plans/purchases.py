"""Who will pay in the coming week, predicted from the behaviour of the two weeks before.

Events are counted per user and day in one scan. That small table serves the training
examples, whose outcome is known, as well as the users to be scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.plans.classify import fit_boosted_trees, score_trees
from shoplens.plans.customers import CART_EVENT, PAY_EVENT
from shoplens.plans.events import CLICK_EVENT, EVENTS_TABLE, NAME, USER
from shoplens.session import scratch_path

BEHAVIOUR_DAYS = 14
OUTCOME_DAYS = 7
RECENT_DAYS = 3
_COUNTS = {"events": None, "clicks": CLICK_EVENT, "carts": CART_EVENT, "payments": PAY_EVENT}
FEATURES = [*_COUNTS, *[f"recent_{name}" for name in _COUNTS], "active_days", "days_since"]


def daily_activity(events: DataFrame) -> DataFrame:
    """``userCode, day, events, clicks, carts, payments`` per signed-in user and UTC date (days since 1970)."""
    day = F.floor(F.unix_micros("receivedTime") / F.lit(86_400_000_000)).cast("int").alias("day")
    counts = [F.count(F.lit(1) if name is None else F.when(F.col(NAME) == name, 1)).alias(c) for c, name in _COUNTS.items()]
    return events.where(F.col(USER).isNotNull()).groupBy(F.col(USER).alias("userCode"), day).agg(*counts)


def examples(daily: DataFrame, start: int) -> DataFrame:
    """``userCode, events, label, features`` of the users active in the two weeks before the day ``start``.

    ``label`` is 1.0 for users who pay in the week that begins with ``start``.
    """
    recent = F.col("day") >= start - RECENT_DAYS
    behaviour = (
        daily.where(F.col("day").between(start - BEHAVIOUR_DAYS, start - 1))
        .groupBy("userCode")
        .agg(
            *[F.sum(c).alias(c) for c in _COUNTS],
            *[F.sum(F.when(recent, F.col(c)).otherwise(0)).alias(f"recent_{c}") for c in _COUNTS],
            F.count("*").alias("active_days"),
            (F.lit(start) - F.max("day")).alias("days_since"),
        )
    )
    paid = daily.where(F.col("day").between(start, start + OUTCOME_DAYS - 1) & (F.col("payments") > 0))
    outcome = paid.select("userCode", F.lit(1.0).alias("label")).distinct()
    rows = behaviour.join(outcome, "userCode", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("userCode", "events", "label", "features")


@dataclass
class PurchaseModel:
    """Fitted trees, or the one outcome that all training users had (None without any)."""

    trees: GBTClassificationModel | None
    outcome: float | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """``userCode, events, label, probability`` of paying."""
        if self.trees is None:
            return rows.select("userCode", "events", "label", F.lit(self.outcome).cast("double").alias("probability"))
        return score_trees(self.trees, rows, "userCode", "events").drop("prediction")


def fit_purchases(training: DataFrame) -> PurchaseModel:
    outcomes = [row.label for row in training.select("label").distinct().collect()]
    if len(outcomes) < 2:
        return PurchaseModel(None, outcomes[0] if outcomes else None)
    return PurchaseModel(fit_boosted_trees(training))


def predict_purchases(events: DataFrame, out_path: str) -> DataFrame:
    """Scores of the latest complete week, ``userCode, events, label, probability``.

    Trained on the week before it. The trees are saved as ``<out_path>/model`` and
    the probabilities for the week after the last event as ``<out_path>/coming_week``.
    """
    daily = daily_activity(events).checkpoint()
    # Visitors without a code count for the last day, too; an empty table has no users to score on any day.
    last = events.agg(F.floor(F.unix_micros(F.max("receivedTime")) / F.lit(86_400_000_000))).first()[0] or 0
    week = last + 1 - OUTCOME_DAYS
    model = fit_purchases(examples(daily, week - OUTCOME_DAYS).checkpoint())
    if model.trees is not None:
        model.trees.save(f"{out_path}/model")
    model.score(examples(daily, last + 1)).select("userCode", "probability").write.parquet(f"{out_path}/coming_week")
    return model.score(examples(daily, week))


def purchase_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict who pays, and check it against the latest week."""
    return predict_purchases(load_table(spark, data_dir, EVENTS_TABLE), scratch_path(spark, "purchases"))
