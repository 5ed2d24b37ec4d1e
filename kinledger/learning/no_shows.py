"""Predict which upcoming visits are likely to be no-shows.

Uses logistic regression on features known before the visit day: the outcomes of the referral's earlier visits, whether
transport is provided and whether the day falls on a weekend. All visits of a referral on one day share these features,
so they are aggregated to one row per referral and day. This bounds each window by the number of calendar days and
prevents same-day outcomes from leaking into the features.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit, unix_date

from kinledger.operators.skew import salted_join
from kinledger.plans.run import Run
from kinledger.records.referrals import TRANSPORT_PROVIDED
from kinledger.records.reports import ATTENDED, MISSED, get_live_reports
from kinledger.sources.literals import literal_frame
from kinledger.sources.store import SnapshotStore

log = logging.getLogger(__name__)

MODEL_TABLE = "no_show_model"
RISK_TABLE = "missed_visit_risk"
QUALITY_TABLE = "no_show_model_quality"

# Odds are smoothed with a prior of one no-show in six visits, so that short histories do not give extreme values.
FEATURES = {
    "past_odds": "ln((past_missed + 1) / (past_attended + 5))",
    "recent_odds": "ln((recent_missed + 1) / (recent_attended + 5))",
    "missed_last_time": "double(last_missed > 0)",
    "experience": "log1p(past_missed + past_attended)",
    "weekend": "double(weekday(visit_date) >= 5)",
    "transport": "double(has_transport)",
}
_RECENT_DAYS = 28


@dataclass(frozen=True)
class NoShowModel:
    """A logistic regression model: the log odds of a no-show are `intercept` plus the weighted features."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))

    def save(self, store: SnapshotStore, run_id: str) -> None:
        terms = [("intercept", self.intercept), *self.weights.items()]
        store.publish(
            MODEL_TABLE,
            literal_frame(store.spark, terms, "term string, weight double"),
            run_id,
        )

    @classmethod
    def load(cls, store: SnapshotStore) -> "NoShowModel":
        weights = dict(store.read(MODEL_TABLE).collect())
        return cls(weights.pop("intercept"), weights)


def build_daily_visit_features(visits: DataFrame) -> DataFrame:
    """Return `missed` and `attended` counts and features per referral and day. History covers earlier days only."""
    daily_counts = visits.groupBy("referral_id", "visit_date", "has_transport").agg(
        expr("sum(missed) AS missed"), expr("sum(1 - missed) AS attended")
    )
    window = Window.partitionBy("referral_id").orderBy(unix_date("visit_date"))
    frames = {
        "past": window.rowsBetween(Window.unboundedPreceding, -1),
        "recent": window.rangeBetween(-_RECENT_DAYS, -1),
        "last": window.rowsBetween(-1, -1),
    }
    history = {
        f"{period}_{outcome}": coalesce(F.sum(outcome).over(frame), lit(0))
        for period, frame in frames.items()
        for outcome in ("missed", "attended")
    }
    features = (f"{expression} AS {name}" for name, expression in FEATURES.items())
    return daily_counts.withColumns(history).selectExpr(
        "referral_id", "visit_date", "missed", "attended", *features
    )


def fit(daily_features: DataFrame) -> NoShowModel:
    """Fit the model on daily features, falling back to an intercept-only model if either class is absent."""
    missed, attended = daily_features.selectExpr(
        "coalesce(sum(missed), 0)", "coalesce(sum(attended), 0)"
    ).first()
    if not (missed and attended):
        return NoShowModel(math.log((missed + 1) / (attended + 5)), {})
    training_df = daily_features.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        expr("stack(2, 1D, missed, 0D, attended) AS (label, visits)"),
    ).filter("visits > 0")
    estimator = LogisticRegression(
        weightCol="visits", regParam=10 / (missed + attended), tol=1e-5, maxIter=50
    )
    model = estimator.fit(training_df)
    return NoShowModel(
        model.intercept,
        dict(zip(FEATURES, map(float, model.coefficients.toArray()), strict=True)),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the visit count, missed share, mean risk and ROC AUC (null unless both classes occur)."""
    visit_count, missed_share, mean_risk = predictions.selectExpr(
        "count(*)", "avg(missed)", "avg(risk)"
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="missed", numBins=0
    )
    auc = (
        evaluator.evaluate(predictions)
        if visit_count and 0 < missed_share < 1
        else None
    )
    schema = (
        "visits bigint, missed_share double, mean_risk double, area_under_roc double"
    )
    return literal_frame(
        predictions.sparkSession, [(visit_count, missed_share, mean_risk, auc)], schema
    )


def missed_visit_risk(
    spark: SparkSession, source_dir: str, held_out_from: date | None = None, **options
) -> DataFrame:
    """Train on live visits before `held_out_from` and return the no-show risk of each visit on or after that date.

    By default the holdout starts on 1 January of the year before `as_of`. The model, risk scores and evaluation
    metrics are published.
    """
    run = Run(spark, source_dir, **options)
    is_holdout = col("visit_date") >= lit(
        held_out_from or date(run.as_of.year - 1, 1, 1)
    )
    visits = run.stage(
        get_live_reports(run, [f"({TRANSPORT_PROVIDED}) IS TRUE AS has_transport"])
        .filter(f"({ATTENDED} OR {MISSED}) AND visit_date IS NOT NULL")
        .selectExpr(
            "report_id",
            "referral_id",
            "visit_date",
            "has_transport",
            f"int({MISSED}) AS missed",
        )
    )
    daily_features = run.stage(build_daily_visit_features(visits))
    model = fit(daily_features.filter(~is_holdout))
    model.save(run.store, run.run_id)

    risks = daily_features.filter(is_holdout).select(
        "referral_id", "visit_date", model.risk().alias("risk")
    )
    heavy_keys = run.heavy_keys("visit_reports")
    predictions = salted_join(
        visits.filter(is_holdout),
        risks,
        heavy_keys,
        "report_id",
        also_on=["visit_date"],
    )
    predictions = run.store.publish(
        RISK_TABLE, predictions.select("report_id", "missed", "risk"), run.run_id
    )
    metrics = run.store.publish(
        QUALITY_TABLE, evaluate_predictions(predictions), run.run_id
    )
    log.info("no-show model on held-out visits: %s", metrics.first())
    return predictions
