"""Alert triage: learn from closed cases which open alerts will be escalated.

Closed cases (Cleared, Escalated, Reported to FinCEN) are labelled 1 when
escalated or reported and 0 when cleared.  Features come from the alert
(rule, level, score, amount) and its transaction (type, channel,
destination, account status snapshot) and the alerting account's current
status.  A logistic regression (Spark ML, trained distributed on the
executors) scores the open alerts; the review queue is ordered by that
probability.  The latest tenth of closed cases by flag time is held out to
measure ranking quality (area under the ROC curve).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored_once
from ledgerlens.sources.tables import Ledger

CLOSED = ["Cleared", "Escalated", "Reported to FinCEN"]
POSITIVE = ["Escalated", "Reported to FinCEN"]
OPEN = ["Pending Review", "Under Investigation"]
CATEGORICAL = ["rule_id", "risk_level", "transaction_type", "channel", "destination_country",
               "account_status_at_tx", "account_status", "customer_segment"]


def triage_features(ledger: Ledger) -> DataFrame:
    """One row per alert with label (NULL for open cases) and raw features."""
    a = ledger.alerts.select("flag_id", "transaction_id", "account_id", "rule_id", "risk_level",
                             "risk_score", "status", "amount", "flagged_at", "customer_segment")
    t = ledger.tx.select("transaction_id", "transaction_type", "channel",
                         F.trim(F.col("destination_country")).alias("destination_country"),
                         "account_status_at_tx")
    acc = ledger.accounts.select("account_id", "account_status")
    j = a.join(t, "transaction_id", "left").join(acc, "account_id", "left")
    label = (F.when(F.col("status").isin(POSITIVE), 1.0)
             .when(F.col("status") == "Cleared", 0.0))
    return j.select(
        "flag_id", "status", "flagged_at", label.alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0)).alias("score"),
        F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_amount"))


def triage_estimator() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                        outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["score", "log_amount"],
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def split_closed(features: DataFrame, holdout: float = 0.1):
    """Closed cases split by time: the latest ``holdout`` share is held out."""
    closed = features.filter(F.col("label").isNotNull())
    cut = closed.select(F.percentile_approx("flagged_at", 1 - holdout, 10000)).scalar()
    return closed.filter(F.col("flagged_at") < cut), closed.filter(F.col("flagged_at") >= cut)


def holdout_auc(ledger: Ledger) -> float:
    """Area under the ROC curve on the held-out latest closed cases."""
    train, test = split_closed(stored_once(triage_features(ledger), "triage_features"))
    model = triage_estimator().fit(train)
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return ev.evaluate(model.transform(test))


def alert_triage_model(ledger: Ledger) -> DataFrame:
    """Open alerts scored by the probability of escalation, sorted into review
    order (a distributed range sort): flag_id, status, escalation_probability.

    The features are stored first, since training, scoring and sorting all pass over them."""
    features = stored_once(triage_features(ledger), "triage_features")
    model = triage_estimator().fit(features.filter(F.col("label").isNotNull()))
    scored = model.transform(features.filter(F.col("status").isin(OPEN)))
    p = vector_to_array("probability")[1]
    out = scored.select("flag_id", "status", p.alias("escalation_probability"))
    return out.orderBy(F.col("escalation_probability").desc(), F.col("flag_id"))
