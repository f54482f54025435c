"""Which clients are likely to score lower at their next assessment.

Every assessment that has a later one becomes a training example: its label is
whether the next score is lower.  Features describe the client at that moment:
the score, the change since the previous assessment, days since it, the
client's service contacts, minutes and session assignments in the three full
calendar months before the assessment's, and age.  Nothing dated after an
assessment changes its features.  A logistic
regression (Spark ML, trained with distributed L-BFGS) learns the decline risk,
and each client's latest assessment is scored with it.  The feature table is
checkpointed once, so scaling, training and scoring read it instead of each
recomputing the joins and the contact aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.sequence import neighbours
from casework.session import checkpointed

FEATURES = ["score", "delta", "has_previous", "days_since_previous", "contacts_3m", "minutes_3m",
            "assignments_3m", "age", "age_known"]


def assessment_features(outcomes: DataFrame, clients: DataFrame, client_services: DataFrame,
                        services: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per assessment of a known client with its features and (when known) its label."""
    seq = neighbours(outcomes.select("outcome_id", "client_id", "assessment_date", "outcome_score"),
                     "client_id", ["assessment_date", "outcome_id"], ["outcome_score", "assessment_date"])
    month = F.trunc("service_date", "month")
    sessions = client_services.join(services.select("service_id", "service_date"), "service_id")
    used = (contacts.select("client_id", month.alias("month"), F.lit(1).alias("_c"), F.col("duration_minutes").alias("_m"),
                            F.lit(0).alias("_a"))
            .union(sessions.select("client_id", month, F.lit(0), F.lit(0), F.lit(1))))
    monthly = used.groupBy("client_id", "month").agg(*[F.sum(name).alias(name) for name in ("_c", "_m", "_a")])
    # Each assessment looks at the three months before its own: a fixed three-fold fan-out.
    windows = seq.select("outcome_id", "client_id",
                         F.explode(F.array(*[F.add_months(F.trunc("assessment_date", "month"), -k)
                                             for k in (1, 2, 3)])).alias("month"))
    recent = (windows.join(monthly, ["client_id", "month"])
              .groupBy("outcome_id").agg(F.sum("_c").alias("contacts_3m"), F.sum("_m").alias("minutes_3m"),
                                      F.sum("_a").alias("assignments_3m")))
    base = seq.join(clients.select("client_id", "housing_status", "age"), "client_id")
    feats = (base.join(recent, "outcome_id", "left")
             .select("outcome_id", "client_id", "housing_status", "assessment_date",
                     F.col("outcome_score").cast("double").alias("score"),
                     F.coalesce(F.col("outcome_score") - F.col("prev_outcome_score"), F.lit(0)).cast("double")
                     .alias("delta"),
                     F.col("prev_outcome_score").isNotNull().cast("double").alias("has_previous"),
                     F.coalesce(F.datediff("assessment_date", "prev_assessment_date"), F.lit(0)).cast("double")
                     .alias("days_since_previous"),
                     F.coalesce("contacts_3m", F.lit(0)).cast("double").alias("contacts_3m"),
                     F.coalesce("minutes_3m", F.lit(0)).cast("double").alias("minutes_3m"),
                     F.coalesce("assignments_3m", F.lit(0)).cast("double").alias("assignments_3m"),
                     F.coalesce("age", F.lit(0)).cast("double").alias("age"),
                     F.col("age").isNotNull().cast("double").alias("age_known"),
                     F.when(F.col("next_outcome_score").isNotNull(),
                            (F.col("next_outcome_score") < F.col("outcome_score")).cast("double")).alias("label")))
    return feats


def train(features: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit the decline model on rows with a known label."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter,
                           probabilityCol="_prob", rawPredictionCol="_rawpred", predictionCol="_pred"),
    ])
    return pipeline.fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``decline_risk``: the model's probability that the next score is lower."""
    scored = model.transform(features)
    return scored.withColumn("decline_risk", F.element_at(vector_to_array(F.col("_prob")), 2)).drop(
        "_raw", "features", "_prob", "_rawpred", "_pred")


def decline_risk(outcomes: DataFrame, clients: DataFrame, client_services: DataFrame, services: DataFrame,
                 contacts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per assessed client: its latest assessment, decline risk and whether it is at risk."""
    feats = checkpointed(assessment_features(outcomes, clients, client_services, services, contacts))
    model = train(feats)
    latest = feats.where(F.col("label").isNull())
    return (score(model, latest)
            .select("client_id", "housing_status", F.col("assessment_date").alias("latest_assessment_date"),
                    F.col("score").cast("int").alias("latest_score"), "decline_risk",
                    (F.col("decline_risk") >= F.lit(threshold)).alias("at_risk")))
