"""Predict an offence's severity label from offence, vehicle and time.

Categorical inputs, and the offence x hour and offence x vehicle crossings, are
hashed into a fixed-width sparse vector (no driver-side dictionary, so the
feature width is fixed), and a multinomial logistic regression is trained
with Spark ML. Location is left out: on held-out rows it lowered accuracy
(it fits noise), and without it the inputs have a small fixed number of
combinations.

Every input is categorical, so training rows that share all inputs and the
label are collapsed into one weighted row first. The weighted likelihood is
the row-level likelihood, so the model is the same, but the optimizer's many
passes run over at most one row per distinct combination instead of over
every record.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.functions.calendar import day_type, hour_of_day
from trafficpulse.functions.cleaning import normalize_text
from trafficpulse.session import checkpoint_root

LABELS = ("LOW", "MEDIUM", "HIGH")

FEATURE_COLUMNS = ["offence", "vehicle", "hour_s", "dow_s", "day_type_s", "offence_hour", "offence_vehicle",
                   "vehicle_hour"]


def labeled_rows(clean: DataFrame) -> DataFrame:
    """Clean rows whose normalized Severity is LOW, MEDIUM or HIGH, with model inputs."""
    label = normalize_text("Severity")
    hour = F.coalesce(hour_of_day("Timestamp").cast("string"), F.lit("none"))
    return clean.where(label.isin(list(LABELS))).select(
        "Violation_ID",
        label.alias("label"),
        F.col("Violation_Type").alias("offence"),
        F.col("Vehicle_Type").alias("vehicle"),
        hour.alias("hour_s"),
        F.coalesce(F.dayofweek("Timestamp").cast("string"), F.lit("none")).alias("dow_s"),
        F.coalesce(day_type("Timestamp"), F.lit("none")).alias("day_type_s"),
        F.concat_ws("|", "Violation_Type", hour).alias("offence_hour"),
        F.concat_ws("|", "Violation_Type", "Vehicle_Type").alias("offence_vehicle"),
        F.concat_ws("|", "Vehicle_Type", hour).alias("vehicle_hour"),
    )


def collapse_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct (inputs, label) with its row count as ``weight``."""
    return rows.groupBy(*FEATURE_COLUMNS, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_severity_model(train: DataFrame, num_features: int = 1 << 14, max_iter: int = 60,
                       reg: float = 1e-4) -> PipelineModel:
    """Fit on labeled rows; they are collapsed to weighted distinct rows, which
    are checkpointed so the label indexer and the optimizer reuse one scan."""
    checkpoint_root(train.sparkSession)
    collapsed = collapse_rows(train).checkpoint(eager=True)
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc")
    hasher = FeatureHasher(inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight", family="multinomial",
                            maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, hasher, lr]).fit(collapsed)


def predict_severity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return decode.transform(model.transform(rows))


def severity_holdout(clean: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on labeled rows whose id mod ``holdout_mod`` is not 0; predict the rest.

    Returns Violation_ID, label and prediction for every held-out labeled row;
    without rows to learn from, predictions are NULL."""
    rows = labeled_rows(clean)
    held_out = F.pmod(F.col("Violation_ID"), F.lit(holdout_mod)) == 0
    if rows.where(~held_out).isEmpty():
        return rows.where(held_out).select("Violation_ID", "label", F.lit(None).cast("string").alias("prediction"))
    model = fit_severity_model(rows.where(~held_out))
    scored = predict_severity(model, rows.where(held_out))
    return scored.select("Violation_ID", "label", F.col("predicted").alias("prediction"))
