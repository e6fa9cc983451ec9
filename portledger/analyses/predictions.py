"""Predict the values that the audits report as missing, using models trained on the labelled rows.

Each model is trained on all deliveries except the latest, which is held out as the test set to mirror real use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    equal_null,
    isnotnull,
    lit,
    lower,
    upper,
    when,
)

from portledger.functions.text import identifier, null_if_empty
from portledger.operators.frequency_model import MODEL_TYPES, FrequencyModel
from portledger.operators.joins import join_first_match
from portledger.plans.feeds import CIRCUIT_ROLES
from portledger.sources.warehouse import Warehouse
from portledger.tables import Table, text

ROLE_MODEL = FrequencyModel(
    [
        ["upe_port"],
        ["upe_port", "product"],
        ["upe_port", "product", "physical_group_slg"],
        ["upe_port", "product", "primary_no"],
    ]
)
LEVEL_MODEL = FrequencyModel(
    [
        ["product"],
        ["product", "circuit_level"],
        ["product", "circuit_level", "service_id"],
    ]
)
MODEL_SCORES = Table(
    "model_scores",
    {
        "model": "string",
        "tested_on": "date",
        "test_rows": "bigint",
        "accuracy": "double",
    },
)
_PREDICTION_TYPES = (
    {"arrival_seq": "bigint"}
    | text("subset label prediction")
    | {"confidence": "double"}
)


def _fit_and_predict(
    warehouse: Warehouse,
    name: str,
    model: FrequencyModel,
    df: DataFrame,
    label: Column,
    is_missing: Column,
) -> DataFrame:
    """Fit and store the model, predict with the stored copy, record the test accuracy and return the stored predictions."""
    latest_date = lit(df.agg(F.max("delivery_date")).first()[0]).cast("date")
    is_labelled = isnotnull("label")
    is_holdout = col("delivery_date") == latest_date
    subset = when(is_missing, "missing").when(is_labelled & is_holdout, "test")
    df = df.withColumn("label", label).withColumn("subset", subset)
    with warehouse.step() as step:
        stored_model = step.replace(
            Table(f"{name}_model", MODEL_TYPES),
            model.fit(df.filter(is_labelled & ~is_holdout), "label"),
        )
        predictions = model.predict(stored_model, df.filter(isnotnull("subset")))
        predictions = step.replace(
            Table(f"{name}_predictions", _PREDICTION_TYPES), predictions
        )
        metrics = predictions.filter(col("subset") == "test").agg(
            count("*").alias("test_rows"),
            avg(equal_null("label", "prediction").cast("int")).alias("accuracy"),
        )
        step.append(
            MODEL_SCORES,
            metrics.withColumns({"model": lit(name), "tested_on": latest_date}),
        )
    return predictions.drop("label")


def predict_roles(warehouse: Warehouse, circuit_feed: DataFrame) -> DataFrame:
    """Predict missing circuit roles from the customer-side port, product, protection and line."""
    label = when(upper("role").isin(*CIRCUIT_ROLES), upper("role"))
    predictions = _fit_and_predict(
        warehouse,
        "role",
        ROLE_MODEL,
        circuit_feed,
        label,
        null_if_empty("role").isNull(),
    )
    fallback_values = {
        "prediction": CIRCUIT_ROLES[0],
        "confidence": 1 / len(CIRCUIT_ROLES),
    }
    return predictions.fillna(fallback_values).withColumnRenamed(
        "prediction", "predicted_role"
    )


def predict_service_levels(
    warehouse: Warehouse, customer_feed: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Predict missing customer service levels from the product, the most common circuit level and the service ID."""
    levels = circuits.select(
        lower("red_group_id").alias("service"),
        identifier("service_sla_slg").alias("circuit_level"),
    )
    levels = levels.dropna().groupBy("service", "circuit_level").count()
    features = join_first_match(
        customer_feed,
        levels,
        {"service_id": "service"},
        [desc("count"), "circuit_level"],
    )
    label = identifier("commercial_slg")
    predictions = _fit_and_predict(
        warehouse, "service_level", LEVEL_MODEL, features, label, label.isNull()
    )
    return predictions.withColumnRenamed("prediction", "predicted_level")
