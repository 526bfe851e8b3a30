"""Predict the blockchain network cost of a payment."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import log_size
from tillbook.functions.statuses import is_payout
from tillbook.functions.times import timestamp_literal, part_of_day
from tillbook.learning.linear import fit_and_publish
from tillbook.operators.entry_types import ENTRY_TYPES
from tillbook.operators.ledger import deduplicate_entries
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.workspace import materialize, resolve_output_folder

FEATURES = ("token", "kind", "part_of_day")


def cost_features(payments: DataFrame) -> DataFrame:
    """Compute `FEATURES` for payments with a `createdat`. `token` is the on-chain currency."""
    token = F.when(is_payout(), F.col("targetcurrency")).otherwise(
        F.col("sourcecurrency")
    )
    return payments.where(F.col("createdat").isNotNull()).select(
        "id",
        "createdat",
        F.upper(token).alias("token"),
        F.lower("type").alias("kind"),
        part_of_day("createdat").alias("part_of_day"),
    )


def payment_costs(entries: DataFrame) -> DataFrame:
    """Return the total `cost_gbp` for each payment `id` with a positive network cost."""
    costs = entries.where(
        F.col("entry_type").isin(
            [entry_type.name for entry_type in ENTRY_TYPES if entry_type.is_cost]
        )
    )
    return (
        deduplicate_entries(costs, "transactionid", "cost_gbp")
        .groupBy(F.col("transactionid").alias("id"))
        .agg(F.sum("cost_gbp").alias("cost_gbp"))
        .where(F.col("cost_gbp") > 0)
    )


def network_cost_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    score_from: date = date(2020, 10, 1),
) -> DataFrame:
    """Predict each payment's blockchain cost at its creation, so that fees can be set to cover it.

    The model is fitted to the log of the cost, so it predicts the typical cost and is robust to
    spikes. Publishes it as `network_cost_model`, and returns the payments from `score_from`
    onwards with their actual and predicted costs.
    """
    models = Models.open(spark, source_dir, settings)
    models.sources.check(["payments", "ledger", "fx_rates"])
    costs = payment_costs(models.entries)
    examples = materialize(cost_features(models.sources.payments).join(costs, "id"))
    is_train = F.col("createdat") < timestamp_literal(score_from)
    label = log_size("cost_gbp")

    path = f"{resolve_output_folder(spark, target_dir)}/network_cost_model"
    train_df = examples.where(is_train & label.isNotNull())
    model = fit_and_publish(LinearRegression(), train_df, FEATURES, label, path)
    predictions = model.transform(examples.where(~is_train))
    return predictions.select(
        "id", "cost_gbp", F.exp("prediction").alias("predicted_gbp")
    )
