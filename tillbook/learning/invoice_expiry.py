"""Predict which invoices will expire unpaid."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import log_size
from tillbook.functions.statuses import COMPLETED, has_status, is_invoice
from tillbook.functions.times import timestamp_literal, part_of_day
from tillbook.learning.linear import fit_and_publish, probability
from tillbook.operators.rates import with_payment_value_gbp
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.workspace import resolve_output_folder

FEATURES = (
    "merchantid",
    "sourcecurrency",
    "is_exchanged",
    "part_of_day",
    "size",
    "is_unvalued",
)
_TYPICAL_GBP = 100


def invoice_features(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute `FEATURES` for invoices with a `createdat`. All are known at creation time."""
    invoices = payments.where(is_invoice() & F.col("createdat").isNotNull())
    log_value = log_size(F.col("value_gbp") / _TYPICAL_GBP)
    return with_payment_value_gbp(invoices, rates).withColumns(
        {
            "is_exchanged": F.col("sourcecurrency") != F.col("targetcurrency"),
            "part_of_day": part_of_day("createdat"),
            "size": log_value,
            "is_unvalued": log_value.isNull(),
        }
    )


def invoice_expiry_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    settings: Settings = DEFAULTS,
    score_from: date = date(2020, 9, 1),
) -> DataFrame:
    """Train an expiry model on earlier invoices, and score later ones as of their creation.

    Publishes the model as `invoice_expiry_model`. Returns each completed or expired invoice from
    `score_from` onwards, with its outcome and its `probability` of expiring.
    """
    models = Models.open(spark, source_dir, settings)
    models.sources.check(["payments", "fx_rates"])
    resolved_payments = models.sources.payments.where(has_status(*COMPLETED, "expired"))
    invoices = invoice_features(resolved_payments, models.rates)
    is_train = F.col("createdat") < timestamp_literal(score_from)
    is_expired = has_status("expired")

    path = f"{resolve_output_folder(spark, target_dir)}/invoice_expiry_model"
    model = fit_and_publish(
        LogisticRegression(), invoices.where(is_train), FEATURES, is_expired, path
    )
    predictions = model.transform(invoices.where(~is_train))
    return predictions.select("id", is_expired.alias("expired"), probability())
