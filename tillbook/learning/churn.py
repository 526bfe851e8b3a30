"""Predict which active merchants are about to churn."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_present, or_zero
from tillbook.functions.times import day_of, month_number, month_of
from tillbook.learning.linear import fit_and_publish, probability
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize, resolve_output_folder

FEATURES = (
    "activity",
    "recent_activity",
    "earlier_activity",
    "regularity",
    "silence",
    "is_new",
)

# A merchant has churned if it takes no payment for this many calendar months.
CHURN_INACTIVE_MONTHS = 2


def build_churn_examples(payments: DataFrame) -> DataFrame:
    """Return each merchant's active months with month-end `FEATURES` and the `churned` label."""
    monthly_activity = (
        payments.where(all_present("merchantid", "createdat"))
        .groupBy("merchantid", month_of("createdat").alias("month"))
        .agg(
            F.count("*").alias("payments"),
            F.max(day_of("createdat")).alias("last_active"),
        )
    )
    merchant_window = Window.partitionBy("merchantid").orderBy(month_number("month"))

    def count_payments_between(start_offset: int, end_offset: int) -> Column:
        return or_zero(
            F.sum("payments").over(
                merchant_window.rangeBetween(start_offset, end_offset)
            )
        )

    return monthly_activity.withColumns(
        {
            "activity": F.log("payments"),
            "recent_activity": F.log1p(count_payments_between(-2, -1)),
            "earlier_activity": F.log1p(count_payments_between(-6, -3)),
            "regularity": F.count("*").over(merchant_window.rangeBetween(-6, -1)) / 6,
            "silence": F.datediff(F.last_day("month"), "last_active") / 30,
            "is_new": F.row_number().over(merchant_window) == 1,
            "churned": count_payments_between(1, CHURN_INACTIVE_MONTHS) == 0,
        }
    )


def merchant_churn_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    first_month: date = date(2020, 8, 1),
    last_month: date = date(2020, 10, 1),
) -> DataFrame:
    """Predict the churn probability of each merchant that is active in the given months.

    Trains only on months whose label is known by the end of `first_month`, and publishes the
    model as `merchant_churn_model`.
    """
    examples = materialize(
        build_churn_examples(Sources(spark, source_dir).check(["payments"]).payments)
    )
    train_df = examples.where(
        F.add_months("month", CHURN_INACTIVE_MONTHS) <= F.lit(first_month)
    )

    path = f"{resolve_output_folder(spark, target_dir)}/merchant_churn_model"
    model = fit_and_publish(
        LogisticRegression(), train_df, FEATURES, F.col("churned"), path
    )
    predictions = model.transform(
        examples.where(F.col("month").between(first_month, last_month))
    )
    return predictions.select(
        "merchantid", "month", "payments", "churned", probability()
    )
