"""Tests for ML models: holdout accuracy, data leakage and edge-case inputs."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows
from tests.support.tables import frame, payment
from tillbook import Models
from tillbook.learning.churn import merchant_churn_model
from tillbook.learning.forecast import volume_forecast
from tillbook.learning.invoice_expiry import invoice_expiry_model, invoice_features
from tillbook.learning.linear import probability
from tillbook.learning.network_cost import network_cost_model, payment_costs
from tillbook.learning.segments import FEATURES, merchant_segments
from tillbook.storage.fitted import load_model


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def records(input_dir, table_name):
    return pq.read_table(Path(input_dir, f"{table_name}.parquet")).to_pylist()


def is_created_since(row, cutoff: datetime) -> bool:
    return row["createdat"] is not None and row["createdat"] >= cutoff


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.58), ("sf0.1", 0.65)])
def test_expiry_model_meets_minimum_auc(spark, data_dir, size, least):
    scored = to_pandas(invoice_expiry_model(spark, data_dir / size))
    assert area_under_curve(scored.expired, scored.probability) >= least
    if len(scored) >= 3000:
        assert scored.probability.mean() == pytest.approx(
            scored.expired.mean(), abs=0.04
        )


def test_expiry_model_has_no_label_leakage_and_handles_unseen_values(
    spark, awkward_dir, source_dir, target
):
    scored = invoice_expiry_model(spark, awkward_dir, target)
    assert to_pandas(scored).probability.between(0, 1).all()

    flipped_statuses = {
        row.id: "paid" if row.expired else "expired" for row in scored.collect()
    }
    payments = [
        {**row, "status": flipped_statuses.get(row["id"], row["status"])}
        for row in records(awkward_dir, "payments")
    ]
    modified_dir = source_dir(
        payments=payments, fx_rates=records(awkward_dir, "fx_rates")
    )
    assert_rows(
        invoice_expiry_model(spark, modified_dir).drop("expired"),
        scored.drop("expired"),
    )

    unseen = payment(
        merchantid="new", sourcecurrency=None, sourceamount="?", status="pending"
    )
    invoices = invoice_features(
        frame(spark, "payments", [unseen]), Models.open(spark, modified_dir).rates
    )
    saved_model = load_model(spark, f"{target}/invoice_expiry_model")
    assert 0 < saved_model.transform(invoices).select(probability()).first()[0] < 1


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_cost_model_beats_median_baseline(spark, data_dir, size):
    models = Models.open(spark, data_dir / size)
    train = models.sources.payments.where("createdat < '2020-10-01'")
    median = to_pandas(
        payment_costs(models.entries).join(train, "id", "semi")
    ).cost_gbp.median()

    scored = to_pandas(network_cost_model(spark, data_dir / size))
    mae = (scored.predicted_gbp - scored.cost_gbp).abs().mean()
    assert mae <= 0.8 * (median - scored.cost_gbp).abs().mean()


def test_cost_model_has_no_label_leakage(spark, awkward_dir, source_dir):
    scored = network_cost_model(spark, awkward_dir).drop("cost_gbp")
    ids = {row.id for row in scored.collect() if 0 < row.predicted_gbp < np.inf}
    assert len(ids) == scored.count() > 0

    ledger = records(awkward_dir, "ledger")
    modified_dir = source_dir(
        payments=records(awkward_dir, "payments"),
        fx_rates=records(awkward_dir, "fx_rates"),
        ledger=[
            {**row, "amount": "9e9"} if row["transactionid"] in ids else row
            for row in ledger
        ],
    )
    assert_rows(network_cost_model(spark, modified_dir).drop("cost_gbp"), scored)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_churn_model_meets_minimum_auc(spark, data_dir, size):
    scored = to_pandas(merchant_churn_model(spark, data_dir / size))
    assert area_under_curve(scored.churned, scored.probability) >= 0.68

    payments = pd.read_parquet(data_dir / size / "payments.parquet")
    payments = payments[payments.createdat.dt.year == 2020]
    counts = (
        payments.groupby(["merchantid", payments.createdat.dt.month]).size().to_dict()
    )
    expected = [
        (
            merchant,
            month,
            count,
            not {(merchant, month + 1), (merchant, month + 2)} & counts.keys(),
        )
        for (merchant, month), count in counts.items()
        if month in (8, 9, 10)
    ]
    result = [
        (r.merchantid, r.month.month, r.payments, r.churned)
        for r in scored.itertuples()
    ]
    assert_rows(result, expected)


def test_churn_scores_and_forecasts_ignore_payments_after_cutoff(
    spark, data_dir, source_dir
):
    edge_cases = [
        payment("undated", createdat=None),
        payment("nameless", merchantid=None),
    ]
    payments = records(data_dir / "sf0.001", "payments") + edge_cases
    full_dir = source_dir(payments=payments)

    def write_payments_before(cutoff: datetime) -> str:
        return source_dir(
            payments=[row for row in payments if not is_created_since(row, cutoff)]
        )

    for job, label_col, cutoff in (
        (merchant_churn_model, "churned", datetime(2020, 11, 1)),
        (volume_forecast, "actual", datetime(2020, 11, 2)),
    ):
        assert_rows(
            job(spark, write_payments_before(cutoff)).drop(label_col),
            job(spark, full_dir).drop(label_col),
        )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_recent_mean_baseline(
    spark, data_dir, size
):
    payments = pd.read_parquet(data_dir / size / "payments.parquet")
    week_no = (payments.createdat - pd.Timestamp("2020-11-02")).dt.days // 7
    recent_mean = payments[week_no.between(-8, -1)].merchantid.value_counts() / 8
    active = set(payments[week_no.between(-26, -1)].merchantid.dropna())

    result = to_pandas(volume_forecast(spark, data_dir / size))
    assert result.merchantid.value_counts().to_dict() == dict.fromkeys(active, 8)
    assert (
        result.actual.sum()
        == (week_no.between(0, 7) & payments.merchantid.isin(active)).sum()
    )

    def squared_error(forecast) -> float:
        return ((result.actual - forecast) ** 2).sum()

    assert squared_error(result.forecast) < squared_error(0)
    baseline = result.merchantid.map(recent_mean).fillna(0)
    assert squared_error(result.forecast) <= 1.1 * squared_error(baseline)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, size):
    merchants = to_pandas(merchant_segments(spark, data_dir / size))
    points = merchants[list(FEATURES)] / merchants[list(FEATURES)].std()
    centroids = points.groupby(merchants.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]

    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == merchants.segment).mean() >= 0.97
    squared_errors = squared_distances[np.arange(len(merchants)), merchants.segment]
    assert (
        squared_errors.sum() <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_single_merchant_is_assigned_a_segment(spark, source_dir):
    payments = [
        payment("p1"),
        payment("p2", type="PAYOUT"),
        payment("p3", subtype=None, type=None),
    ]
    payments += [payment("p4", sourceamount="0"), payment("p5", merchantid="too few")]
    assert_rows(
        merchant_segments(spark, source_dir(payments=payments)).drop("merchantid"),
        [(np.log(80), 2 / 3, 1 / 3, 0)],
    )
