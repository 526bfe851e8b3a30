"""Test sketch estimates against exact results computed in plain Python."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from tests.support.tables import transfer
from tillbook import Models
from tillbook.sketches.overlap import approx_merchant_overlap
from tillbook.sketches.volumes import approx_volume_quantiles, estimate_volume_quantiles
from tillbook.sketches.wallets import (
    approx_distinct_wallets,
    approx_frequent_wallets,
    find_frequent_wallets,
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir, data_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def read_deposits(input_dir):
    """Return (merchant ID, creation time, source wallet set) per confirmed incoming transfer."""
    return [
        (row["merchantid"], row["createdat"], set(row["sources"] or ()) - {None})
        for row in pq.read_table(f"{input_dir}/chain_transactions.parquet").to_pylist()
        if (row["state"], row["direction"]) == ("confirmed", "incoming")
    ]


def similar_pairs(deposits):
    wallet_sets = defaultdict(set)
    for merchant, _, wallets in deposits:
        wallet_sets[merchant] |= wallets
    merchants = sorted(
        id
        for id, wallets in wallet_sets.items()
        if id is not None and len(wallets) >= 3
    )
    for a, b in combinations(merchants, 2):
        overlap = len(wallet_sets[a] & wallet_sets[b])
        if (
            jaccard := overlap / (len(wallet_sets[a]) + len(wallet_sets[b]) - overlap)
        ) >= 0.25:
            yield a, b, len(wallet_sets[a]), len(wallet_sets[b]), jaccard


def assert_quantiles_within_tolerance(estimates, values):
    values = sorted(values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = max(1, math.floor((quantile - 0.002) * len(values)))
        max_rank = min(len(values), math.ceil((quantile + 0.002) * len(values)))
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_wallets_at_every_grain(spark, folder):
    exact = defaultdict(set)
    for merchant, created_at, wallets in read_deposits(folder):
        if merchant is not None and created_at and wallets:
            month = created_at.date().replace(day=1)
            exact["merchant_month", merchant, month] |= wallets
            exact["merchant", merchant, None] |= wallets
            exact["month", None, month] |= wallets
            exact["all", None, None] |= wallets

    estimates = {
        tuple(row[:3]): row[3]
        for row in approx_distinct_wallets(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {k: len(v) for k, v in exact.items()}, rel=0.05, abs=2
    )


def test_frequent_wallets(spark, folder):
    exact = Counter(
        wallet for *_, wallets in read_deposits(folder) for wallet in wallets
    )
    tolerance = 0.001 * exact.total()
    estimates = dict(approx_frequent_wallets(spark, folder).collect())
    assert {
        wallet for wallet, count in exact.items() if count >= 2 * tolerance
    } <= estimates.keys()
    for wallet, estimate in estimates.items():
        assert exact[wallet] >= tolerance
        assert abs(estimate - exact[wallet]) <= tolerance


def test_frequent_wallets_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    wallet = (
        F.when(bucket < 20, "frequent").when(bucket < 29, "rare").otherwise(F.hex("id"))
    )
    transfers_df = spark.range(500_000, numPartitions=16).select(
        F.array(wallet).alias("sources")
    )
    estimates = dict(find_frequent_wallets(transfers_df, share=0.002).collect())
    assert estimates == pytest.approx({"frequent": 1000}, abs=500)


def test_volume_quantiles(spark, folder):
    volumes = defaultdict(list)
    movements_df = Models.open(spark, folder).valued_movements.where("volume_gbp > 0")
    for currency, volume in movements_df.select(
        "sourcecurrency", "volume_gbp"
    ).collect():
        volumes[currency].append(volume)
        volumes[None].append(volume)

    rows = approx_volume_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in volumes.items()
    }
    for row in rows:
        assert_quantiles_within_tolerance(row[2:], volumes[row[0]])


def test_volume_quantiles_when_input_exceeds_sketch_capacity(spark):
    volumes_df = spark.range(1, 500_001, numPartitions=16).select(
        F.lit("USD").alias("sourcecurrency"),
        F.col("id").cast("double").alias("volume_gbp"),
    )
    for row in estimate_volume_quantiles(volumes_df).collect():
        assert_quantiles_within_tolerance(row[2:], range(1, 500_001))


def test_overlap_matches_exact_jaccard_pairs(spark, folder):
    assert_rows(
        approx_merchant_overlap(spark, folder), similar_pairs(read_deposits(folder))
    )


def test_overlap_handles_frequent_wallets_and_large_merchants(spark, source_dir):
    rng = random.Random(2)
    wallet_pool = (
        ["exchange a", "exchange b"] * 20 + [f"w{n}" for n in range(40)] + ["", None]
    )
    merchant_wallets = {
        f"small {n}": rng.choices(wallet_pool, k=rng.randint(2, 9)) for n in range(60)
    }
    for name, start in {"large a": 0, "large b": 6000, "large c": 15_000}.items():
        merchant_wallets[name] = [f"v{n}" for n in range(start, start + 10_000)]
    input_dir = source_dir(
        chain_transactions=[
            transfer(id, merchantid=id, sources=wallets)
            for id, wallets in merchant_wallets.items()
        ]
    )

    exact = {row[:4]: row[4] for row in similar_pairs(read_deposits(input_dir))}
    estimates = {
        tuple(row[:4]): row[4]
        for row in approx_merchant_overlap(spark, input_dir).collect()
    }
    assert ("large a", "large b", 10_000, 10_000) in exact
    assert estimates == pytest.approx(exact, abs=0.03)
