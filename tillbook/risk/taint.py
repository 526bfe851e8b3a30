"""Trace how much of each payout's value comes from wallets whose deposits were rejected.

Uses the proportional ("haircut") rule. Everything a rejected wallet sends is fully tainted. Every
other wallet has a pool (balance) per token, and a spend draws tainted and clean tokens from it pro
rata, so taint only propagates forward in time and is never amplified. Spending above the pool's
balance is treated as clean external funds. A transfer's payers contribute equally to what its
destinations receive. Transfers with the same timestamp are processed in ID order.

Each connected component of pools and transfers is an independent network, and only networks funded
by a rejected wallet are replayed. A network's history is split into time slices small enough for
one task. Slices run sequentially, with all networks in parallel, and each pool's state is carried
forward to the next slice that uses it.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.amounts import token_value
from tillbook.functions.columns import all_present, or_zero, ratio
from tillbook.functions.statuses import is_confirmed, is_test_chain
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import semi_join, anti_join, lookup, union_by_name
from tillbook.operators.ordered import Running, with_running_aggregates
from tillbook.operators.rates import with_latest_rate
from tillbook.operators.wallets import (
    distinct_source_wallets,
    get_receiving_wallets,
    get_rejected_wallets,
)
from tillbook.plans.models import Models
from tillbook.settings import DEFAULTS, Settings
from tillbook.storage.shipping import distribute_package
from tillbook.storage.workspace import materialize

# Replaying a slice emits one row per tainted transfer and one per non-empty pool.
_REPLAY_SCHEMA = pa.schema(
    {
        "_id": pa.string(),
        "tainted_share": pa.float64(),
        "network": pa.string(),
        "pool": pa.string(),
        "tokens": pa.float64(),
        "tainted": pa.float64(),
        "hops": pa.int32(),
    }
)


@dataclass(slots=True)
class _Pool:
    """A wallet's balance of one token. `hops` is None while the balance is untainted."""

    tokens: float = 0.0
    tainted: float = 0.0
    hops: int | None = None

    def spend(self, amount: float) -> tuple[float, int | None]:
        """Deduct `amount` tokens and return their tainted share and hop count."""
        total_funds = max(self.tokens, amount)
        spent_taint = (self.tainted / total_funds if total_funds else 0.0), self.hops
        if amount >= self.tokens:
            self.tokens, self.tainted, self.hops = 0.0, 0.0, None
        else:
            self.tainted *= (self.tokens - amount) / self.tokens
            self.tokens -= amount
        return spent_taint

    def receive(self, amount: float, tainted_share: float, hops: int | None) -> None:
        """Add `amount` tokens from a transfer with the given tainted share and hop count."""
        self.tokens += amount
        if amount * tainted_share:
            self.tainted += amount * tainted_share
            self.hops = min(hops + 1, self.hops or hops + 1)


def filter_confirmed_token_transfers(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return confirmed non-testnet transfers with their `sent_at`, `tokens` and `payers`."""
    return transactions.where(is_confirmed(settings) & ~is_test_chain()).select(
        "_id",
        "paymentid",
        "merchantid",
        "direction",
        F.upper("currency").alias("currency"),
        F.coalesce("minedtimestamp", "createdat").alias("sent_at"),
        token_value("amount", "decimals").cast("double").alias("tokens"),
        distinct_source_wallets().alias("payers"),
    )


def trace_taint(
    transfers: DataFrame,
    destinations: DataFrame,
    rejected_wallets: DataFrame,
    slice_legs: int,
) -> DataFrame:
    """Compute each tainted transfer's `tainted_share` and minimum `hops` from a rejected wallet.

    `slice_legs` is the target number of spends and receipts per slice. It does not affect results.
    """
    distribute_package(transfers.sparkSession)
    legs = _assign_time_slices(
        materialize(_build_transfer_legs(transfers, destinations, rejected_wallets)),
        slice_legs,
    )
    pool_last_slices = materialize(
        legs.groupBy("pool").agg(F.max("slice").alias("slice"))
    )
    last_slice = pool_last_slices.agg(F.max("slice")).first()[0] or 0
    pools = transfers.sparkSession.createDataFrame(_REPLAY_SCHEMA.empty_table())
    slice_results = []
    for slice_index in range(last_slice + 1):
        current_legs = legs.where(F.col("slice") == slice_index)
        opening = semi_join(pools, current_legs, ["pool"])
        cogrouped = current_legs.groupBy("network").cogroup(opening.groupBy("network"))
        slice_results.append(
            materialize(cogrouped.applyInArrow(_replay_slice, pools.schema))
        )
        if slice_index < last_slice:
            closing = slice_results[-1].unionByName(
                anti_join(pools, current_legs, ["pool"])
            )
            pools = materialize(
                semi_join(
                    closing,
                    pool_last_slices.where(F.col("slice") > slice_index),
                    ["pool"],
                )
            )
    return (
        union_by_name(slice_results)
        .where(F.isnotnull("_id"))
        .select("_id", "tainted_share", "hops")
    )


def tainted_value_tracing(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    slice_legs: int = 500_000,
) -> DataFrame:
    """Estimate the tainted share and tainted GBP value of each outgoing transfer.

    `hops` counts the wallets between the nearest rejected one and the transfer; null if clean.
    """
    models = Models.open(spark, source_dir, settings)
    transactions = models.sources.chain_transactions
    transfers = materialize(filter_confirmed_token_transfers(transactions, settings))
    rejected_wallets = materialize(get_rejected_wallets(transactions))
    taint = trace_taint(
        transfers, models.sources.destinations, rejected_wallets, slice_legs
    )

    payouts = transfers.where(F.col("direction") == "outgoing")
    payouts = with_latest_rate(
        lookup(payouts, taint, ["_id"]), models.rates, "currency", "sent_at"
    )
    value_gbp = F.col("tokens") * F.col("rate")
    tainted_share = or_zero("tainted_share")
    return payouts.select(
        "_id",
        "paymentid",
        "merchantid",
        "currency",
        "sent_at",
        value_gbp.alias("value_gbp"),
        tainted_share.alias("tainted_share"),
        (tainted_share * value_gbp).alias("tainted_gbp"),
        "hops",
    )


def _build_transfer_legs(
    transfers: DataFrame, destinations: DataFrame, rejected_wallets: DataFrame
) -> DataFrame:
    """Split transfers into spend and receipt legs, with a `pool`, fraction (`part`) and `tokens`.

    Rejected wallets have a null pool. `tokens` is zero if the time, currency or amount is missing.
    """
    wallet_counts = get_receiving_wallets(destinations).groupBy("_id", "wallet").count()
    output_counts = destinations.groupBy(F.col("_sdc_source_key__id").alias("_id")).agg(
        F.count("*").alias("width")
    )
    receipts = lookup(
        wallet_counts,
        transfers.drop("payers").join(output_counts, "_id"),
        ["_id"],
        "inner",
    )
    receipts = receipts.withColumn("part", F.col("count") / F.col("width"))
    spends = transfers.withColumn("part", ratio(F.lit(1), F.size("payers")))
    spends = spends.withColumn("wallet", F.explode("payers")).drop("payers")

    rejected_flags = rejected_wallets.withColumn("is_rejected", F.lit(True))
    leg_amount = F.when(
        all_present("sent_at", "currency"), F.col("tokens") * F.col("part")
    )
    legs = lookup(union_by_name([spends, receipts]), rejected_flags, ["wallet"]).select(
        "_id",
        "sent_at",
        F.isnotnull("width").alias("is_receipt"),
        F.when(F.isnull("is_rejected"), F.to_json(F.array("currency", "wallet"))).alias(
            "pool"
        ),
        "part",
        or_zero(leg_amount).alias("tokens"),
    )
    return legs.where(F.isnotnull("pool") | ~F.col("is_receipt"))


def _assign_time_slices(legs: DataFrame, slice_legs: int) -> DataFrame:
    """Keep the legs of tainted networks and assign each its `network` and time `slice`."""
    transfer_node = F.concat(F.lit("transfer "), "_id")
    edges = legs.select(
        transfer_node.alias("a"), F.coalesce("pool", transfer_node).alias("b")
    )
    leg_counts = legs.groupBy("_id", "sent_at").agg(
        F.count("*").alias("legs"), F.bool_or(F.isnull("pool")).alias("is_origin")
    )
    transfers = materialize(
        lookup(leg_counts, connected_components(edges), {"node": transfer_node})
    )
    exposed = semi_join(transfers, transfers.where("is_origin"), ["component"])
    running_counts = with_running_aggregates(
        exposed, ["component"], ["sent_at", "_id"], so_far=Running(F.sum, "legs")
    )
    slice_index = F.floor((F.col("so_far") - F.col("legs")) / slice_legs)
    slices = running_counts.select(
        "_id", F.col("component").alias("network"), slice_index.alias("slice")
    )
    return materialize(
        lookup(legs, slices, ["_id"], "inner").hint("rebalance", "slice")
    )


def _replay_slice(legs: pa.Table, opening: pa.Table) -> pa.Table:
    """Replay one time slice of one network, starting from the `opening` pool balances."""
    pools = defaultdict(_Pool)
    for pool in opening.to_pylist():
        pools[pool["pool"]] = _Pool(pool["tokens"], pool["tainted"], pool["hops"])

    sort_keys = [
        (name, "ascending") for name in ("sent_at", "_id", "is_receipt", "pool")
    ]
    sorted_legs = legs.sort_by(sort_keys, null_placement="at_start")
    columns = (
        sorted_legs.select(["_id", "is_receipt", "pool", "part", "tokens"])
        .to_pydict()
        .values()
    )
    rows = []
    for transfer_id, transfer_legs in groupby(zip(*columns), key=itemgetter(0)):
        tainted_share, hops = 0.0, None
        for _, is_receipt, pool, fraction, amount in transfer_legs:
            if is_receipt:
                pools[pool].receive(amount, tainted_share, hops)
                continue
            spent_share, spent_hops = pools[pool].spend(amount) if pool else (1.0, 0)
            if spent_share:
                tainted_share = min(tainted_share + fraction * spent_share, 1.0)
                hops = spent_hops if hops is None else min(hops, spent_hops)
        if tainted_share:
            rows.append(
                {"_id": transfer_id, "tainted_share": tainted_share, "hops": hops}
            )

    network = legs["network"][0].as_py()
    for name, pool in pools.items():
        if pool.tokens:
            pool_state = {
                "tokens": pool.tokens,
                "tainted": pool.tainted,
                "hops": pool.hops,
            }
            rows.append({"network": network, "pool": name, **pool_state})
    return pa.Table.from_pylist(rows, _REPLAY_SCHEMA)
