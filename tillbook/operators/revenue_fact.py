"""The revenue fact table: the payment fact reconciled with the ledger.

Logically, every fact row is joined to every ledger entry of its transaction, then grouped and
summed. Instead, each side is pre-aggregated and the sums are multiplied by the number of identical
fact rows, which gives the same results without the many-to-many fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.operators.entry_types import BUCKETS
from tillbook.operators.joins import full_outer_join, union_by_name
from tillbook.operators.ledger import sum_cost_buckets, sum_gross_buckets
from tillbook.operators.skew import find_skewed_keys, split_by_skew
from tillbook.storage.workspace import materialize

_AMOUNT_COLUMNS = (*BUCKETS, "gross_revenue_local", "cost_local")
_SIDE_COUNT_COLUMNS = ("credit_entries", "debit_entries")

# Payment columns carried into the revenue fact, in output order.
_PAYMENT_DETAIL_COLUMNS = (
    "accountid",
    "transaction_type",
    "sub_type",
    "status",
    "deposit_amount_gbp",
    "deposit_amount",
    "deposit_currency",
    "exit_amount_gbp",
    "exit_amount",
    "exit_currency",
    "txhash_count",
    "txhash",
    "wallet_address",
    "client",
    "vendor",
    "legal_entity",
)

# The top-up and transfer buckets contribute to gross revenue but are not published.
REVENUE_COLUMNS = (
    "transactionid",
    "datetime",
    "ledger_createdat",
    "gross_revenue_in_gbp",
    "cost_in_gbp",
    "net_revenue_in_gbp",
    "fee_amount_gbp",
    "network_fee_amount_gbp",
    "network_fee_coverage_amount_gbp",
    "network_internal_amount_gbp",
    "fee_refund_amount_gbp",
    "network_fee_refund_amount_gbp",
    "fx_amount_gbp",
    "gross_revenue_local",
    "cost_local",
    "currency",
    "debit_currency",
    *_SIDE_COUNT_COLUMNS,
    *_PAYMENT_DETAIL_COLUMNS,
)


def sum_ledger_amounts() -> list[Column]:
    """Return aggregates that sum each bucket and local amount; null if all inputs are null."""
    return [F.sum(name).alias(name) for name in _AMOUNT_COLUMNS]


def count_ledger_sides() -> list[Column]:
    """Return aggregates that count credit and debit entries."""
    return [F.sum(name).cast("double").alias(name) for name in _SIDE_COUNT_COLUMNS]


def first_ledger_time() -> Column:
    """Return an aggregate for the earliest ledger entry timestamp."""
    return F.min("createdat").alias("ledger_createdat")


def pick_group_labels() -> list[Column]:
    """Return aggregates for the maximum credit and debit currency, and any adjustment marker."""
    return [
        F.max(name).alias(name)
        for name in ("credit_currency", "debit_currency", "pl_type")
    ]


def rollup_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries by transaction and by the adjustment details in their remarks."""
    detail_cols = [
        F.col("paymentid").alias("named_paymentid"),
        "subtype",
        "merchantname",
    ]
    return entries.groupBy("transactionid", *detail_cols).agg(
        first_ledger_time(),
        *sum_ledger_amounts(),
        *count_ledger_sides(),
        *pick_group_labels(),
    )


def deduplicate_payments(payment_fact: DataFrame) -> DataFrame:
    """Drop the volume columns and deduplicate the fact rows, counting occurrences in `copies`."""
    group_cols = ("paymentid", "createdat", "merchantid", *_PAYMENT_DETAIL_COLUMNS)
    return payment_fact.groupBy(*group_cols).agg(F.count("*").alias("copies"))


def reconcile_ledger(payment_fact: DataFrame, entries: DataFrame) -> DataFrame:
    """Full outer join the deduplicated fact rows to their ledger totals.

    Each side is shuffled once, by ID, for both its aggregation and the join. That would send all
    rows of a skewed ID to one task, so skewed IDs are first detected from a sample. Their rows are
    aggregated before the shuffle and joined separately, in a form that can be split across tasks.
    """
    skewed_keys = find_skewed_keys(
        payment_fact.select("paymentid").union(entries.select("transactionid"))
    )
    parts = []
    if skewed_keys is not None:
        payment_fact, skewed_payments = split_by_skew(
            payment_fact, skewed_keys, ["paymentid"]
        )
        entries, skewed_entries = split_by_skew(
            entries, skewed_keys, {"paymentid": "transactionid"}
        )
        skewed_sides = deduplicate_payments(skewed_payments), rollup_entries(
            skewed_entries
        )
        parts.append(
            full_outer_join(
                *map(materialize, skewed_sides), "paymentid", "transactionid"
            )
        )

    payments = deduplicate_payments(payment_fact.repartition("paymentid"))
    totals = rollup_entries(entries.repartition("transactionid"))
    parts.append(
        payments.join(
            totals, F.col("paymentid") == F.col("transactionid"), "full_outer"
        )
    )
    return union_by_name(parts)


def rollup_reconciled(reconciled: DataFrame) -> DataFrame:
    """Multiply the ledger totals by the number of `copies` of the matching fact row."""
    copies = F.coalesce("copies", F.lit(1))
    scaled_cols = {
        name: F.col(name) * copies for name in (*_AMOUNT_COLUMNS, *_SIDE_COUNT_COLUMNS)
    }
    return reconciled.withColumns(scaled_cols).drop("copies")


def coalesce_reconciled_fields(reconciled: DataFrame) -> DataFrame:
    """Coalesce payment and ledger fields. An adjustment overrides only the transaction type."""
    return reconciled.withColumns(
        {
            "transactionid": F.coalesce("transactionid", "paymentid"),
            "datetime": F.coalesce("createdat", "ledger_createdat"),
            "transaction_type": F.coalesce("pl_type", "transaction_type"),
            "sub_type": F.coalesce("sub_type", "subtype"),
            "client": F.coalesce("client", "merchantname"),
            "currency": F.col("credit_currency"),
        }
    )


def compute_revenue(totals: DataFrame) -> DataFrame:
    """Add gross revenue, cost and net revenue. They are null, not 0, without ledger entries."""
    gross = sum_gross_buckets()
    cost = sum_cost_buckets()
    return totals.withColumns(
        {
            "gross_revenue_in_gbp": gross,
            "cost_in_gbp": cost,
            "net_revenue_in_gbp": gross - cost,
        }
    )


def reconcile_revenue(payment_fact: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the revenue fact from the payment fact and the detailed ledger entries."""
    return (
        reconcile_ledger(payment_fact, entries)
        .transform(rollup_reconciled)
        .transform(coalesce_reconciled_fields)
        .transform(compute_revenue)
        .select(*REVENUE_COLUMNS)
    )


def aggregate_revenue_by_transaction(
    payment_fact: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row per transaction, counting each fact row and ledger entry exactly once.

    The inputs are unioned and aggregated together, so there is a single shuffle and partial
    aggregation reduces skewed transactions before it. Attributes come from the earliest fact row;
    if there is none, the timestamp and merchant come from the ledger entries.
    """
    sort_cols = []
    for name in ("createdat", "transaction_type", "merchantid"):
        sort_cols += [F.isnull(name).alias(f"no_{name}"), name]
    movements = payment_fact.where(F.col("paymentid").isNotNull()).select(
        F.col("paymentid").alias("transactionid"),
        F.struct(*sort_cols, "client", "legal_entity", "vendor").alias("movement"),
        "volume_gbp",
    )
    postings = entries.select(
        "transactionid", "createdat", "merchantid", "gross_gbp", "cost_gbp"
    )
    totals = (
        union_by_name([movements, postings])
        .groupBy("transactionid")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("movement", "createdat", "merchantid")
            ],
            F.count("movement").alias("movements"),
            F.count_if(F.isnull("movement")).alias("entries"),
            *[
                total(name).alias(name)
                for name in ("volume_gbp", "gross_gbp", "cost_gbp")
            ],
        )
    )

    first_movement = F.col("movement")

    def resolve_field(name: str) -> Column:
        return F.when(first_movement.isNull(), F.col(name)).otherwise(
            first_movement[name]
        )

    return totals.select(
        "transactionid",
        resolve_field("createdat").alias("datetime"),
        first_movement["transaction_type"].alias("transaction_type"),
        resolve_field("merchantid").alias("merchantid"),
        *[
            first_movement[name].alias(name)
            for name in ("client", "legal_entity", "vendor")
        ],
        "movements",
        "entries",
        "volume_gbp",
        "gross_gbp",
        "cost_gbp",
        (F.col("gross_gbp") - F.col("cost_gbp")).alias("net_gbp"),
    )
