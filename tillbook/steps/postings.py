"""Steps that transform ledger rows into classified entries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import ledger, ledger_scope, rates
from tillbook.operators.entry_types import ENTRY_TYPES
from tillbook.plans.models import Models
from tillbook.sources.tables import Sources


def exclude_test_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter the ledger to non-test merchants."""
    return Sources(spark, source_dir).ledger.where(ledger_scope.has_real_merchant())


def filter_crypto_or_manual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter the ledger to crypto product rows and manual entries."""
    return Sources(spark, source_dir).ledger.where(ledger_scope.is_crypto_or_manual())


def exclude_denylisted_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filter the ledger to rows with a valid, non-denylisted transaction ID."""
    return Sources(spark, source_dir).ledger.where(ledger_scope.has_usable_id())


def apply_revenue_cutover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exclude network fees and costs dated before the revenue cutover from the ledger."""
    return Sources(spark, source_dir).ledger.where(ledger_scope.is_past_cutover())


def convert_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert all ledger amounts to GBP, including out-of-scope rows."""
    models = Models.open(spark, source_dir)
    converted = rates.convert_ledger(models.sources.ledger, models.rates)
    return converted.select("id", "createdat", "currency", "amount", "amount_gbp")


def split_currency_by_side(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each ledger row's currency into credit and debit currency columns."""
    with_currencies = ledger.split_currency_by_side(Sources(spark, source_dir).ledger)
    return with_currencies.select(
        "id", "debitcredit", "credit_currency", "debit_currency"
    )


def flag_entry_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each ledger row counts as a credit or a debit."""
    flagged = ledger.flag_entry_sides(Sources(spark, source_dir).ledger)
    return flagged.select("id", "debitcredit", "credit_entries", "debit_entries")


def flag_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag ledger rows that are manual adjustments."""
    flagged = ledger.flag_adjustments(Sources(spark, source_dir).ledger)
    return flagged.select("id", "remarks", "pl_type")


def parse_adjustment_remarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the merchant ID, subtype and payment ID from each ledger row's remarks."""
    parsed = ledger.parse_adjustment_remarks(Sources(spark, source_dir).ledger)
    return parsed.select("id", "named_merchantid", "subtype", "paymentid")


def lookup_adjustment_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the name of the merchant referenced in each ledger row's remarks."""
    sources = Sources(spark, source_dir)
    with_merchant_names = ledger.lookup_adjustment_merchant(
        sources.ledger, sources.merchants
    )
    return with_merchant_names.select("id", "merchantname")


def bucket_ledger_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each entry's amount in the bucket column for its entry type."""
    bucket_columns = [entry_type.bucket for entry_type in ENTRY_TYPES]
    return Models.open(spark, source_dir).entries.select(
        "id", "entry_type", *bucket_columns
    )


def compute_signed_fx_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each entry's signed FX amount in GBP."""
    signed = ledger.sign_fx_entries(Models.open(spark, source_dir).entries)
    return signed.select("id", "entry_type", "debitcredit", "fx_amount_gbp")


def compute_local_revenue_and_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each entry's revenue and cost in its local currency."""
    local_amounts = ledger.local_revenue_and_cost(
        Models.open(spark, source_dir).entries
    )
    return local_amounts.select(
        "id", "entry_type", "currency", "gross_revenue_local", "cost_local"
    )
