"""Data models that transform the source tables into the payment and revenue facts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ledger import classify_entries, enrich_entries
from tillbook.operators.merchants import build_merchant_dimension
from tillbook.operators.movements import union_movements
from tillbook.operators.payment_fact import enrich_movements
from tillbook.operators.rates import convert_movements, build_daily_rates
from tillbook.operators.revenue_fact import (
    reconcile_revenue,
    aggregate_revenue_by_transaction,
)
from tillbook.operators.transactions import rollup_marks, rollup_transactions
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.tables import Sources
from tillbook.storage.workspace import materialize


class Models:
    """Exposes each model as a DataFrame for the given sources and settings, without publishing."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULTS) -> None:
        self.sources = sources
        self.settings = settings

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
    ) -> Models:
        """Create models from a directory of Parquet tables."""
        return cls(Sources(spark, source_dir), settings)

    def with_tables(self, **overrides: DataFrame) -> Models:
        """Return a copy with the given source tables replaced."""
        return Models(self.sources.with_tables(**overrides), self.settings)

    @cached_property
    def rates(self) -> DataFrame:
        """The final exchange rate per currency and day."""
        return build_daily_rates(self.sources.fx_rates, self.settings)

    @cached_property
    def movements(self) -> DataFrame:
        """Crypto merchants' payments and settlements, unioned into a common schema."""
        return union_movements(
            self.sources.settlements, self.sources.payments, self.settings
        )

    @cached_property
    def valued_movements(self) -> DataFrame:
        """Movements with their volume, deposit and exit amounts converted to GBP."""
        return convert_movements(self.movements, self.rates, self.settings)

    @cached_property
    def transaction_rollup(self) -> DataFrame:
        """The hashes and wallets of each payment's confirmed blockchain transactions."""
        sources = self.sources
        return rollup_transactions(
            sources.chain_transactions,
            sources.addresses,
            sources.destinations,
            self.settings,
        )

    @cached_property
    def merchant_dimension(self) -> DataFrame:
        """Each merchant's client, legal entity and vendors."""
        sources = self.sources
        return build_merchant_dimension(
            sources.merchants,
            sources.merchant_routes,
            sources.legal_entities,
            sources.client_names,
            self.settings,
        )

    @cached_property
    def payment_fact(self) -> DataFrame:
        """Movements enriched with transactions, merchant details and GBP values."""
        return self._enriched(self.transaction_rollup)

    @cached_property
    def lean_payment_fact(self) -> DataFrame:
        """The payment fact without hashes and wallets, which account for most of the compute."""
        sources = self.sources
        topup_flags = rollup_marks(
            sources.chain_transactions, sources.addresses, self.settings
        )
        return self._enriched(topup_flags)

    @cached_property
    def entries(self) -> DataFrame:
        """In-scope ledger entries, with their revenue and cost in GBP."""
        return classify_entries(self.sources.ledger, self.rates, self.settings)

    @cached_property
    def detailed_entries(self) -> DataFrame:
        """Ledger entries enriched with the attributes required by the revenue fact."""
        return enrich_entries(self.entries, self.sources.merchants)

    @cached_property
    def revenue_fact(self) -> DataFrame:
        """The payment fact reconciled with the ledger."""
        return reconcile_revenue(self.payment_fact, self.detailed_entries)

    @cached_property
    def transaction_revenue(self) -> DataFrame:
        """Revenue at transaction grain with all corrections enabled; the base model for reports."""
        corrected_models = Models(self.sources, self.settings.corrected())
        return aggregate_revenue_by_transaction(
            corrected_models.lean_payment_fact, corrected_models.entries
        )

    def _enriched(self, rollup: DataFrame) -> DataFrame:
        # Spark overestimates the size of chained joins. Materializing gives it the dimension's real
        # size, so it plans a broadcast join up front instead of first shuffling movements by merchant.
        dimension = materialize(self.merchant_dimension)
        return enrich_movements(
            self.movements, rollup, dimension, self.rates, self.settings
        )
