"""Configurable business rules for the models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date
from typing import Any

_CHOICES = {
    "exit_rate": ("source", "target"),
    "transaction_grain": ("mark", "payment"),
    "route_grain": ("route", "merchant"),
    "merchant_filter": ("recorded", "resolved"),
}


@dataclass(frozen=True)
class Settings:
    """Rules that define the scope of the crypto business and which known data issues to correct.

    The defaults reproduce the fact tables as finance has always published them. Each of the last
    six fields can correct one known issue in those tables; `corrected` enables all corrections.

    Attributes:
        merchant_prefix: ID prefix of crypto merchants.
        legacy_direct_until: Last date on which a payment without a subtype is treated as direct.
        confirmed_state: State of a completed blockchain transaction.
        topup_marker: Case-insensitive text that identifies a top-up address.
        demo_marker: Case-insensitive text that identifies a demo client.
        client_name_source: Source name that selects the merchant rows of the client-name sheet.
        reporting_currency: Base currency of the FX rates used for every `*_gbp` column.
        test_merchant_prefix: ID prefix of test merchants in the ledger.
        crypto_methods: Ledger payment methods that belong to the crypto product.
        denied_transaction_ids: Placeholder transaction IDs found on invalid postings.
        revenue_cutover: First date on which network fees and costs are included.
        exit_rate: "source" converts the exit amount at the source currency's raw quote; "target"
            uses the rate of the amount's own currency.
        transaction_grain: "mark" produces separate rows for a payment's top-up and non-top-up
            transactions; "payment" produces one row per payment.
        route_grain: "route" produces one row per merchant route and matching sheet row;
            "merchant" produces one row per merchant, listing its vendors.
        manual_subtypes: Case-insensitive subtypes of manual entries to include. None includes
            every manual entry that has remarks.
        link_adjustments: Whether to book an adjustment on the payment referenced in its remarks.
        merchant_filter: "recorded" filters entries by their own merchant ID; "resolved" first
            fills missing IDs from the remarks.
    """

    merchant_prefix: str = "PM-00CR"
    legacy_direct_until: date = date(2000, 1, 1)
    confirmed_state: str = "confirmed"
    topup_marker: str = "topup"
    demo_marker: str = "demo"
    client_name_source: str = "prd-merchants"
    reporting_currency: str = "GBP"
    test_merchant_prefix: str = "xx"
    crypto_methods: tuple[str, ...] = (
        "CRYPTO",
        "CRYPTO_DEPOSIT",
        "CRYPTO_PAYMENT",
        "CRYPTO_PAYOUT",
    )
    denied_transaction_ids: tuple[str, ...] = (
        "00000000-0000-0000-0000-000000000000",
        "ffffffff-ffff-ffff-ffff-ffffffffffff",
    )
    revenue_cutover: date = date(2020, 1, 1)

    exit_rate: str = "source"
    transaction_grain: str = "mark"
    route_grain: str = "route"
    manual_subtypes: tuple[str, ...] | None = None
    link_adjustments: bool = False
    merchant_filter: str = "recorded"

    def __post_init__(self) -> None:
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )

    def corrected(self) -> Settings:
        """Return a copy with the corrections for all known data issues enabled."""
        return replace(
            self,
            exit_rate="target",
            transaction_grain="payment",
            route_grain="merchant",
            manual_subtypes=(
                ("refund",) if self.manual_subtypes is None else self.manual_subtypes
            ),
            link_adjustments=True,
            merchant_filter="resolved",
        )

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed JSON object with ISO dates. Missing fields use defaults."""
        defaults = {field.name: field.default for field in fields(cls)}
        if unknown := sorted(set(values) - set(defaults)):
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        return cls(
            **{
                name: _coerce_setting(name, value, defaults[name])
                for name, value in values.items()
            }
        )


def _coerce_setting(name: str, value: Any, default: Any) -> Any:
    """Coerce a JSON value to the type of its default. A None default means an optional tuple."""
    if isinstance(default, date) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(default, tuple | None) and isinstance(value, list):
        return tuple(value)
    if type(value) is not type(default):
        raise ValueError(f"{name} cannot be {value!r}")
    return value


DEFAULTS = Settings()
