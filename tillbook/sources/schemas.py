"""Source table schemas. Schemas are always declared, never inferred.

Timestamps are `timestamp_ntz` in UTC, and amounts are strings. `loadedat` is the time a row was
loaded into the warehouse. Child tables store the parent key in `_sdc_source_key_<key>` and the
array position in `_sdc_level_0_id`.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql.types import StructType

SCHEMAS = {
    "payments": """
        id string, createdat timestamp_ntz, type string, subtype string, status string,
        sourceamount string, paidamount string, overpaidamount string, underpaidamount string,
        sourcecurrency string, targetamount string, targetcurrency string,
        merchantid string, accountid string, loadedat timestamp_ntz
    """,
    "settlements": """
        id string, transactionid string, createdat timestamp_ntz, internalstatus string,
        amount string, currency string, merchantid string, accountid string, loadedat timestamp_ntz
    """,
    "chain_transactions": """
        _id string, __v int, paymentid string, addressid string, txhash string, state string,
        merchantid string, amount string, decimals int, currency string, maincurrency string,
        direction string, provider string, istestnet boolean, issandbox boolean,
        sources array<string>, minedtimestamp timestamp_ntz, createdat timestamp_ntz,
        updatedat timestamp_ntz, loadedat timestamp_ntz
    """,
    "addresses": "id string, externalid string, type string",
    "destinations": "_sdc_source_key__id string, _sdc_level_0_id int, address string",
    "transaction_documents": "deliveryid bigint, receivedat timestamp_ntz, body string",
    "ledger": """
        id string, transactionid string, transactiontype string, amount string, currency string,
        debitcredit string, createdat timestamp_ntz, merchantid string, accountid string,
        paymentmethod string, remarks string, loadedat timestamp_ntz
    """,
    "merchants": "id string, merchantname string, issuerentityid string",
    "merchant_routes": "_sdc_source_key_id string, _sdc_level_0_id int, vendor string",
    "legal_entities": "entityid string, entityname string",
    "client_names": "manual_name string, registered_company_name string, sourcename string",
    "fx_rates": """
        dateday date, basecurrency string, targetcurrency string,
        rate decimal(17,10), rawinverseamount decimal(17,10)
    """,
}

# Inputs to the two fact tables: every source except the raw document feed.
MODEL_SOURCES = tuple(name for name in SCHEMAS if name != "transaction_documents")

# Lookup tables, which are updated in place and have no load timestamp.
LOOKUP_SOURCES = (
    "merchants",
    "merchant_routes",
    "legal_entities",
    "client_names",
    "fx_rates",
)

# The payment ID column in each incrementally loaded source of the payment fact table.
PAYMENT_ID_COLUMNS = {
    "payments": "id",
    "settlements": "transactionid",
    "chain_transactions": "paymentid",
}

# Tables that are loaded incrementally.
REPLICATED_SOURCES = (*PAYMENT_ID_COLUMNS, "ledger")


class Drift(NamedTuple):
    """Sorted, lowercase names of columns that differ between the stored and declared schemas."""

    missing: list[str]
    mistyped: list[str]
    extra: list[str]

    @classmethod
    def of_all(cls, drifts: Iterable["Drift"]) -> "Drift":
        """Return the union of one or more drift results."""
        return cls(*(sorted(set().union(*names)) for names in zip(*drifts)))


def detect_schema_drift(table: str, columns: Iterable[tuple[str, str]]) -> Drift:
    """Compare column names and types with the declared schema, ignoring name case and order."""
    schema = StructType.fromDDL(SCHEMAS[table])
    expected = {field.name: field.dataType.simpleString() for field in schema}
    actual = {name.lower(): dtype for name, dtype in columns}
    return Drift(
        missing=sorted(expected.keys() - actual.keys()),
        mistyped=sorted(
            name for name in expected.keys() & actual if expected[name] != actual[name]
        ),
        extra=sorted(actual.keys() - expected.keys()),
    )
