"""Builders for small source tables in tests. All rows are synthetic.

Each builder returns a default row for its table; keyword arguments override individual columns.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.schemas import SCHEMAS

Record = dict[str, Any]

NOON = datetime(2020, 6, 1, 12)
MERCHANT_ID = "PM-00CR1"


def later(**offset: float) -> datetime:
    """Return `NOON` shifted by the given `timedelta` arguments."""
    return NOON + timedelta(**offset)


def payment(id: str = "p1", **columns: Any) -> Record:
    """Build a paid invoice that converts 100 USD to 90 EUR."""
    return {
        "id": id,
        "createdat": NOON,
        "type": "payment",
        "subtype": "invoice",
        "status": "paid",
        "sourceamount": "100",
        "paidamount": "100",
        "sourcecurrency": "USD",
        "targetamount": "90",
        "targetcurrency": "EUR",
        "merchantid": MERCHANT_ID,
        "accountid": "account",
        "loadedat": columns.get("createdat") or NOON,
        **columns,
    }


def settlement(id: str = "s1", **columns: Any) -> Record:
    """Build a completed settlement of 50 EUR."""
    return {
        "id": id,
        "transactionid": f"t-{id}",
        "createdat": NOON,
        "internalstatus": "COMPLETED",
        "amount": "50",
        "currency": "EUR",
        "merchantid": MERCHANT_ID,
        "accountid": "account",
        "loadedat": NOON,
        **columns,
    }


def entry(
    id: str = "e1", kind: str | None = "FEE", amount: str = "10", **columns: Any
) -> Record:
    """Build a USD ledger credit for payment `p1`."""
    return {
        "id": id,
        "transactionid": "p1",
        "transactiontype": kind,
        "amount": amount,
        "currency": "USD",
        "debitcredit": "CREDIT",
        "createdat": NOON,
        "merchantid": MERCHANT_ID,
        "accountid": "account",
        "paymentmethod": "CRYPTO",
        "loadedat": NOON,
        **columns,
    }


def transfer(id: str = "x1", **columns: Any) -> Record:
    """Build a confirmed incoming transfer of 100 USD tokens for payment `p1`."""
    return {
        "_id": id,
        "__v": 0,
        "paymentid": "p1",
        "txhash": f"hash-{id}",
        "state": "confirmed",
        "merchantid": MERCHANT_ID,
        "amount": "100000000",
        "decimals": 6,
        "currency": "USD",
        "maincurrency": "ETH",
        "direction": "incoming",
        "sources": ["payer"],
        "createdat": NOON,
        "updatedat": NOON,
        "loadedat": NOON,
        **columns,
    }


def make_destinations(transfer_id: str, *wallets: str | None) -> list[Record]:
    """Build a transfer's destination rows, one per wallet, in order."""
    return [
        {
            "_sdc_source_key__id": transfer_id,
            "_sdc_level_0_id": position,
            "address": wallet,
        }
        for position, wallet in enumerate(wallets)
    ]


def make_routes(merchant_id: str, *vendors: str | None) -> list[Record]:
    """Build a merchant's route rows, one per vendor, in order."""
    return [
        {
            "_sdc_source_key_id": merchant_id,
            "_sdc_level_0_id": position,
            "vendor": vendor,
        }
        for position, vendor in enumerate(vendors)
    ]


def rate(
    currency: str, value: str | None, raw: str | None, day: date = NOON.date()
) -> Record:
    """Build an FX rate row for converting `currency` to GBP."""
    return {
        "dateday": day,
        "basecurrency": "GBP",
        "targetcurrency": currency,
        "rate": value and Decimal(value),
        "rawinverseamount": raw and Decimal(raw),
    }


def document(id: str = "x1", updated: datetime = NOON, **fields: Any) -> Record:
    """Build a transaction document. Pass `sources` and `destinations` as lists of addresses."""
    details = {
        side: [{"address": wallet} for wallet in fields.pop(side)]
        for side in ("sources", "destinations")
        if side in fields
    }
    updated_at = {"$date": updated.isoformat(timespec="milliseconds") + "Z"}
    return {
        "_id": {"$oid": id},
        "updatedAt": updated_at,
        "__v": 0,
        "details": details,
        **fields,
    }


def delivery(
    id: int, body: Record | str | None, received_at: datetime = NOON
) -> Record:
    """Build a document feed row, serializing a dict body to JSON."""
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"deliveryid": id, "receivedat": received_at, "body": text}


DEFAULT_TABLES = {
    "payments": [payment()],
    "ledger": [entry()],
    "merchants": [{"id": MERCHANT_ID, "merchantname": "Shop", "issuerentityid": "uk"}],
    "merchant_routes": make_routes(MERCHANT_ID, "acme"),
    "legal_entities": [{"entityid": "uk", "entityname": "Till UK"}],
    "fx_rates": [rate("USD", "0.80", "0.75"), rate("EUR", "0.90", "0.85")],
}


def arrow_table(schema: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a source table name or a DDL string."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Record | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or from tuples in column order."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = (
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    )
    return spark.createDataFrame(arrow_table(schema, records), spark_schema)


def write_sources(source_dir: Path, files: int = 1, **tables: Iterable[Record]) -> str:
    """Write all source tables. Omitted tables use `DEFAULT_TABLES`, or are empty if not listed.

    Each table is a single Parquet file, or a directory of `files` part files with the rows
    distributed round-robin.
    """
    for name in SCHEMAS:
        rows, table_path = (
            list(tables.get(name, DEFAULT_TABLES.get(name, []))),
            source_dir / f"{name}.parquet",
        )
        paths = (
            [table_path]
            if files == 1
            else [table_path / f"{n}.parquet" for n in range(files)]
        )
        for file_index, path in enumerate(paths):
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(arrow_table(name, rows[file_index::files]), path)
    return str(source_dir)
