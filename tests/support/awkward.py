"""Synthetic source tables sampled from small pools of edge-case values.

Nulls, ties, duplicates, hot keys and values on either side of every boundary are common here,
whereas real data has them in about one row in thousands.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.tables import (
    Record,
    delivery,
    make_destinations,
    document,
    entry,
    rate,
    make_routes,
    write_sources,
)
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING

# Treat a key with only a few rows as skewed, and stop AQE from coalescing its partitions.
SKEW_CONF = {
    MAX_GROUP_ROWS_SETTING: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

MERCHANTS = ["PM-00CR1"] * 6 + [f"PM-00CR{n}" for n in range(2, 9)]
MERCHANTS += ["pm-00cr1", "PM-00FI1", "xx-1", "XX-1", "", None]
NAMES = [
    "Shop",
    "Shop ",
    "shpo",
    "Café 🙂",
    "cafe 🙂",
    "Demo Shop",
    "Pandemonium",
    "A",
    "",
    None,
]
CURRENCIES = ["USD"] * 6 + ["EUR", "EUR", "GBP", "BTC", "usd", "", None]
AMOUNTS = [
    "103.7",
    "11.3",
    "7.19",
    "0.37",
    "2531.1",
    "59",
    "997.03",
    " 12.5 ",
    "1.2e-3",
    "+3E2",
]
AMOUNTS *= 2
AMOUNTS += [
    "-4.1",
    "0",
    "-0",
    ".5",
    "5.",
    "0.123456785",
    "",
    "NaN",
    "12,50",
    "1d",
    "7\n",
    None,
]
STATES = ["confirmed"] * 8 + [
    "pending",
    "pending",
    "failed",
    "rejected",
    "CONFIRMED",
    None,
]
WALLETS = (
    ["hub"] * 12 + [f"w{n}" for n in range(150)] + ["W1", "é", "", None, None, None]
)
METHODS = ["CRYPTO"] * 5 + ["CRYPTO_PAYOUT", "crypto", "CARD", None, None]
ENTRY_TYPES = """FEE FEE FEE FEE fee NETWORK_FEE NETWORK_FEE_COVERAGE NETWORK_INTERNAL FEE_REFUND
    fee_refund NETWORK_FEE_REFUND TOPUP_EXTERNAL TRANSFER_EXTERNAL FX fx OTHER""".split() + [
    None
]

# The legacy date, the cutover, both New York DST transitions, and the start of the latest load.
ANCHORS = [datetime(2000, 1, 2), datetime(2020, 1, 1), datetime(2020, 1, 1)]
ANCHORS += [
    datetime(2020, 3, 8, 2),
    datetime(2020, 11, 1, 1),
    datetime(2020, 12, 1),
] * 3
OFFSETS = [
    0,
    0,
    0,
    -0.001,
    60,
    120,
    180.001,
    1800,
    3600,
    3600.001,
    86_400,
    -86_400,
    90_000,
]
DELAYS = [0, 5, 5, 3600, 86_400, 86_400.5, 259_200, 259_200.001, -1, 4_000_000]


class _RandomSourceGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = (
            ["p0"] * 70 + [f"p{n}" for n in range(150)] + ["t0", "t1", "", None] * 3
        )

    def one(self, *choices):
        return self.random.choice(choices)

    def some(self, pool: list) -> list:
        return self.random.choices(pool, k=self.one(0, 1, 1, 1, 1, 2, 2, 4))

    def time(self) -> datetime:
        return self.one(*ANCHORS) + timedelta(seconds=self.one(*OFFSETS))

    def common(self) -> Record:
        created_at = self.time()
        return {
            "createdat": self.one(*[created_at] * 15, None),
            "loadedat": created_at + timedelta(seconds=self.one(*DELAYS)),
            "merchantid": self.one(*MERCHANTS),
            "accountid": self.one("a", "a", "a", "b", "c", None),
        }

    def payment(self, index: int) -> Record:
        amount_prefixes = ("source", "paid", "overpaid", "underpaid", "target")
        statuses = [
            "paid"
        ] * 5 + "PAID credit overpaid underpaid expired Failed".split()
        return {
            "id": f"p{index}",
            "type": self.one("payment", "payment", "Deposit", "payout", "PAYOUT", None),
            "subtype": self.one(
                "invoice", "invoice", "direct", "Invoice", "recurring", None
            ),
            "status": self.one(*statuses, None),
            "sourcecurrency": self.one(*CURRENCIES),
            "targetcurrency": self.one(*CURRENCIES),
            **{f"{prefix}amount": self.one(*AMOUNTS) for prefix in amount_prefixes},
            **self.common(),
        }

    def settlement(self, index: int) -> Record:
        return {
            "id": f"p{index}",
            "transactionid": self.one("t0", "t0", "t1", f"t{index}", "p0", "p1", None),
            "internalstatus": self.one("completed", "COMPLETED", "Pending", None),
            "amount": self.one(*AMOUNTS),
            "currency": self.one(*CURRENCIES),
            **self.common(),
        }

    def transfer(self, index: int) -> Record:
        units = (
            "103700000",
            "59000000",
            "0059",
            "123456789012345678901234567890123456",
            "1.5",
            "",
        )
        return {
            "_id": f"x{index}",
            "__v": self.one(0, 0, 0, 1, 2, None),
            "paymentid": self.one(*self.ids),
            "addressid": self.one("ad0", "ad0", "ad1", "ad2", "ad3", "gone", None),
            "txhash": self.one("aa", "AA", "bb", f"h{index}", f"h{index}", "", None),
            "state": self.one(*STATES),
            "amount": self.one(*units, None),
            "decimals": self.one(6, 6, 6, 0, 18, 19, None),
            "currency": self.one(*CURRENCIES),
            "maincurrency": self.one("ETH", "ETH", "BTC", None),
            "direction": self.one("incoming", "incoming", "incoming", "outgoing", None),
            "provider": self.one("vault", "safe", None),
            "istestnet": self.one(*[False] * 12, True, None),
            "issandbox": self.one(*[False] * 12, True, None),
            "sources": self.one(*[self.some(WALLETS)] * 12, None),
            "minedtimestamp": self.one(self.time(), self.time(), None),
            "updatedat": self.one(*[self.time()] * 8, None),
            **self.common(),
        }

    def entry(self, index: int) -> Record:
        adjustment_ids = [f"j{n}" for n in range(40)]
        referenced_id = self.one(
            *adjustment_ids * 3, *self.ids[60:90], "t0", "", "gone"
        )
        subtype = self.one("refund", "Refund", "goodwill", "")
        encoded = f"ops#{self.one(*MERCHANTS) or ''}#{subtype}#note#{referenced_id}"
        remarks = [
            "",
            "plain",
            "ticket #7",
            'a "quote", a \\ and a\r\nbreak ',
            f"{encoded}#more",
        ]
        nil_uuid = "00000000-0000-0000-0000-000000000000"
        return {
            "id": f"e{index}",
            "transactionid": self.one(
                *self.ids, *adjustment_ids * 2, nil_uuid, nil_uuid
            ),
            "transactiontype": self.one(*ENTRY_TYPES),
            "amount": self.one(*AMOUNTS),
            "currency": self.one(*CURRENCIES),
            "debitcredit": self.one(
                "CREDIT", "CREDIT", "DEBIT", "credit", "Debit", None
            ),
            "paymentmethod": self.one(*METHODS),
            "remarks": self.one(*[None] * 10, *[encoded] * 7, *remarks),
            **self.common(),
        }

    def ledger(self, size: int) -> list[Record]:
        entries = [self.entry(index) for index in range(size)]
        reposted = [
            {**original, "id": f"{original['id']}-{n}", "createdat": self.time()}
            for original in entries[:6]
            for n in range(20)
        ]
        fees = [
            entry(
                f"f{n}",
                amount=self.one(*AMOUNTS),
                transactionid=f"p{n}",
                **self.common(),
            )
            for n in range(280)
        ]
        return entries + reposted + fees + self.random.choices(entries, k=size // 10)

    def delivery(self, index: int) -> Record:
        fields = document(
            f"x{self.one(0, 0, 0, 1, 2, *range(290, 310))}",
            self.time(),
            __v=self.one(0, 1, 2, None),
            state=self.one(
                "pending", "pending", "pending", "confirmed", "Pending", None
            ),
            paymentId=self.one(*self.ids),
            mainCurrency=self.one("ETH", "BTC"),
            isTestnet=self.one(False, True, None),
            minedTimestamp=self.one(
                {"$date": "2020-03-08T02:30:00Z"}, {"$date": "soon"}, None
            ),
            memo=self.one("{text}", 1.5, [[1, None], {"a": []}], {}),
            **{
                side: self.some(WALLETS)
                for side in self.some(["sources", "destinations"])
            },
        )
        body = json.dumps(
            fields, indent=self.one(None, 2), sort_keys=self.one(False, True)
        )
        # Deliberately corrupted bodies.
        invalid = [
            None,
            "",
            "null",
            body[:-9],
            body + " x",
            f"[{body}]",
            body.replace("$oid", "id"),
        ]
        invalid += [json.dumps({**fields, "_id": {"$oid": oid}}) for oid in ("", 7)]
        invalid += [
            json.dumps({**fields, "updatedAt": {"$date": "2020-02-30T00:00:00Z"}})
        ]
        return delivery(index, self.one(*[body] * 50, *invalid), self.time())

    def rates(self) -> list[Record]:
        days = {
            (anchor + timedelta(days=n)).date()
            for anchor in ANCHORS
            for n in (-20, -1, 0, 1)
        }
        quotes = [f"{self.random.uniform(0.5, 3):.10f}" for _ in range(14)] + [None]
        return [
            {
                **rate(currency, self.one(*quotes), self.one(*quotes), day),
                "basecurrency": base,
            }
            for day in sorted(days - {date(2020, 12, 2)})
            for currency in ("USD", "EUR", "GBP", "BTC")
            for base in ("GBP", "EUR")
            if self.random.random() < 0.9
        ]


def write_edge_case_sources(source_dir: Path, seed: int = 1) -> str:
    """Write all source tables, a few hundred rows each, and return the directory path."""
    generator = _RandomSourceGenerator(seed)
    merchant_ids = sorted({id for id in MERCHANTS if id is not None} - {"PM-00CR8"})
    settlements = [generator.settlement(index) for index in range(40)]
    address_fields = [
        ("shop", "deposit"),
        ("my TopUp", None),
        (None, "TOPUP"),
        (None, None),
    ]
    entities = [
        ("uk", "UK"),
        ("uk", "UK"),
        ("eu", "EU 2"),
        ("eu", "EU"),
        ("us", None),
        (None, ""),
    ]
    issuer_ids = ["uk", "eu", "us", "gone", None]
    return write_sources(
        source_dir,
        files=3,
        payments=[generator.payment(index) for index in range(300)],
        settlements=settlements
        + [{**row, "id": f"retry-{row['id']}"} for row in settlements[:10]],
        chain_transactions=[generator.transfer(index) for index in range(300)],
        addresses=[
            {"id": f"ad{index}", "externalid": external_id, "type": address_type}
            for index, (external_id, address_type) in enumerate(address_fields)
        ],
        destinations=[
            row
            for n in range(305)
            for row in make_destinations(f"x{n}", *generator.some(WALLETS))
        ],
        transaction_documents=[generator.delivery(index) for index in range(200)],
        ledger=generator.ledger(900),
        merchants=[
            {
                "id": id,
                "merchantname": name,
                "issuerentityid": generator.one(*issuer_ids),
            }
            for id, name in zip(merchant_ids, ["Sh", *NAMES, "Shopping", "Shops"])
        ],
        merchant_routes=[
            row
            for id in [*merchant_ids, "PM-00CR8"]
            for row in make_routes(
                id, *generator.some(["acme", "acme", "Zed", "", None])
            )
        ],
        legal_entities=[{"entityid": id, "entityname": name} for id, name in entities],
        client_names=[
            {
                "manual_name": generator.one(*NAMES[::2], "Shop", "Cafe 🙃", None),
                "registered_company_name": generator.one(
                    "Ltd", "Ltd", "Plc\n2", "DEMO Co", "", None
                ),
                "sourcename": generator.one(
                    "prd-merchants", "prd-merchants", "PRD-merchants", None
                ),
            }
            for _ in range(16)
        ],
        fx_rates=generator.rates(),
    )
