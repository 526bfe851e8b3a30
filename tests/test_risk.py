"""Test the risk jobs with hand-calculated results, taint invariants and injected anomalies."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import make_destinations, entry, later, payment, transfer
from tillbook.risk.anomalies import unusual_payments
from tillbook.risk.fees import fee_outliers
from tillbook.risk.taint import tainted_value_tracing
from tillbook.risk.velocity import account_velocity


def test_velocity_window_excludes_payments_exactly_one_day_old(spark, source_dir):
    payments = [
        payment("huge", sourceamount="1e30", sourcecurrency="EUR"),
        payment("small", createdat=later(seconds=1)),
        payment("next day", createdat=later(days=1)),
        payment("same instant", createdat=later(days=1), sourcecurrency=None),
        payment("much later", createdat=later(days=11)),
    ]
    velocity_df = account_velocity(spark, source_dir(payments=payments))
    assert_rows(
        velocity_df.drop("accountid", "createdat"),
        [
            ("huge", 1, 9e29, 1, None),
            ("small", 2, 9e29, 2, 1.0),
            ("next day", 3, 80.0, 1, 86_399.0),
            ("same instant", 3, 80.0, 1, 86_399.0),
            ("much later", 1, 0.0, 1, 864_000.0),
        ],
    )


def test_fees_exactly_at_thresholds_are_not_outliers(spark, source_dir):
    fees = {
        "none": None,
        "half": "8",
        "low": "12",
        "high": "20",
        "half again": "24",
        "double": "32",
    }
    payments = [payment(id, sourceamount="128") for id in fees] + [
        payment("alone", merchantid="new")
    ]
    ledger = [
        entry(id, amount=fee, transactionid=id) for id, fee in fees.items() if fee
    ] * 2
    outliers_df = fee_outliers(spark, source_dir(payments=payments, ledger=ledger))
    expected = [("none", 0.125, -16.0, "under"), ("double", 0.125, 16.0, "over")]
    assert_rows(outliers_df.select("id", "usual_rate", "gap", "verdict"), expected)


def run_trace(spark, source_dir, transfer_specs, **options):
    """Trace taint through {id: (payers, payees, tokens)} in order, with wallet "bad" rejected."""
    transfers = [transfer("refused", state="rejected", sources=["bad"])]
    for minute, (id, (payers, _, tokens, *currency)) in enumerate(
        transfer_specs.items()
    ):
        event_fields = {
            "minedtimestamp": later(minutes=minute),
            "direction": "outgoing",
        }
        amount_fields = {
            "amount": str(tokens),
            "decimals": 0,
            "currency": currency[0] if currency else "USD",
        }
        transfers.append(transfer(id, sources=payers, **amount_fields, **event_fields))
    destinations = [
        row
        for id, spec in transfer_specs.items()
        for row in make_destinations(id, *spec[1])
    ]
    input_dir = source_dir(chain_transactions=transfers, destinations=destinations)
    result_df = tainted_value_tracing(spark, input_dir, **options)
    return result_df.select("_id", "tainted_share", "tainted_gbp", "hops")


def test_taint_propagates_forward_is_diluted_and_is_deducted_on_spend(
    spark, source_dir
):
    transfer_specs = {
        "too early": (["mixer"], ["out"], 10),
        "dirty": (["bad"], ["mixer", "bad"], 50),
        "clean": (["good"], ["mixer"], 75),
        "mixed": (["mixer"], ["next"], 40),
        "beyond the pool": (["next", "good", None, "next"], ["mixer"], 100),
        "looped": (["mixer"], ["out"], 16),
        "other token": (["mixer"], ["out"], 10, "EUR"),
        "clean first": (["good"], ["a"], 9900),
        "clean spent": (["a"], ["out"], 9900),
        "dirty second": (["bad"], ["a", "b"], 200),
        "all dirty": (["a", "b"], ["out"], 200),
        "clean second": (["good"], ["b"], 100),
        "all clean": (["b"], ["out"], 100),
        "a drop": (["bad"], ["sea"], 50_000),
        "the sea": (["good"], ["sea"], 10**9),
        "once": (["sea"], ["bay"], 10**9),
        "twice": (["bay"], ["out"], 10**9),
    }
    diluted_share = 50_000 / (10**9 + 50_000)
    expected_taint = {
        "dirty": (1.0, 40.0, 0),
        "mixed": (0.25, 8.0, 1),
        "beyond the pool": (0.1, 8.0, 2),
        "looped": (25 / 160, 2.0, 1),
        "dirty second": (1.0, 160.0, 0),
        "all dirty": (1.0, 160.0, 1),
        "a drop": (1.0, 40_000.0, 0),
        "once": (diluted_share, 8e8 * diluted_share, 1),
        "twice": (diluted_share, 8e8 * diluted_share, 2),
    }
    expected = [
        (id, *expected_taint.get(id, (0.0, 0.0, None))) for id in transfer_specs
    ]
    assert_rows(run_trace(spark, source_dir, transfer_specs), expected)


def test_taint_is_exact_and_conserved_across_time_slices(spark, source_dir, crowding):
    rng = random.Random(3)
    wallets = ["bad", "hub", "hub", *"abcdefgh"]
    transfer_specs = {
        f"x{i}": ([rng.choice(wallets)], rng.choices(wallets, k=2), rng.randint(1, 100))
        for i in range(200)
    }
    shares = {
        row[0]: row[1]
        for row in run_trace(
            spark, source_dir, transfer_specs, slice_legs=120
        ).collect()
    }

    balances = Counter()
    tainted_balances = Counter()
    net_taint = Counter()
    for id, ([payer], payees, tokens) in transfer_specs.items():
        debit = min(tokens, balances[payer])
        taint_sent = (
            tokens
            if payer == "bad"
            else tainted_balances[payer] * debit / (balances[payer] or 1)
        )
        assert shares[id] == pytest.approx(taint_sent / tokens, abs=1e-12)
        balances[payer], tainted_balances[payer] = (
            balances[payer] - debit,
            tainted_balances[payer] - taint_sent,
        )
        net_taint[payer] -= shares[id] * tokens
        assert payer == "bad" or net_taint[payer] > -1e-9
        for payee in payees:
            balances[payee] += Fraction(tokens, 2)
            tainted_balances[payee] += Fraction(taint_sent) / 2
            net_taint[payee] += shares[id] * tokens / 2
    assert sum(0 < share < 1 for share in shares.values()) > 100


def test_no_taint_without_rejected_payer(spark, source_dir):
    assert_rows(
        run_trace(spark, source_dir, {"x": (["a"], ["b"], 1)}), [("x", 0.0, 0.0, None)]
    )


def test_injected_anomalies_rank_first_in_review_queue(spark, source_dir):
    rng = random.Random(7)

    def make_payment(id: str, **overrides):
        amount = f"{rng.uniform(80, 125):.2f}"
        created_at = later(minutes=rng.randint(0, 170))
        return payment(
            id, **{"sourceamount": amount, "createdat": created_at, **overrides}
        )

    payments = [make_payment(f"p{n}") for n in range(300)]
    night_merchant = {
        "merchantid": "night shop",
        "sourcecurrency": "EUR",
        "createdat": later(hours=-9),
    }
    payments += [
        make_payment(f"n{n}", **night_merchant, sourceamount="5000") for n in range(60)
    ]
    payments += [
        make_payment("size", sourceamount="5000"),
        make_payment("hour", createdat=later(hours=-9)),
        make_payment("currency", sourcecurrency="EUR"),
        make_payment("wallet"),
        make_payment("newcomer", merchantid="new shop"),
        make_payment("blank", createdat=None, sourceamount="n/a", sourcecurrency=None),
    ]
    transfers = [
        transfer(
            id,
            paymentid=id,
            sources=["stranger" if id == "wallet" else "regular", None],
        )
        for id in (row["id"] for row in payments)
    ]

    input_dir = source_dir(payments=payments, chain_transactions=transfers)
    queue = sorted(
        unusual_payments(spark, input_dir).collect(), key=lambda row: row.review_rank
    )

    assert [row.review_rank for row in queue] == list(range(1, len(payments) + 1))
    assert [row.score for row in queue] == sorted(
        (row.score for row in queue), reverse=True
    )
    assert all(row.id == row.reason for row in queue[:4])
    assert queue[4].score < queue[3].score / 4
