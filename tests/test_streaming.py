"""Tests for streaming jobs across micro-batches, restarts and failures."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows
from tests.support.events import recorded
from tests.support.tables import (
    NOON,
    DEFAULT_TABLES,
    MERCHANT_ID,
    arrow_table,
    delivery,
    document,
    entry,
    later,
    payment,
    settlement,
    transfer,
)
from tillbook import Models, PublishedTable, Sources
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import SchemaMismatch
from tillbook.streaming.confirmations import stream_payment_confirmations
from tillbook.streaming.documents import (
    stream_stuck_transactions,
    stream_transaction_state,
)
from tillbook.streaming.facts import (
    stream_daily_revenue,
    stream_ledger_matching,
    stream_payment_fact,
)
from tillbook.streaming.sinks import Pace
from tillbook.streaming.traffic import stream_payment_bursts, stream_volume_windows


class LandingZone:
    """Source and target folders for one job, seeded with reference data only."""

    def __init__(self, spark, base_dir: Path, stop_at_commit) -> None:
        self.spark = spark
        self.folder = base_dir / "landing"
        self.target = str(base_dir / "target")
        self._numbers = count()
        self._stop_at_commit = stop_at_commit
        seed_data = {**DEFAULT_TABLES, "payments": [], "ledger": []}
        self.land(**{name: seed_data.get(name, []) for name in SCHEMAS})

    def land(self, **tables) -> None:
        for name, rows in tables.items():
            path = self.folder / f"{name}.parquet" / f"{next(self._numbers)}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            staging_path = path.with_name(f".{path.name}")
            pq.write_table(arrow_table(name, rows), staging_path)
            staging_path.rename(path)

    def run(self, job, **tables):
        """Write the input rows, run the job on all available data, and return its result."""
        self.land(**tables)
        return job(Sources(self.spark, self.folder), self.target).wait()

    def run_with_failure(self, job, failing_table: str, **tables):
        """Run the job with an injected commit failure on `failing_table`, then retry it."""
        self._stop_at_commit(failing_table, self.table(failing_table).version() + 1)
        with pytest.raises(StreamingQueryException, match="stopped"):
            self.run(job, **tables)
        return self.run(job)

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.target}/{name}")


@pytest.fixture
def landing(spark, tmp_path, configure, stop_at_commit):
    configure({"spark.sql.shuffle.partitions": "2"})
    return LandingZone(spark, tmp_path, stop_at_commit)


@pytest.fixture
def lose_acknowledgement(monkeypatch):
    """Fail the micro-batch just after the next successful commit to the named table."""

    def inject_failure(table_name: str) -> None:
        original_commit = PublishedTable._commit
        pending = [table_name]

        def commit_then_fail(table, manifest):
            original_commit(table, manifest)
            if pending and table.path.endswith(f"/{table_name}"):
                raise OSError(f"lost contact after writing {pending.pop()}")
            return table

        monkeypatch.setattr(PublishedTable, "_commit", commit_then_fail)

    return inject_failure


def test_stale_version_does_not_overwrite_latest_state(landing):
    latest = delivery(
        1, document(updated=later(hours=1), state="confirmed"), later(hours=2)
    )
    landing.run(
        stream_transaction_state, transaction_documents=[latest, delivery(2, "{")]
    )
    late_batch = [
        delivery(3, document(state="pending", __v=5)),
        delivery(4, document("x2")),
    ]
    states = landing.run_with_failure(
        stream_transaction_state, "transaction_state", transaction_documents=late_batch
    )
    assert_rows(
        states.select("_id", "state", "deliveries", "first_received"),
        [("x1", "confirmed", 2, NOON), ("x2", None, 1, NOON)],
    )
    assert_rows(
        landing.table("transaction_state_rejects").read().select("deliveryid"), [(2,)]
    )


def test_each_stuck_transaction_raises_one_alert(landing):
    delivery_ids = count()

    def deliveries(*events):
        return [
            delivery(
                next(delivery_ids), document(id, state=state), later(minutes=minute)
            )
            for id, state, minute in events
        ]

    batch1 = deliveries(
        *[(id, "pending", 0) for id in ("silent", "slow", "just in time")]
    )
    batch1 += deliveries(
        ("overtaken", "confirmed", 0), ("slow", None, 5), ("recent", "pending", 60)
    )
    assert landing.run(
        stream_stuck_transactions, transaction_documents=batch1
    ).isEmpty()

    batch2 = deliveries(("just in time", "failed", 60), ("overtaken", "pending", 61))
    alerts = landing.run_with_failure(
        stream_stuck_transactions,
        "stuck_transactions_watchlist",
        transaction_documents=batch2,
    )
    overdue = [("silent", later(hours=1)), ("slow", later(hours=1))]
    assert_rows(alerts.select("_id", "deadline"), overdue)

    batch3 = deliveries(
        ("slow", "confirmed", 500), ("silent", "pending", 500), ("last", "pending", 500)
    )
    alerts = landing.run(stream_stuck_transactions, transaction_documents=batch3)
    assert_rows(
        alerts.select("_id", "deadline"), [*overdue, ("recent", later(hours=2))]
    )


def test_streaming_payment_fact_matches_batch(spark, landing, lose_acknowledgement):
    landing.run(
        stream_payment_fact, payments=[payment()], chain_transactions=[transfer()]
    )
    retries = [settlement(id, transactionid="t") for id in ("s1", "s2")]
    lose_acknowledgement("live_payment_fact")
    with pytest.raises(StreamingQueryException, match="lost contact"):
        landing.run(
            stream_payment_fact,
            payments=[payment("p2", createdat=None)],
            settlements=retries,
        )

    streaming_fact = landing.run(stream_payment_fact)
    assert streaming_fact.count() == 4
    assert_rows(streaming_fact, Models.open(spark, landing.folder).payment_fact)


def test_daily_revenue_deduplicates_and_counts_late_entries_by_event_date(landing):
    future_entry = entry("e2", createdat=later(days=400))
    landing.run(stream_daily_revenue, ledger=[entry(), entry(), future_entry])
    late_batch = [
        entry(),
        entry("e3", "NETWORK_INTERNAL", "5"),
        entry("e4", createdat=None),
    ]
    assert_rows(
        landing.run_with_failure(
            stream_daily_revenue, "daily_revenue", ledger=late_batch
        ),
        [
            (MERCHANT_ID, NOON.date(), 2, 0, 8.0, 4.0, 4.0),
            (MERCHANT_ID, later(days=400).date(), 1, 1, 0.0, 0.0, 0.0),
            (MERCHANT_ID, None, 1, 1, 0.0, 0.0, 0.0),
        ],
    )


def test_ledger_matching_is_independent_of_arrival_order(landing):
    def states(df):
        return df.select("transactionid", "movements", "entries", "match_state")

    early_entry = entry("e2", transactionid="t-s1")
    matching = landing.run(
        stream_ledger_matching, payments=[payment()], ledger=[early_entry]
    )
    assert_rows(
        states(matching), [("p1", 1, 0, "movement_only"), ("t-s1", 0, 1, "ledger_only")]
    )

    next_batch = {"settlements": [settlement()], "ledger": [entry(), early_entry]}
    matching = landing.run_with_failure(
        stream_ledger_matching, "ledger_matching", **next_batch
    )
    assert_rows(states(matching), [("p1", 1, 1, "matched"), ("t-s1", 1, 1, "matched")])


def test_confirmation_retracts_unconfirmed_row(landing):
    confirmations = landing.run(
        stream_payment_confirmations,
        payments=[payment("p1"), payment("never", createdat=later(days=400))],
        chain_transactions=[transfer("early", paymentid="p2")],
    )
    assert_rows(
        confirmations.select("paymentid", "_id"), [("p1", None), ("never", None)]
    )

    delays = {"at once": 0, "at the limit": 3600, "too late": 3600.001, "too early": -1}
    confirmations = landing.run_with_failure(
        stream_payment_confirmations,
        "payment_confirmations",
        payments=[payment("p2")],
        chain_transactions=[
            transfer(id, updatedat=later(seconds=s)) for id, s in delays.items()
        ],
    )
    assert_rows(
        confirmations.select("paymentid", "_id"),
        [("p1", "at once"), ("p1", "at the limit"), ("p2", "early"), ("never", None)],
    )


def test_volume_windows_accept_payments_up_to_three_days_late(landing):
    now = later(hours=72)
    landing.run(
        stream_volume_windows, payments=[payment("p1"), payment("p2", createdat=now)]
    )
    late = [
        payment("on time", status="Failed", sourceamount="n/a", loadedat=now),
        payment("too late", createdat=later(seconds=-1), loadedat=now),
        payment("undated", createdat=None, loadedat=now),
    ]
    windows = landing.run_with_failure(
        stream_volume_windows, "volume_windows", payments=late
    )
    start_offsets = (0, -15, -30, -45)
    assert_rows(
        windows,
        [(later(minutes=offset), "USD", 2, 1, 100.0) for offset in start_offsets]
        + [
            (later(hours=72, minutes=offset), "USD", 1, 0, 100.0)
            for offset in start_offsets
        ],
    )
    quarantined = landing.table("volume_windows_set_aside").read()
    assert_rows(quarantined.select("id"), [("too late",), ("undated",)])


def test_late_payment_merges_two_bursts(landing, lose_acknowledgement):
    def payments_at(*minutes, **columns):
        columns["loadedat"] = later(days=1)
        return [
            payment(f"p{m}", createdat=later(minutes=m), **columns) for m in minutes
        ]

    def burst(start, end, payments, payouts):
        return ("account", later(minutes=start), later(minutes=end), payments, payouts)

    bursts = landing.run(
        stream_payment_bursts, payments=payments_at(0, 30, 90, 95, 200)
    )
    assert_rows(bursts, [burst(0, 30, 2, 0), burst(90, 95, 2, 0)])

    lose_acknowledgement("payment_bursts")
    with pytest.raises(StreamingQueryException, match="lost contact"):
        landing.run(
            stream_payment_bursts,
            payments=payments_at(10, 60, 170, 230.01, type="PAYOUT"),
        )
    assert_rows(
        landing.run(stream_payment_bursts), [burst(0, 95, 6, 2), burst(170, 200, 2, 1)]
    )


def test_payment_bursts_read_closed_sessions_only_for_late_data(
    spark, landing, tmp_path
):
    history = [payment(f"p{hour}", createdat=later(hours=hour)) for hour in range(4000)]
    landing.run(stream_payment_bursts, payments=history)
    start = later(hours=3999)
    end = later(hours=3999, minutes=5)
    with recorded(spark, tmp_path / "events") as log:
        landing.run(stream_payment_bursts, payments=[payment("again", createdat=end)])
    assert 0 < log.rows_moved() < len(history) / 8

    bursts = landing.run(
        stream_payment_bursts, payments=[payment("old", createdat=later(minutes=30))]
    )
    assert_rows(
        bursts, [("account", NOON, later(hours=1), 3, 0), ("account", start, end, 2, 0)]
    )


def test_payment_batch_reads_only_matching_rollup_bucket(spark, landing, tmp_path):
    history = [transfer(f"x{i}", paymentid=f"p{i}") for i in range(2000)]
    landing.land(chain_transactions=history)
    sources = Sources(spark, landing.folder)
    job = stream_payment_fact(
        sources, landing.target, Pace("1 second"), bucket_rows=100
    )
    try:
        job.queries[0].processAllAvailable()
        with recorded(spark, tmp_path / "events") as log:
            landing.land(payments=[payment("p7")])
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert job.read().first().txhash == "hash-x7"
    assert 0 < log.rows_moved() < len(history) / 8


def test_processing_time_trigger_keeps_job_running(spark, landing):
    job = stream_daily_revenue(
        Sources(spark, landing.folder), landing.target, Pace("1 second")
    )
    try:
        for entry_count in (1, 2):
            landing.land(ledger=[entry(f"e{entry_count}")])
            job.queries[0].processAllAvailable()
            assert job.read().first().entries == entry_count
    finally:
        job.stop()


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (stream_payment_fact, "payments", "sourceamount"),
        (stream_payment_fact, "merchants", "merchantname"),
        (stream_daily_revenue, "ledger", "amount"),
        (stream_daily_revenue, "fx_rates", "rate"),
        (stream_ledger_matching, "settlements", "transactionid"),
        (stream_payment_confirmations, "chain_transactions", "state"),
        (stream_transaction_state, "transaction_documents", "body"),
        (stream_stuck_transactions, "transaction_documents", "receivedat"),
        (stream_volume_windows, "payments", "createdat"),
        (stream_payment_bursts, "payments", "merchantid"),
    ],
)
def test_stream_fails_to_start_when_source_column_is_missing(
    spark, source_dir, target, job, table, column
):
    sources = Sources(spark, source_dir(files=2))
    for path in Path(sources.path(table)).iterdir():
        pq.write_table(arrow_table(table, []).drop_columns(column), path)
    with pytest.raises(SchemaMismatch, match=f"{table}.{column} is missing"):
        job(sources, target)
    assert not spark.streams.active


def test_stream_accepts_empty_source_directory(spark, tmp_path):
    (tmp_path / "payments.parquet").mkdir()
    assert Sources(spark, tmp_path).stream("payments").isStreaming
