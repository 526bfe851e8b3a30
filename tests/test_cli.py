"""Tests for the CLI and settings file parsing."""

import json
from datetime import date

import pytest

from tests.support.compare import assert_rows
from tillbook import PublishedTable, Settings
from tillbook.cli import build_parser, run
from tillbook.jobs import AREAS, all_jobs, discover_jobs


def run_command(spark, *args):
    return run(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_jobs_are_uniquely_named_documented_and_listed_in_help():
    assert len(all_jobs()) == sum(len(discover_jobs(area)) for area in AREAS)
    help_text = build_parser().format_help()
    assert all(job.__doc__ and name in help_text for name, job in all_jobs().items())


def test_job_reads_settings_from_file(spark, source_dir, tmp_path, target):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps({"exit_rate": "target"}))
    run_command(
        spark,
        "payment_fact",
        "--source",
        source_dir(),
        "--target",
        target,
        "--settings",
        path,
    )
    fact_df = PublishedTable(spark, f"{target}/payment_fact").read()
    assert_rows(fact_df.select("month", "exit_amount_gbp"), [(date(2020, 6, 1), 81.0)])


def test_report_is_published_under_job_name(spark, source_dir, target):
    path_args = ("--source", source_dir(ledger=[]), "--target", target)
    run_command(spark, "reconciliation_breaks", *path_args, "--as-of", "2020-06-11")
    breaks_df = PublishedTable(spark, f"{target}/reconciliation_breaks").read()
    assert_rows(breaks_df.select("break_type", "age_days"), [("no_entry", 10)])


def test_settings_are_parsed_to_declared_types():
    settings = Settings.from_json(
        {"revenue_cutover": "2021-02-03", "crypto_methods": ["COIN"]}
    )
    assert settings == Settings(
        revenue_cutover=date(2021, 2, 3), crypto_methods=("COIN",)
    )


@pytest.mark.parametrize(
    "values",
    [
        {"cutover": "2021-02-03"},
        {"route_grain": "vendor"},
        {"crypto_methods": "CRYPTO"},
        {"link_adjustments": "no"},
        {"revenue_cutover": 2020},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings.from_json(values)
