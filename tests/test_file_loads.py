"""Tests for source file formats, ledger exports, reference sheets and row validation."""

from pathlib import Path

import pytest

from tests.support.compare import assert_rows
from tests.support.tables import entry, frame, later
from tillbook import PublishedTable, Sources
from tillbook.ingest.exports import load_ledger_exports
from tillbook.ingest.sheets import load_reference_sheets
from tillbook.ingest.validation import REQUIRED_COLUMNS, validate_money_rows
from tillbook.sources.csv_files import csv_writer

# Synthetic remarks that are prone to corruption in a CSV round trip.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    '"',
    '""',
    '"quoted"',
    'a "b", c',
    "\\",
    '\\"',
    "\\N",
]
EDGE_CASE_TEXTS += [
    "null",
    "#first",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "end\r\n",
    "\t",
    "é 🙂 中",
]
EDGE_CASE_TEXTS += [f"a{chr(0)}b", f"{chr(0xFEFF)}marked", "long, " * 20_000]


@pytest.fixture
def exports(tmp_path):
    return tmp_path / "exports"


def export(spark, path: Path, *entries) -> None:
    csv_writer(frame(spark, "ledger", entries).coalesce(1)).save(str(path))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_sources_round_trip_in_each_file_format(
    spark, awkward_dir, tmp_path, file_format
):
    ledger = Sources(spark, awkward_dir).ledger
    sources = Sources(spark, tmp_path, file_format)
    writer = (
        csv_writer(ledger) if file_format == "csv" else ledger.write.format(file_format)
    )
    writer.save(sources.path("ledger"))
    sources.check(["ledger"])
    assert_rows(sources.ledger, ledger)


def test_export_round_trip_preserves_text_and_timestamps(spark, exports):
    entries = [
        entry(f"e{n}", remarks=text, amount=text, createdat=later(microseconds=n))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    export(spark, exports / "q1", *entries)
    loaded = load_ledger_exports(spark, str(exports))
    assert_rows(loaded.drop("copies"), frame(spark, "ledger", entries))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_handwritten_csv_preserves_text_with_lf_or_crlf_line_endings(
    spark, exports, tmp_path, ending
):
    texts = [*EDGE_CASE_TEXTS, chr(0xFFFF)]
    cells = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in texts
    ]
    expected = [(str(index), text) for index, text in enumerate(texts)]

    def write_csv(path: Path, header: str, row_template: str) -> None:
        lines = [header, *(row_template.format(*pair) for pair in enumerate(cells)), ""]
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(ending.join(lines).encode())

    write_csv(
        exports / "q1.csv",
        ",".join(frame(spark, "ledger", []).columns),
        "{},,,,,,,,,,{},",
    )
    assert_rows(
        load_ledger_exports(spark, str(exports)).select("id", "remarks"), expected
    )

    write_csv(tmp_path / "legal_entities.csv", "entityid,entityname", "{},{}")
    write_csv(
        tmp_path / "client_names.csv",
        "manual_name,registered_company_name,sourcename",
        "{},{},",
    )
    sheets = load_reference_sheets(spark, str(tmp_path))
    assert_rows(sheets.select("lookup_key", "lookup_value"), expected * 2)


def test_exports_load_exactly_once_across_restarts(
    spark, exports, target, stop_at_commit
):
    export(spark, exports / "q1", entry("a"), entry("a"), entry("b"))
    export(spark, exports / "q2", entry("a"), entry("c"))
    stop_at_commit("ledger", version=2)
    with pytest.raises(OSError, match="stopped"):
        load_ledger_exports(spark, str(exports), target)

    for _ in range(2):
        loaded = load_ledger_exports(spark, str(exports), target)
        assert_rows(loaded.select("id", "copies"), [("a", 3), ("b", 1), ("c", 1)])
        assert PublishedTable(spark, f"{target}/ledger").version() == 2


@pytest.mark.parametrize(
    ("sound", "damaged"),
    [
        ("amount,currency", "currency,amount"),
        ("FEE,10", "FEE"),
        ("FEE,10", "FEE,10,10"),
        ("2020-06-01T", "first of June "),
        ("\nb,", "\n,"),
    ],
)
def test_malformed_export_fails_load(spark, exports, tmp_path, target, sound, damaged):
    export(spark, exports / "q1", entry("a"))
    export(spark, tmp_path / "draft", entry("b"))
    text = next((tmp_path / "draft").glob("*.csv")).read_text()
    assert sound in text
    (exports / "q2.csv").write_text(text.replace(sound, damaged))

    with pytest.raises(Exception, match="q2.csv"):
        load_ledger_exports(spark, str(exports), target)
    assert_rows(PublishedTable(spark, f"{target}/ledger").read().select("id"), [("a",)])


def test_sheet_validation_flags_rows_without_dropping_them(spark, tmp_path, target):
    entities = [
        "entityid,entityname",
        "uk,UK",
        "eu,EU",
        "eu,EU",
        "us,US",
        "us,",
        ",",
        'ch,""',
    ]
    names = [
        "manual_name,registered_company_name,sourcename",
        'Shop,"A, Ltd",crm',
        "Shop,B,",
    ]
    (tmp_path / "legal_entities.csv").write_bytes("\r\n".join(entities).encode())
    (tmp_path / "client_names.csv").write_text("\n".join(names))

    for _ in range(2):
        assert_rows(
            load_reference_sheets(spark, str(tmp_path), target),
            [
                ("legal_entities", None, "uk", "UK", 1, "ok"),
                ("legal_entities", None, "eu", "EU", 2, "repeated"),
                ("legal_entities", None, "us", "US", 1, "conflict"),
                ("legal_entities", None, "us", None, 1, "conflict"),
                ("legal_entities", None, None, None, 1, "no_key"),
                ("legal_entities", None, "ch", "", 1, "no_value"),
                ("client_names", "crm", "Shop", "A, Ltd", 1, "ok"),
                ("client_names", None, "Shop", "B", 1, "ok"),
            ],
        )
    assert PublishedTable(spark, f"{target}/legal_entities").read().count() == 7


def test_valid_and_quarantined_rows_together_equal_input(spark, awkward_dir, target):
    errors = validate_money_rows(spark, awkward_dir, target).collect()
    for name in REQUIRED_COLUMNS:
        validated = PublishedTable(spark, f"{target}/checked_{name}").read()
        assert_rows(
            validated.drop("problems", "verdict"),
            Sources(spark, awkward_dir).read(name),
        )
        quarantined_ids = {
            row.id for row in validated.where("verdict = 'quarantined'").collect()
        }
        assert quarantined_ids == {
            error.id for error in errors if error.source_table == name
        }
