"""Read source tables as DataFrames, from a directory or by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from copy import copy
from typing import NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.concurrency import map_concurrently
from tillbook.sources.csv_files import CSV_READ_OPTIONS, detect_line_separator
from tillbook.sources.schemas import SCHEMAS, detect_schema_drift

_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": CSV_READ_OPTIONS,
}
FILE_FORMATS = tuple(_READ_OPTIONS)


class SchemaMismatch(ValueError):
    """Raised when a source or a declared column is missing, or a column has the wrong type."""


class Location(NamedTuple):
    """Path and format of the file or directory that stores one table."""

    path: str
    file_format: str = "parquet"


class Sources:
    """Reads `<folder>/<table>.<format>`, a file or directory, with its declared schema.

    Each table in `SCHEMAS` is exposed as an attribute, e.g. `sources.payments`, `sources.ledger`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> None:
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format
        self._tables: dict[str, DataFrame] = {}
        self._origins: dict[str, Location | str | DataFrame] = {
            name: Location(self.path(name), file_format) for name in SCHEMAS
        }

    @classmethod
    def named(
        cls, spark: SparkSession, tables: Mapping[str, str | Location]
    ) -> Sources:
        """Configure only the given sources, each a table or view name or a `Location` in any format."""
        _validate_table_names(tables)
        sources = cls(spark, "")
        sources._origins = dict(tables)
        return sources

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no source table {name!r}")
        return self.read(name)

    def path(self, name: str) -> str:
        """Return the path to the table's files."""
        return f"{self.folder}/{name}.{self.file_format}"

    def read(self, name: str) -> DataFrame:
        """Read the table. Its files are listed only once, so every use sees the same snapshot."""
        if name not in self._tables:
            self._tables.setdefault(name, self._scan(name))
        return self._tables[name]

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of the files arriving in its directory, oldest first.

        If the table was overridden with a stream (e.g. from a message queue), return that stream.
        Existing data is validated as in `check`, except that an empty directory is allowed.
        """
        if errors := self._faults(name, may_be_empty=True):
            raise SchemaMismatch("; ".join(errors))
        if name in self._tables and self._tables[name].isStreaming:
            return self._tables[name]
        reader = self.spark.readStream
        origin = self._origins[name]
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if isinstance(origin, str):
            return reader.table(origin)
        if isinstance(origin, DataFrame):
            raise ValueError(f"{name} was swapped for rows that are not a stream")
        return reader.load(*origin, SCHEMAS[name], **self._options(*origin))

    def with_tables(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, e.g. by a subset or a catalog table."""
        _validate_table_names(overrides)
        sources = copy(self)
        sources._origins = {**self._origins, **overrides}
        sources._tables = {**self._tables, **overrides}
        return sources

    def check(self, names: Iterable[str]) -> Sources:
        """Validate the stored schemas and return self, or raise `SchemaMismatch` with all errors.

        A plain read would not catch these, because Spark fills missing columns with nulls. JSON
        and CSV files store no types, so their records are validated at read time instead.
        """
        if errors := sum(map_concurrently(self.spark, self._faults, names), []):
            raise SchemaMismatch("; ".join(errors))
        return self

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a fingerprint that changes when a table's file is added, removed or rewritten.

        If any table is not a plain file source, changes cannot be detected, so every call returns
        a new value.
        """
        origins = [self._origins[name] for name in names]
        if not all(isinstance(origin, tuple) for origin in origins):
            return uuid4().hex
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load([path for path, _ in origins])
        )
        metadata_hash = F.xxhash64("path", "length", "modificationTime")
        count, digest = files.agg(F.count("*"), F.bit_xor(metadata_hash)).first()
        return f"{count}:{digest}"

    def _options(self, path: str, file_format: str) -> dict[str, str]:
        line_sep = (
            detect_line_separator(self.spark, path) if file_format == "csv" else None
        )
        return _READ_OPTIONS.get(file_format, {}) | (
            {"lineSep": line_sep} if line_sep else {}
        )

    def _scan(self, name: str) -> DataFrame:
        origin = self._origins[name]
        if isinstance(origin, str):
            return self.spark.table(origin).select(
                *StructType.fromDDL(SCHEMAS[name]).names
            )
        return self.spark.read.load(*origin, SCHEMAS[name], **self._options(*origin))

    def _as_stored(self, name: str) -> DataFrame:
        match self._origins[name]:
            case str(table):
                return self.spark.table(table)
            case (path, file_format) if file_format not in ("json", "csv"):
                return self.spark.read.load(path, file_format, mergeSchema=True)
        return self.read(name)

    def _faults(self, name: str, may_be_empty: bool = False) -> list[str]:
        if name not in self._origins:
            return [f"{name} is not given"]
        try:
            actual = {
                column.lower(): dtype for column, dtype in self._as_stored(name).dtypes
            }
        except AnalysisException as error:
            if may_be_empty and error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return []
            return [
                f"{name} cannot be read from {self._origins[name]} ({error.getCondition()})"
            ]
        drift = detect_schema_drift(name, actual.items())
        expected = StructType.fromDDL(SCHEMAS[name])
        return [f"{name}.{column} is missing" for column in drift.missing] + [
            f"{name}.{column} is {actual[column]}, not {expected[column].dataType.simpleString()}"
            for column in drift.mistyped
        ]


def _validate_table_names(tables: Iterable[str]) -> None:
    if unknown := sorted(set(tables) - set(SCHEMAS)):
        raise ValueError(f"unknown source tables: {', '.join(unknown)}")
