"""A CSV dialect that round-trips any string losslessly.

The format is RFC 4180 with a header. Null is written as an empty field, the empty string as `""`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    # Defaults to the NUL character, which the parser would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    # Spark also reads a quoted empty string as null unless a null sentinel is set. This random
    # sentinel is generated after the files were written, so it never matches a real value.
    "nullValue": uuid4().hex,
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, failing on a header that differs from the schema or on a malformed record.

    Values can contain line breaks, so files are not splittable. Supply large inputs as many files.
    """
    reader = spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    return reader.csv(path, lineSep=detect_line_separator(spark, path))


def detect_line_separator(spark: SparkSession, path: str) -> str | None:
    """Detect the line separator from a CSV header, or return None if there are no files.

    All records are assumed to use the same separator. Spark's own detection would normalize
    occurrences of it inside values to a line feed.
    """
    lines = spark.read.text(path, lineSep="\n").where("_metadata.file_block_start = 0")
    header = lines.head()
    return header and ("\r\n" if header.value.endswith("\r") else "\n")


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through `read_csv`.

    Decimals are written in plain notation; by default Spark would write zero as `0E-8`.
    """
    formatted_decimals = {
        field.name: F.expr(
            f"format_number(`{field.name}`, '{0:.{field.dataType.scale}f}')"
        )
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    writer = df.withColumns(formatted_decimals).write.format("csv")
    return writer.options(**_DIALECT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
