"""Parse raw blockchain transaction documents in Extended JSON (`$oid` and `$date` wrappers)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, is_true
from tillbook.functions.times import from_event_time

_OBJECT_ID_SCHEMA = "struct<`$oid`: variant>"
_DATE_SCHEMA = "struct<`$date`: string>"
_WALLETS_SCHEMA = "array<struct<address: string>>"
_DETAILS_SCHEMA = f"struct<sources: {_WALLETS_SCHEMA}, destinations: {_WALLETS_SCHEMA}>"

# Document fields and the types used to parse them. Output column names are lowercased.
_FIELD_TYPES = {
    "_id": _OBJECT_ID_SCHEMA,
    "__v": "int",
    "id": "string",
    "merchantId": "string",
    "amount": "string",
    "decimals": "int",
    "txHash": "string",
    "vendorExternalId": "string",
    "addressId": "string",
    "walletId": "string",
    "accountId": "string",
    "currency": "string",
    "mainCurrency": "string",
    "isTestnet": "boolean",
    "isSandbox": "boolean",
    "direction": "string",
    "provider": "string",
    "product": "string",
    "state": "string",
    "confidence": "string",
    "details": _DETAILS_SCHEMA,
    "minedTimestamp": _DATE_SCHEMA,
    "payment": _OBJECT_ID_SCHEMA,
    "paymentId": "string",
    "createdAt": _DATE_SCHEMA,
    "updatedAt": _DATE_SCHEMA,
}

_REJECT_COLUMNS = ("deliveryid", "receivedat", "body", "reason")

# Parse strict JSON, but lift the parser's size and depth limits so unknown fields cannot hit them.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# The parser's field name length limit is not configurable, so longer names are replaced with "".
# The pattern also matches and preserves all other strings, so a match never starts inside one.
_MAX_FIELD_NAME_LENGTH = 10_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_FIELD_NAME_PATTERN = rf'("){_JSON_CHAR_PATTERN}{{{_MAX_FIELD_NAME_LENGTH},}}+(")(?=\s*:)|("{_JSON_CHAR_PATTERN}*+")'

_UTC_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
)

# Sort key that orders a transaction's deliveries from oldest to latest, with nulls first.
VERSION_ORDER = ("updatedat", "__v", "deliveryid")


def read_document_files(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read JSON files as deliveries: one per line, or one pretty-printed document per file.

    `receivedat` is the file's modification time. `deliveryid` is unique only within this read.
    """
    raw_df = spark.read.text(path, wholetext=one_per_file, recursiveFileLookup=True)
    if not one_per_file:
        raw_df = raw_df.where(F.trim("value") != "")
    return raw_df.select(
        F.monotonically_increasing_id().alias("deliveryid"),
        from_event_time("_metadata.file_modification_time").alias("receivedat"),
        F.col("value").alias("body"),
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into typed columns. Invalid ones keep their `body` and get a `reason`."""
    document = F.col("document")
    reject_reason = (
        F.when(F.isnull("body"), "no_body")
        .when(document.isNull(), "not_a_json_object")
        .when(~is_true(_parse_object_id(document["_id"]) != ""), "no_id")
        .when(_parse_date(document["updatedAt"]).isNull(), "no_update_time")
    )
    return (
        _with_parsed_document(deliveries)
        .withColumn("reason", reject_reason)
        .withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
        .select(*_REJECT_COLUMNS, *_extract_typed_fields(document))
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid deliveries with `deliveryid`, `receivedat` and their typed fields."""
    return parsed_df.where(F.isnull("reason")).drop("body", "reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid deliveries with their raw `body` and rejection `reason`."""
    return parsed_df.where(F.isnotnull("reason")).select(*_REJECT_COLUMNS)


def parse_valid_documents(deliveries: DataFrame) -> DataFrame:
    """Parse batch or streaming deliveries and return the valid ones as typed rows."""
    return accepted(parse_deliveries(deliveries))


def get_latest_versions(documents: DataFrame, *columns: str) -> DataFrame:
    """Return `_id` and the given columns from the latest document for each transaction."""
    latest = F.max_by(F.struct(*columns), F.struct(*VERSION_ORDER))
    return (
        documents.groupBy("_id").agg(latest.alias("newest")).select("_id", "newest.*")
    )


def unnest_child_table(
    parent_df: DataFrame, array_col: ColumnOrName, key: str, value: str
) -> DataFrame:
    """Explode an array into rows of parent key, zero-based position and element."""
    return parent_df.select(
        F.col(key).alias(f"_sdc_source_key_{key}"),
        F.posexplode(array_col).alias("_sdc_level_0_id", value),
    )


def _with_parsed_document(deliveries: DataFrame) -> DataFrame:
    """Parse `body` into a `document` struct, or null if it is not exactly one JSON object."""
    # `from_json` ignores trailing content after a complete value. To detect it, wrap the body in an
    # array and append a sentinel, which must parse as the second and last element. The sentinel
    # contains the body's hash, so the body cannot forge it.
    is_long = F.octet_length("body") > _MAX_FIELD_NAME_LENGTH
    digest = F.sha2("body", 256)
    body = F.when(
        is_long, F.regexp_replace("body", _LONG_FIELD_NAME_PATTERN, "$1$2$3")
    ).otherwise(F.col("body"))
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"_end_of_body":"'), digest, F.lit('"}]')
    )
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in _FIELD_TYPES.items())
    elements = F.from_json(
        wrapped, f"array<struct<{fields}, _end_of_body: string>>", _JSON_OPTIONS
    )
    # `explode` is an optimizer barrier: it stops Spark repeating the parse in pushed-down filters.
    parsed_df = deliveries.withColumn("_elements", F.explode(F.array(elements)))
    is_valid = (F.size("_elements") == 2) & (
        F.get("_elements", 1)["_end_of_body"] == digest
    )
    return parsed_df.withColumn(
        "document", F.when(is_valid, F.get("_elements", 0))
    ).drop("_elements")


def _extract_typed_fields(document: Column) -> list[Column]:
    parsers = {_OBJECT_ID_SCHEMA: _parse_object_id, _DATE_SCHEMA: _parse_date}
    columns = []
    for name, dtype in _FIELD_TYPES.items():
        field = document[name]
        if dtype == _DETAILS_SCHEMA:
            columns += [
                field[side]["address"].alias(side)
                for side in ("sources", "destinations")
            ]
        else:
            columns.append(
                (parsers[dtype](field) if dtype in parsers else field).alias(
                    name.lower()
                )
            )
    return columns


def _parse_object_id(wrapper: Column) -> Column:
    value = wrapper["$oid"]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_date(wrapper: Column) -> Column:
    text = wrapper["$date"]
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
