"""Profile the fields in the raw documents to detect upstream schema drift.

A document's shape is its JSON token sequence with each value replaced by a one-letter type code.
Shapes have low cardinality, so documents are grouped by shape first and only the distinct shapes
are validated and parsed. Parsing is iterative, so documents can be nested to any depth.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.tables import Sources

# JSON tokens as defined in RFC 8259. An object key includes its colon, and any unexpected character
# becomes a separate token.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = rf"{_STRING}(?:[ \t\r\n]*+:)?|{_NUMBER}|true|false|null|[^ \t\r\n]"

_JSON_TYPES = {
    "{": "object",
    "[": "array",
    "s": "string",
    "d": "number",
    "b": "boolean",
    "n": "null",
}
_FLAT_CONTAINER = r"\[(?:[sdbnc](?:,[sdbnc])*+)?\]|\{(?:k[sdbnc](?:,k[sdbnc])*+)?\}"


def profile_json_fields(deliveries: DataFrame) -> DataFrame:
    """Count well-formed documents per field path and JSON type, with first and last seen times."""
    shape = F.transform(
        F.regexp_extract_all("body", F.lit(_TOKEN), 0), _normalize_token
    )
    shapes = deliveries.groupBy(shape.alias("shape")).agg(
        F.count("*").alias("documents"),
        F.min("receivedat").alias("first_seen"),
        F.max("receivedat").alias("last_seen"),
    )
    fields = F.when(
        _is_well_formed_object(F.col("shape")), _extract_typed_paths(F.col("shape"))
    )
    type_names = F.create_map(
        *[F.lit(part) for pair in _JSON_TYPES.items() for part in pair]
    )
    return (
        shapes.withColumn("field", F.explode(fields))
        .groupBy(
            F.substr("field", F.lit(2)).alias("path"),
            type_names[F.left("field", F.lit(1))].alias("json_type"),
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def document_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report every field and type in the raw documents, with first and last seen times."""
    return profile_json_fields(Sources(spark, source_dir).transaction_documents)


def _normalize_token(token: Column) -> Column:
    """Map values to type codes and invalid tokens to "?", preserving keys and punctuation."""
    single_char = (
        F.when(token.isin(*"{}[],"), token)
        .when(token.between("0", "9"), "d")
        .otherwise("?")
    )
    return (
        F.when(F.length(token) == 1, single_char)
        .when(token.endswith(":"), token)
        .when(token.startswith('"'), "s")
        .when(token.isin("true", "false"), "b")
        .when(token == "null", "n")
        .otherwise("d")
    )


def _is_well_formed_object(shape: Column) -> Column:
    """Check whether a shape is a well-formed JSON object.

    Repeatedly collapse the innermost containers to "c". A valid object reduces to a single "c".
    """
    symbols = F.transform(
        shape, lambda token: F.when(token.endswith(":"), "k").otherwise(token)
    )
    reduced = F.aggregate(
        F.filter(shape, lambda token: token.isin("{", "[")),
        F.array_join(symbols, ""),
        lambda acc, _: F.regexp_replace(acc, _FLAT_CONTAINER, "c"),
    )
    return (F.get(shape, 0) == "{") & (reduced == "c")


def _extract_typed_paths(shape: Column) -> Column:
    """Return the distinct field paths of a well-formed object, each prefixed with its type code.

    The parser state tracks the `path` of the next value and a stack of path prefixes (`stems`),
    one per open container, innermost first.
    """

    def state(path: Column, stack: Column, fields: Column) -> Column:
        return F.struct(path.alias("path"), stack.alias("stems"), fields.alias("found"))

    def consume_token(acc: Column, token: Column) -> Column:
        path = acc["path"]
        stack = acc["stems"]
        fields = acc["found"]
        key = F.get_json_object(F.left(token, F.length(token) - 1), "$")
        field = F.concat(token, path)
        is_seen = F.array_contains(fields, field)
        updated_fields = F.when(is_seen, fields).otherwise(
            F.array_append(fields, field)
        )
        prefix = F.concat(path, F.when(token == "{", ".").otherwise("[]"))
        return (
            F.when(token == ",", acc)
            .when(token.endswith(":"), state(F.concat(stack[0], key), stack, fields))
            .when(
                token.isin("{", "["),
                state(prefix, F.array_prepend(stack, prefix), updated_fields),
            )
            .when(
                token.isin("}", "]"),
                state(stack[1], F.slice(stack, 2, F.size(stack)), fields),
            )
            .otherwise(state(path, stack, updated_fields))
        )

    initial_state = state(F.lit(""), F.lit([""]), F.array().cast("array<string>"))
    inner_tokens = F.slice(shape, 2, F.size(shape) - 2)
    return F.aggregate(inner_tokens, initial_state, consume_token)["found"]
