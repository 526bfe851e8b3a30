"""The merchant dimension: client name, servicing legal entity and vendors for each merchant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import contains_ignore_case, concat_sorted
from tillbook.operators.joins import lookup
from tillbook.settings import DEFAULTS, Settings


def filter_merchant_name_mappings(
    client_names: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mappings in the client-name sheet that apply to merchants."""
    is_merchant_source = F.col("sourcename") == settings.client_name_source
    return client_names.where(is_merchant_source).select(
        "manual_name", "registered_company_name"
    )


def join_routes(merchants: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `vendor`, producing one row per merchant route."""
    vendors = routes.select("_sdc_source_key_id", "vendor")
    return lookup(merchants, vendors, {"_sdc_source_key_id": "id"})


def join_legal_entities(merchants: DataFrame, entities: DataFrame) -> DataFrame:
    """Add `legal_entity`, producing one row per entity row that matches the merchant's issuer."""
    entity_names = entities.select(
        "entityid", F.col("entityname").alias("legal_entity")
    )
    return lookup(merchants, entity_names, {"entityid": "issuerentityid"})


def join_client_names(merchants: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add `registered_company_name`, producing one row per exact match on the merchant name."""
    return lookup(merchants, mappings, {"manual_name": "merchantname"})


def standardize_client_name(merchants: DataFrame) -> DataFrame:
    """Add `client`: the registered company name, falling back to the merchant name."""
    return merchants.withColumn(
        "client", F.coalesce("registered_company_name", "merchantname")
    )


def build_merchant_dimension(
    merchants: DataFrame,
    routes: DataFrame,
    entities: DataFrame,
    client_names: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the merchant dimension: every merchant with its client, legal entity and vendor.

    Multiple routes and duplicate lookup keys fan a merchant out into several rows. If `route_grain`
    is "merchant", distinct vendors are concatenated instead and the minimum name per key is used.
    """
    mappings = filter_merchant_name_mappings(client_names, settings)
    if settings.route_grain == "merchant":
        vendors = concat_sorted("vendor", distinct=True)
        routes = routes.groupBy("_sdc_source_key_id").agg(vendors.alias("vendor"))
        entities = _min_per_key(entities, "entityid", "entityname")
        mappings = _min_per_key(mappings, "manual_name", "registered_company_name")
    return (
        merchants.transform(join_routes, routes)
        .transform(join_legal_entities, entities)
        .transform(join_client_names, mappings)
        .transform(standardize_client_name)
        .select(
            F.col("id").alias("merchantid"),
            "merchantname",
            "client",
            "legal_entity",
            "vendor",
        )
    )


def join_merchants(movements: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join the merchant dimension. Its columns are null for unknown merchants."""
    return lookup(movements, dimension, ["merchantid"])


def is_demo_client(settings: Settings = DEFAULTS) -> Column:
    """Check whether the standardized client name contains the demo marker, ignoring case."""
    return contains_ignore_case("client", settings.demo_marker)


def exclude_demo_clients(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter out demo clients. Rows with a null client are kept."""
    return rows.where(~is_demo_client(settings))


def _min_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(F.min(value_col).alias(value_col))
