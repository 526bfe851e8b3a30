"""Steps that show how each merchant dimension lookup affects the movements."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import merchants
from tillbook.plans.models import Models
from tillbook.storage.workspace import materialize


def join_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join movements to their merchant's routes, producing one row per match."""
    models = Models.open(spark, source_dir)
    with_routes = merchants.join_routes(
        models.sources.merchants, models.sources.merchant_routes
    )
    return _join_to_movements(models, with_routes, "vendor")


def join_legal_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join movements to their merchant's legal entity, producing one row per matching sheet row."""
    models = Models.open(spark, source_dir)
    with_entities = merchants.join_legal_entities(
        models.sources.merchants, models.sources.legal_entities
    )
    return _join_to_movements(models, with_entities, "legal_entity")


def join_client_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join movements to the client-name sheet on merchant name, producing one row per match."""
    models = Models.open(spark, source_dir)
    mappings = merchants.filter_merchant_name_mappings(models.sources.client_names)
    with_client_names = merchants.join_client_names(models.sources.merchants, mappings)
    return _join_to_movements(
        models, with_client_names, "merchantname", "registered_company_name"
    )


def standardize_client_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the standardized client name used to report each movement."""
    return merchants.standardize_client_name(join_client_names(spark, source_dir))


def join_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join movements to the merchant dimension, producing one row per match."""
    models = Models.open(spark, source_dir)
    return _join_to_movements(
        models, models.merchant_dimension, "client", "legal_entity", "vendor"
    )


def exclude_demo_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return movements with their merchant details, excluding demo clients."""
    return merchants.exclude_demo_clients(join_merchants(spark, source_dir))


def _join_to_movements(
    models: Models, merchant_details: DataFrame, *columns: str
) -> DataFrame:
    dimension = materialize(merchant_details.withColumnRenamed("id", "merchantid"))
    joined = merchants.join_merchants(models.movements, dimension)
    return joined.select("id", "merchantid", *columns)
