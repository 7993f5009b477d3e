"""Data marts for the latest snapshot and the dashboard metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession

from studbook.jobs import dashboard
from studbook.plans import marts
from studbook.queries.shared import current_breeds, warehouse_or_scratch
from studbook.session import checkpointed
from studbook.sources.inputs import Data
from studbook.sources.warehouse import Warehouse


def _publish(name: str, rows: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    stored = warehouse_or_scratch(warehouse, rows.sparkSession).replace(name, rows)
    return dashboard.in_display_order(name, stored)


def weight_distribution(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise breed counts, weights and life spans per weight class, from Toy to Giant."""
    mart = marts.weight_distribution(current_breeds(spark, data))
    return _publish("weight_distribution", mart, warehouse)


def longest_lived_ranking(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank all breeds by descending life span; ties share a rank."""
    breeds = checkpointed(
        current_breeds(spark, data).select(*marts.RANKED_COLUMNS, "run_date")
    )
    mart = marts.longest_lived_ranking(breeds)
    return _publish("longest_lived_ranking", mart, warehouse)


def height_lifespan_pairs(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return height and life span for each breed that has both, sorted by ascending height."""
    mart = marts.height_lifespan_pairs(current_breeds(spark, data))
    return _publish("height_lifespan_pairs", mart, warehouse)


def height_lifespan_correlation(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the correlation between height and life span over the scatter points."""
    pairs = marts.height_lifespan_pairs(current_breeds(spark, data))
    mart = marts.height_lifespan_correlation(pairs)
    return _publish("height_lifespan_correlation", mart, warehouse)


def height_lifespan_trend(spark: SparkSession, data: Data) -> DataFrame:
    """Return the scatter plot's least-squares trend line and its endpoints."""
    return marts.height_lifespan_trend(
        marts.height_lifespan_pairs(current_breeds(spark, data))
    )


def joint_longest_lived(spark: SparkSession, data: Data) -> DataFrame:
    """Return all breeds tied for the longest life span."""
    return marts.joint_longest_lived(current_breeds(spark, data))


def dashboard_headline(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the breed count, snapshot date and correlation from the stored marts.

    A supplied ``warehouse`` is not modified. Without one, the marts are first built from the data.
    """
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        dashboard.publish_headline_marts(current_breeds(spark, data), warehouse)
    return dashboard.headline(warehouse)
