"""Machine learning models trained on the latest catalogue."""

import logging

from pyspark.sql import DataFrame, SparkSession

from studbook.plans import learning, temperament_types
from studbook.plans.staging import trait_bridge
from studbook.plans.vocabulary import canonical_bridge
from studbook.queries.shared import current_breeds, warehouse_or_scratch
from studbook.sources.inputs import Data
from studbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _log_and_store_score(
    name: str, score: DataFrame, warehouse: Warehouse | None
) -> None:
    stored = warehouse_or_scratch(warehouse, score.sparkSession).replace(name, score)
    log.info("%s: %s", name, stored.first().asDict())


def _named(predictions: DataFrame, suffix: str) -> DataFrame:
    selected = predictions.select("breed_id", "split_name", "actual", "predicted")
    return selected.toDF(
        "breed_id", "split_name", f"actual_{suffix}", f"predicted_{suffix}"
    )


def predict_life_span(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict life span from size, group and traits for all breeds, including unlabelled ones.

    The test error is logged and stored alongside that of a height-only linear baseline.
    """
    predictions = learning.life_span_predictions(current_breeds(spark, data))
    _log_and_store_score(
        "life_span_model_score", learning.regression_score(predictions), warehouse
    )
    return _named(predictions, "years")


def predict_breed_group(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each breed's group from its size, traits, name and description.

    The test error is logged and stored alongside that of a majority-class baseline.
    """
    predictions = learning.breed_group_predictions(current_breeds(spark, data))
    _log_and_store_score(
        "breed_group_model_score", learning.classification_score(predictions), warehouse
    )
    return _named(predictions, "group")


def learn_size_classes(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster by weight and height into five size classes, alongside the fixed weight classes."""
    return learning.cluster_size_classes(current_breeds(spark, data))


def learn_temperament_types(
    spark: SparkSession, data: Data, n_types: int = 8
) -> DataFrame:
    """Fit temperament types, labelled by distinctive traits, and return each breed's shares."""
    bridge = canonical_bridge(trait_bridge(current_breeds(spark, data)))
    return temperament_types.type_shares(bridge, n_types)
