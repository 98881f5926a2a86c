"""Jobs that find things entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlytics.operators.names import nearest_names
from brewlytics.sources.tables import Warehouse


def find_duplicate_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breweries with nearly the same name as another one, which probably split its reviews."""
    return nearest_names(Warehouse(spark, data_dir).breweries, "brewery_id", "brewery_name")
