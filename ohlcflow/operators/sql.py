"""Querying frames with SQL text."""

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, text: str, **views) -> DataFrame:
    """Runs SQL in which ``{name}`` stands for the frame or value passed as ``name``.

    Frames are bound as views for this query only, so one result can feed
    the next without registering global names.
    """
    return spark.sql(text, **views)
