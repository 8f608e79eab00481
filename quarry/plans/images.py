"""Image jobs: the likeliest labels of images, by the network supplied with each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.models.networks import top_labels
from quarry.sources.tables import read_table


def image_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three likeliest labels of every image."""
    return top_labels(read_table(spark, data_dir, "image_batches"))
