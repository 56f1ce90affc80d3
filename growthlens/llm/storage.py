"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from growthlens.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` under the session's ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once, with Parquet ``options``, and return the table read back.

    Cuts the lineage: later stages, retries after lost executors and repeated
    uses read the table instead of computing it again.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
