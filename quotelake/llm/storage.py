"""Intermediate tables kept in the shared folder of the cluster."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from quotelake.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back: later
    steps do not compute it again, also after an executor is lost. The shuffle
    files behind it are no longer needed then; Spark deletes them once the
    driver has collected its garbage, which is asked for here."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
