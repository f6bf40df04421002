"""Taking deliveries into a stored table once, however often the job runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import qcol


def append_new(df: DataFrame, location: str, key: Sequence[str]) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the Parquet table at ``location`` lacks, and return the whole table.

    The table is made if it doesn't exist. A job that failed or is run again adds nothing twice. NULLs in keys are equal
    to each other. ``df`` must not repeat a key. Only keys of the stored table are read. One job may write at a time.
    """
    spark, schema = df.sparkSession, df.schema
    try:
        stored = spark.read.parquet(location)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        known = stored.select(*[qcol(k).alias(f"_known_{i}") for i, k in enumerate(key)])
        same = F.lit(True)
        for i, k in enumerate(key):
            same = same & qcol(k).eqNullSafe(F.col(f"_known_{i}"))
        df = df.join(known, same, "left_anti")
    df.write.mode("append").parquet(location)
    return spark.read.schema(schema).parquet(location)
