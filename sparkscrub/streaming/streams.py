"""Streaming jobs.

Sources are folders where files arrive; the schema is declared, never inferred.
Sinks are either Spark's file sink (exactly-once through its metadata log) or, for
results that need batch operators such as joins and re-grouping, ``foreachBatch``
writing each micro-batch to its own folder named after the batch id. A replayed batch
finds its folder already committed and skips the write, so output is never repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, clean_number, is_missing, normalize_id, qcol
from sparkscrub.operators.spelling import correct_spelling

BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, location: str, schema: T.StructType | str, file_format: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``location``, read in arrival order with a declared schema.

    A micro-batch takes up to ``BATCH_BYTES`` of files, or ``max_files_per_trigger`` of them if given. Each batch
    costs seconds whatever its size, so many small files must not become as many batches.
    """
    most = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).format(file_format).option(*most).load(location)


def run_available(writer) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batch_committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    fs, _ = _fs(spark, base)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/batch={batch_id:012d}/attempt=*/_SUCCESS"))
    return found is not None and len(found) > 0


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's result once: a replay of a committed batch writes nothing."""
    spark = df.sparkSession
    if _batch_committed(spark, base, batch_id):
        return
    df.write.mode("errorifexists").parquet(f"{base}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}")


def committed_batches(spark: SparkSession, base: str, latest_only: bool = False) -> list[str]:
    """Folders of committed batch results, one per batch, in batch order."""
    fs, _ = _fs(spark, base)
    statuses = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/batch=*/attempt=*/_SUCCESS")) or []
    chosen: dict[str, str] = {}
    for st in statuses:
        attempt = st.getPath().getParent()
        batch = attempt.getParent().getName()
        chosen.setdefault(batch, attempt.toString())
    ordered = [chosen[b] for b in sorted(chosen)]
    return ordered[-1:] if latest_only else ordered


def clean_stops_stream(spark: SparkSession, source: str, output: str, checkpoint: str, schema: T.StructType | str,
                       max_files_per_trigger: int | None = None) -> None:
    """Per stop: normalised officer key and the fine as a number, appended to ``output``."""
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    cleaned = stream.select("stop_id", normalize_id(F.col("officer_ref")).alias("officer_key"),
                            clean_number(F.col("fine_amount")).alias("fine_amount"), "received_at")
    run_available(cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
                  .outputMode("append"))


def apply_recipe_stream(spark: SparkSession, model, source: str, output: str, checkpoint: str,
                        schema: T.StructType | str, columns: Sequence[str] | None = None,
                        max_files_per_trigger: int | None = None) -> None:
    """Apply a fitted recipe to arriving files with its frozen statistics; nothing is refitted."""
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    out = model.transform(stream)
    if columns is not None:
        out = out.select(*[qcol(c) for c in columns])
    run_available(out.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
                  .outputMode("append"))


def profile_missing_stream(spark: SparkSession, source: str, output: str, checkpoint: str, schema: T.StructType,
                           threshold: float = 30.0, tokens: Sequence[str] = DEFAULT_MISSING_TOKENS,
                           max_files_per_trigger: int | None = None, fields: bool = False) -> None:
    """Running missing-value profile: one state row of counts, published after every batch.

    The counts live in Spark's checkpointed state store, so a restart continues them.
    Each batch's full profile (one row per column) is written to its own batch folder;
    the latest committed folder is the current profile. ``fields`` adds a row for each field
    of struct columns, named ``column.field``, which is missing where its struct is.
    """
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    cells = {f.name: (qcol(f.name), f.dataType) for f in schema.fields}
    if fields:
        cells |= {f"{f.name}.{inner.name}": (qcol(f.name)[inner.name], inner.dataType)
                  for f in schema.fields if isinstance(f.dataType, T.StructType) for inner in f.dataType.fields}
    counts = stream.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count_if(is_missing(cell, dtype, tokens)).alias(f"m{i}") for i, (cell, dtype) in enumerate(cells.values())])

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").alias("missing_count")) for i, n in enumerate(cells)])
        profile = batch.select("row_count", F.inline(rows)).select(
            "column_name", "missing_count", "row_count",
            F.try_divide(100.0 * F.col("missing_count"), F.col("row_count")).alias("missing_pct"),
            ((F.col("row_count") > 0) & (100.0 * F.col("missing_count") >= F.lit(float(threshold)) * F.col("row_count"))).alias("flagged"))
        write_batch(profile.coalesce(1), output, batch_id)

    run_available(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish))


def spell_fix_stream(spark: SparkSession, source: str, dictionary: DataFrame, output: str, checkpoint: str,
                     schema: T.StructType | str, columns: Sequence[str], keep: Sequence[str],
                     max_files_per_trigger: int | None = None) -> None:
    """Correct text columns of arriving rows against a static dictionary, batch by batch."""
    stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    chosen = stream.select(*[qcol(c) for c in [*keep, *columns]])

    def fix(batch: DataFrame, batch_id: int) -> None:
        write_batch(correct_spelling(batch, columns, dictionary), output, batch_id)

    run_available(chosen.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fix))


def latest_versions_stream(spark: SparkSession, source: str, output: str, checkpoint: str, schema: T.StructType | str, key: str,
                           order_by: Sequence[str], count_name: str, select: Callable[[DataFrame], DataFrame] = lambda df: df,
                           max_files_per_trigger: int | None = None) -> None:
    """Keep the latest version of each ``key`` current while rows arrive in any order, however late.

    Versions compare by ``order_by``, then by the other columns as they stand; ``count_name`` is the number of distinct
    versions by ``order_by``, so copies count once. ``select`` turns arriving rows into the table's columns. The state
    holds each key's latest row and the names of its versions. After every batch the keys it touched are written;
    :func:`read_latest` gives the whole table.
    """
    rows = select(file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger))
    others = [c for c in rows.columns if c not in (key, *order_by)]
    version = F.struct(*map(qcol, order_by))
    latest = rows.groupBy(qcol(key)).agg(F.max(F.struct(version.alias("version"), F.struct(*map(qcol, others)).alias("rest"))).alias("latest"),
                                         F.size(F.collect_set(version)).cast("long").alias("count"))
    held = {key: qcol(key), **{c: F.col("latest.version")[c] for c in order_by}, **{c: F.col("latest.rest")[c] for c in others}}
    table = latest.select(*[held[c].alias(c) for c in rows.columns], F.col("count").alias(count_name))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    run_available(table.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish))


def read_latest(spark: SparkSession, base: str, key: str) -> DataFrame | None:
    """The current table of a stream that writes changed keys: each key's row from the last batch that has it."""
    folders = committed_batches(spark, base)
    if not folders:
        return None
    rows = spark.read.option("basePath", base).parquet(*folders)
    names = [c for c in rows.columns if c not in (key, "batch", "attempt")]
    newest = rows.groupBy(qcol(key)).agg(F.max_by(F.struct(*map(qcol, names)), F.col("batch").cast("long")).alias("_row"))
    return newest.select(qcol(key), "_row.*")


def read_batches(spark: SparkSession, base: str, latest_only: bool = False) -> DataFrame | None:
    folders = committed_batches(spark, base, latest_only)
    if not folders:
        return None
    return spark.read.parquet(*folders)
