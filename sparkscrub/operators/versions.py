"""Several versions of the same rows: the latest of each, and what differs between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import qcol

BUCKETS = 65_536


def latest_versions(df: DataFrame, key: Sequence[str], order_by: Sequence[str], count_name: str | None = None) -> DataFrame:
    """One row for each ``key``: its version that is greatest in ``order_by``, then in the other columns as they stand.

    NULL is lower than any value. Values are never mixed from several versions. ``count_name`` adds the number
    of distinct versions by ``order_by``. Copies are dropped before rows are sent, so a key with very many rows
    is never gathered in one task, and neither copies nor the order of rows change the result.
    """
    others = [c for c in df.columns if c not in {*key, *order_by}]
    whole = F.struct(*map(qcol, others)) if others else F.lit(0)
    versions = df.groupBy(*map(qcol, [*key, *order_by])).agg(F.max(whole).alias("_rest"))
    latest = versions.groupBy(*map(qcol, key)).agg(F.max(F.struct(*map(qcol, order_by), F.col("_rest"))).alias("_latest"), F.count(F.lit(1)).alias("_count"))
    held = {**{c: qcol(c) for c in key}, **{c: F.col("_latest")[c] for c in order_by}, **{c: F.col("_latest")["_rest"][c] for c in others}}
    return latest.select(*[held[c].alias(c) for c in df.columns], *([F.col("_count").alias(count_name)] if count_name else []))


def _digest(columns: Sequence[str]) -> Column:
    """A hash of the named values in which NULL differs from every value and from its neighbours."""
    return F.xxhash64(*[part for c in columns for part in (qcol(c).isNull(), qcol(c))])


def compare_versions(old: DataFrame, new: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """``key, change, changed_columns`` of each row that was added, removed or changed from ``old`` to ``new``.

    Both tables have the same columns and a unique ``key``. Rows are dealt to ``buckets`` by key, and first
    only a count and a digest of each bucket are compared. Only rows of buckets that differ are then sent and
    compared column by column; text is compared exactly, NULL equals NULL and NaN equals NaN.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError("the versions have different columns")
    names = [c for c in new.columns if c != key]
    place = F.pmod(F.xxhash64(qcol(key)), F.lit(buckets)).cast("int")

    def digests(df: DataFrame) -> DataFrame:
        row = _digest(new.columns)
        return df.select(place.alias("bucket"), row.alias("row")).groupBy("bucket").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("row").cast("decimal(38,0)")).alias("total"), F.bit_xor("row").alias("mixed"))

    a, b = digests(old).alias("a"), digests(new).alias("b")
    same = F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.total").eqNullSafe(F.col("b.total")) & F.col("a.mixed").eqNullSafe(F.col("b.mixed"))
    differ = F.broadcast(a.join(b, "bucket", "full").where(~same).select("bucket"))  # at most `buckets` numbers

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("_bucket", place).join(differ, F.col("_bucket") == F.col("bucket"), "left_semi").select(
            qcol(key).alias(f"{name}_key"), F.struct(*map(qcol, names)).alias(name))

    both = rows(old, "old").join(rows(new, "new"), F.col("old_key") == F.col("new_key"), "full")
    changed = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in names]), lambda c: c.isNotNull())
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").otherwise("changed")
    return (both.select(F.coalesce("new_key", "old_key").alias(key), change.alias("change"), F.when(change == "changed", changed).alias("changed_columns"))
            .where("change <> 'changed' or size(changed_columns) > 0"))
