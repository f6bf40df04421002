"""Features from earlier rows of the same key, for keys of any size: time is cut into slices, and no task holds a whole key."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkscrub.functions import qcol

DAY = 86_400_000_000


def micros(at: Column) -> Column:
    """Microseconds since 1970 by the clock of the timestamp itself, whatever the session's time zone."""
    seconds = F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long")


def _sliced(df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Add ``_slice``: time slices by ``_t`` that hold about ``rows_per_slice`` rows of all keys each."""
    slices = math.ceil(df.count() / rows_per_slice)
    cuts = df.select(F.col("_t").cast("double")).approxQuantile("_t", [i / slices for i in range(1, slices)], 0.1 / slices) if slices > 1 else []
    if not cuts:
        return df.withColumn("_slice", F.lit(0.0))
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    at = df.withColumn("_at", F.col("_t").cast("double"))
    return Bucketizer(splits=splits, inputCol="_at", outputCol="_slice").transform(at).drop("_at")


def previous_match(df: DataFrame, by: str, at: str, item: str, value: str, rows_per_slice: int = 1_000_000) -> DataFrame:
    """Add ``previous_value`` and ``previous_at``: the last value known before each row, from another item of the same ``by``.

    Only rows with a ``value`` are looked at, and only those strictly earlier in ``at``; ties go to the greater
    item, then to the greater value. Both are NULL where there is none or ``by`` is NULL. Rows that come later
    never change the result.

    Each slice of time is worked out by itself; the last two matches with different items of all earlier
    slices are then carried into it.
    """
    rows = _sliced(df.withColumn("_t", micros(qcol(at))), rows_per_slice)
    found = F.when(qcol(value).isNotNull() & qcol(by).isNotNull(),
                   F.struct(F.col("_t").alias("t"), qcol(item).alias("item"), qcol(value).alias("value"), qcol(at).alias("at")))
    part = Window.partitionBy(qcol(by), "_slice")
    ordered = part.orderBy("_t", qcol(item), qcol(value))
    rows = _with_other(rows.withColumn("_found", found), ordered)
    full = F.when(F.col("_found").isNotNull(), F.struct("_found.*", F.col("_other").alias("other")))
    rows = rows.withColumn("_full", full).withColumn(
        "_near", F.max("_full").over(part.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)))

    tops = rows.groupBy(qcol(by).alias("_by"), "_slice").agg(F.max("_full").alias("_top")).where("_by is not null")
    plain = F.struct("_top.t", "_top.item", "_top.value", "_top.at")
    known = tops.where("_top is not null").select("_by", "_slice", F.explode(F.array(
        F.struct(F.lit(True).alias("last"), plain.alias("f")), F.struct(F.lit(False).alias("last"), F.col("_top.other").alias("f")))).alias("e"))
    known = known.where("e.f is not null").select("_by", "_slice", F.col("e.last").alias("last"), F.col("e.f").alias("_found"))
    known = _with_other(known, Window.partitionBy("_by").orderBy("_found.t", "_found.item", "_found.value")).where("last")
    carried = F.struct("_found.*", F.col("_other").alias("other"))
    earlier = Window.partitionBy("_by").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = (tops.select("_by", "_slice").join(known.select("_by", "_slice", carried.alias("_last")), ["_by", "_slice"], "left")
             .select("_by", F.col("_slice").alias("_into"), F.last("_last", ignorenulls=True).over(earlier).alias("_carry")))

    rows = rows.join(carry, (qcol(by) == F.col("_by")) & (F.col("_slice") == F.col("_into")), "left")
    near, far = F.col("_near"), F.col("_carry")

    def last(field: str) -> Column:
        from_far = F.when(far["item"] != qcol(item), far[field]).otherwise(far["other"][field])
        return F.when(near.isNull(), from_far).when(near["item"] != qcol(item), near[field]).when(
            near["other"].isNotNull(), near["other"][field]).otherwise(from_far)

    return rows.select(*map(qcol, df.columns), last("value").alias("previous_value"), last("at").alias("previous_at"))


def _with_other(rows: DataFrame, ordered) -> DataFrame:
    """Add ``_other``: for each ``_found``, the last one before it in order that has another item."""
    before = F.last("_found", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_before", before)
    first = F.col("_found").isNotNull() & (F.col("_before").isNull() | (F.col("_before.item") != F.col("_found.item")))
    start = F.when(first, F.struct(F.col("_before").alias("found")))
    other = F.last(start, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_other", other["found"]).drop("_before")


def trailing_sums(df: DataFrame, by: str, at: str, value: str, window: int = 30 * DAY, slices: int = 30) -> DataFrame:
    """Add ``recent_rows``, ``recent_values`` and ``recent_sum`` of the rows of the same ``by`` in the ``window`` before each row.

    The window, in microseconds, includes its far end but not the row's own instant. ``recent_values`` counts
    rows with a ``value``, ``recent_sum`` adds them up. All three are NULL where ``by`` is NULL.

    A window is made of ``slices`` whole slices of time, whose sums are added first, and its two ends: what is
    earlier in the row's own slice counts too, and what is as early in the slice one window before doesn't.
    So a task holds one slice of a key and the one a window before it, never a whole key.
    """
    width = window // slices
    window = width * slices
    n, x = F.when(qcol(value).isNotNull(), 1).otherwise(0), F.coalesce(qcol(value).cast("double"), F.lit(0.0))
    rows = df.withColumns({"_by": qcol(by), "_t": micros(qcol(at)), "_one": F.lit(1), "_n": n, "_x": x})
    measures = {"_one": "recent_rows", "_n": "recent_values", "_x": "recent_sum"}
    place = F.floor(F.col("_t") / width)
    events = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("_t").alias("t")), F.struct(F.lit(-1).alias("sign"), (F.col("_t") + window).alias("t"))))
    own = rows.withColumn("_e", events).withColumns({"_t": F.col("_e.t"), "_sign": F.col("_e.sign")}).drop("_e").withColumn("_slice", place)
    own = own.where("_by is not null")
    earlier = Window.partitionBy("_by", "_slice").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    own = own.withColumns({f"{m}_ends": F.sum(F.col("_sign") * F.col(m)).over(earlier) for m in measures}).where("_sign = 1")

    totals = rows.where("_by is not null").groupBy("_by", place.alias("_slice")).agg(*[F.sum(m).alias(m) for m in measures])
    before = Window.partitionBy("_by").orderBy("_slice").rangeBetween(-slices, -1)
    totals = totals.select(F.col("_by").alias("_key"), F.col("_slice").alias("_at"), *[F.sum(m).over(before).alias(f"{m}_whole") for m in measures])
    joined = own.join(totals, (F.col("_by") == F.col("_key")) & (F.col("_slice") == F.col("_at")))
    kinds = {"_one": "long", "_n": "long", "_x": "double"}
    summed = [(F.coalesce(f"{m}_whole", F.lit(0)) + F.coalesce(f"{m}_ends", F.lit(0))).cast(kinds[m]).alias(name) for m, name in measures.items()]
    without = rows.where("_by is null").select(*map(qcol, df.columns), *[F.lit(None).cast(kinds[m]).alias(name) for m, name in measures.items()])
    return joined.select(*map(qcol, df.columns), *summed).unionByName(without)
