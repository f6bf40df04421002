"""How the values of columns are spread: shifts between two tables, and columns that help to predict a number."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, qcol
from sparkscrub.functions.columns import is_numeric, is_temporal
from sparkscrub.functions.missing import null_if_missing
from sparkscrub.session import checkpoint_dir

Readers = dict[str, Callable[[Column], Column]]


def _seconds(c: Column) -> Column:
    """A moment as seconds, exact to the microsecond, whatever the session's time zone."""
    return (F.unix_date(c.cast("date")) * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60).cast("double") + F.date_part(F.lit("SECOND"), c).cast("double")


def _cells(df: DataFrame, columns: Sequence[str], readers: Readers, tokens: Sequence[str]) -> tuple[Column, list[str]]:
    """An array of each row's cells, ``column_name, number, label``, and the names of the columns read as numbers.

    A cell has a number or a label, and neither if it is missing. ``readers`` turn text into numbers or moments.
    """
    cells, numbers = [], []
    for name in columns:
        dtype = df.schema[name].dataType
        value = null_if_missing(qcol(name), dtype, tokens)
        if name in readers:
            value = readers[name](value)
            dtype = df.select(value.alias("v")).schema["v"].dataType
        number, label = F.lit(None).cast("double"), F.lit(None).cast("string")
        if is_numeric(dtype):
            number = value.cast("double")
        elif isinstance(dtype, T.DateType):
            number = F.unix_date(value).cast("double")
        elif is_temporal(dtype):
            number = _seconds(value)
        else:
            label = value.cast("string")
        if is_numeric(dtype) or is_temporal(dtype):
            numbers.append(name)
        cells.append(F.struct(F.lit(name).alias("column_name"), number.alias("number"), label.alias("label")))
    return F.array(*cells), numbers


def running_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn each count in ``names`` into its sum over the column's values up to and including the row's.

    ``counts`` has one row per ``column_name`` and ``number``. Rows are dealt to tasks by ranges of those, written, and
    summed within each range; only the ranges' totals are ranked together, so no task sees a whole column.
    """
    checkpoint_dir(counts.sparkSession)
    ranged = counts.repartitionByRange(*map(F.col, ("column_name", "number"))).checkpoint()
    ranged = ranged.withColumn("range", F.spark_partition_id())
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("column_name", "range").agg(*[F.sum(n).alias(n) for n in names])
    before = totals.select("column_name", "range", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in names])
    within = Window.partitionBy("column_name", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("column_name", "range", "number", *[F.sum(n).over(within).alias(n) for n in names])
    return summed.join(before, ["column_name", "range"]).select("column_name", "number", *[(F.col(n) + F.col(f"before_{n}")).alias(n) for n in names])


def distribution_shift(old: DataFrame, new: DataFrame, columns: Sequence[str], readers: Readers | None = None,
                       tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """How far the values of each column have moved from ``old`` to ``new``.

    Gives ``column_name, role, old_missing_share, new_missing_share, distance``. For numbers and moments the distance is
    the largest difference between the tables' shares of values up to any point, for other columns half the sum of the
    differences between the shares of each value. Both lie between 0 and 1. It is NULL if a table has no value in the
    column, and a missing share is NULL if its table has no rows.

    Values are counted before they are sent, so a value that most rows hold costs no more than a rare one.
    """
    cells, numbers = _cells(old, columns, readers or {}, tokens)

    def counted(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.inline(cells)).groupBy("column_name", "number", "label").agg(
            F.count(F.lit(1)).alias("n")).select("*", F.lit(side).alias("side"))

    checkpoint_dir(old.sparkSession)
    counts = counted(old, 0).unionByName(counted(new, 1)).groupBy("column_name", "number", "label").agg(
        *[F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(name) for side, name in enumerate(("old", "new"))]).checkpoint()
    missing = F.col("number").isNull() & F.col("label").isNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(n).alias(f"{n}_rows") for n in ("old", "new")], *[F.sum(F.when(missing, F.col(n)).otherwise(0)).alias(f"{n}_missing") for n in ("old", "new")])
    apart = F.abs(F.try_divide("old", F.col("old_rows") - F.col("old_missing")) - F.try_divide("new", F.col("new_rows") - F.col("new_missing")))
    labels = counts.where("label is not null").join(F.broadcast(totals), "column_name").groupBy("column_name").agg((F.sum(apart) / 2).alias("distance"))
    ordered = running_counts(counts.where("number is not null").drop("label"), ["old", "new"])
    points = ordered.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.max(apart).alias("distance"))  # a row per column
    names = old.sparkSession.createDataFrame([(c, "numerical" if c in numbers else "categorical") for c in columns], "column_name string, role string")
    return (names.join(totals, "column_name", "left").join(labels.unionByName(points), "column_name", "left")
            .select("column_name", "role", *[F.try_divide(f"{n}_missing", f"{n}_rows").alias(f"{n}_missing_share") for n in ("old", "new")], "distance"))


def feature_importance(old: DataFrame, new: DataFrame, target: Column, columns: Sequence[str], readers: Readers | None = None, bands: int = 10,
                       least: float = 0.001, tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """How much each column alone helps to predict ``target`` in later rows: ``column_name, importance, important``.

    Each column groups the rows of ``old``: numbers and moments by ``bands`` of equal counts, other columns by value, and
    missing cells by themselves. The guess for a row of ``new`` is its group's mean target, or the overall mean if ``old``
    lacks the group. The importance is the share of the squared error that these guesses save against the overall mean,
    to six decimals; NULL if there is nothing to save or no mean. Rows whose target is NULL don't count.
    """
    spark = old.sparkSession
    cells, numbers = _cells(old, columns, readers or {}, tokens)
    old, new = (df.select(target.alias("_y"), cells.alias("_cells")).where("_y is not null") for df in (old, new))
    mean = old.agg(F.avg("_y")).first()[0]
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    if mean is None:
        return names.select("column_name", F.lit(None).cast("double").alias("importance"), F.lit(False).alias("important"))
    counts = old.select(F.inline("_cells")).where("number is not null").groupBy("column_name", "number").agg(F.count(F.lit(1)).alias("n"))
    ordered = running_counts(counts, ["n"])
    most = ordered.groupBy("column_name").agg(F.max("n").alias("all"))
    # A band ends at the first value up to which its share of all values lies.
    ends = ordered.join(F.broadcast(most), "column_name").groupBy("column_name").agg(
        F.array(*[F.min(F.when(bands * F.col("n") >= b * F.col("all"), F.col("number"))) for b in range(1, bands + 1)]).alias("ends"))

    def grouped(df: DataFrame, side: int) -> DataFrame:
        rows = df.select((F.col("_y") - mean).alias("y"), F.inline("_cells")).join(F.broadcast(ends), "column_name", "left")  # a row per column
        band = F.size(F.filter("ends", lambda end: end < F.col("number")))
        return rows.select("column_name", F.when(F.col("number").isNotNull(), F.coalesce(band, F.lit(-1))).alias("band"), "label", "y").groupBy(
            "column_name", "band", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("q")).withColumn("side", F.lit(side))

    def of(side: int, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(name))), F.lit(0))

    groups = grouped(old, 0).unionByName(grouped(new, 1)).groupBy("column_name", "band", "label").agg(
        F.coalesce(F.try_divide(of(0, "s"), of(0, "n")), F.lit(0.0)).alias("guess"), *[of(1, c).alias(c) for c in ("n", "s", "q")])
    errors = groups.groupBy("column_name").agg(F.sum(F.col("q") - 2 * F.col("guess") * F.col("s") + F.col("guess") ** 2 * F.col("n")).alias("error"), F.sum("q").alias("plain"))
    importance = F.round(1 - F.try_divide("error", "plain"), 6)
    return names.join(errors, "column_name", "left").select("column_name", importance.alias("importance"), F.coalesce(importance >= least, F.lit(False)).alias("important"))
