"""Column profiling and detection.

Every detector returns one row per examined column: its name, the measurements and
a boolean verdict. All measurements of one detector come from a single wide
``DataFrame.agg``, which Spark runs as a partial aggregate on every partition and
one small final merge, so the table is scanned once however many columns it has.
The one-row result is turned into one row per column with ``inline``; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkscrub.functions import (
    DATE_PATTERN,
    DEFAULT_MISSING_TOKENS,
    URL_PATTERN,
    clean_number,
    is_missing,
    parse_datetime_named,
    parse_number,
    qcol,
)
from sparkscrub.functions.columns import is_flat, is_floating, is_numeric, is_string, is_temporal, role_of_type
from sparkscrub.functions.dates import TIME_OF_DAY
from sparkscrub.functions.numbers import DIRTY_NUMBER_PATTERN
from sparkscrub.operators.impute import label_counts


def _select_columns(df: DataFrame, columns: Sequence[str] | None, keep) -> list[tuple[str, T.DataType]]:
    wanted = None if columns is None else set(columns)
    if wanted is not None:
        missing = wanted - set(df.columns)
        if missing:
            raise ValueError(f"unknown columns: {sorted(missing)}")
    return [(f.name, f.dataType) for f in df.schema.fields if (wanted is None or f.name in wanted) and keep(f.dataType)]


def per_column(df: DataFrame, names: Sequence[str], measures: dict[str, list[Column]], extra: dict[str, Column] | None = None) -> DataFrame:
    """Run all ``measures`` (one aggregate per column and measure) in one ``agg``.

    Returns one row per name with ``column_name`` and one field per measure; ``extra``
    aggregates are shared by all rows (for example the row count).
    """
    aggs: list[Column] = []
    for m, cols in measures.items():
        aggs += [c.alias(f"{m}__{i}") for i, c in enumerate(cols)]
    extra = extra or {}
    aggs += [c.alias(f"x__{k}") for k, c in extra.items()]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(f"{m}__{i}").alias(m) for m in measures],
            *[F.col(f"x__{k}").alias(k) for k in extra],
        )
        for i, name in enumerate(names)
    ]
    if not rows:
        schema = wide.select(
            F.lit("").alias("column_name"),
            *[F.col(f"x__{k}").alias(k) for k in extra],
        ).schema
        return df.sparkSession.createDataFrame([], schema)
    return wide.select(F.inline(F.array(*rows)))


def stacked(df: DataFrame, columns: Sequence[tuple[str, T.DataType]], fields) -> DataFrame:
    """Columns stacked into rows of (column_name, <fields>), ready for ``groupBy("column_name")``.

    ``fields(column, dtype)`` returns the per-column values, the same names and types for
    every column. Expensive measures are then written once whatever the table's width,
    and the partial aggregate reduces each partition to one row per column before any
    shuffle.
    """
    rows = []
    for name, dt in columns:
        values = fields(qcol(name), dt)
        rows.append(F.struct(F.lit(name).alias("column_name"), *[v.alias(k) for k, v in values.items()]))
    return df.select(F.inline(F.array(*rows)))


def by_column(df: DataFrame, columns: Sequence[tuple[str, T.DataType]], fields, aggs: dict[str, Column]) -> DataFrame:
    """Per-column aggregates over the stacked layout, one row per column in table order.

    A table without rows gives every column a row too, with counts of 0 and no other measures.
    """
    return listed_columns(stacked(df, columns, fields), [n for n, _ in columns], aggs) if columns else None


def listed_columns(cells: DataFrame, names: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Aggregates of stacked cells, one row for each of ``names`` in that order, found or not."""
    out = cells.groupBy("column_name").agg(*[c.alias(k) for k, c in aggs.items()])
    listed = cells.sparkSession.range(0, len(names), 1, 1).select(
        F.get(F.array(*[F.lit(n) for n in names]), F.col("id").cast("int")).alias("column_name"))
    counted = [F.when(F.col("__found").isNull(), F.lit(0).cast("bigint")).otherwise(F.col(f.name)).alias(f.name)
               if isinstance(f.dataType, T.LongType) else F.col(f.name) for f in out.schema.fields[1:]]
    # At most one row per column, so it is broadcast; the join keeps the order of the one-partition list.
    return listed.join(F.broadcast(out.withColumn("__found", F.lit(True))), "column_name", "left").select("column_name", *counted)


def distinct_text(c: Column, dt: T.DataType) -> Column:
    """A text form that is equal exactly when two values are equal (NaN one value, -0.0 = 0.0)."""
    if is_floating(dt):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if is_string(dt):
        return c
    if not is_flat(dt):
        return F.to_json(c)
    return c.cast("string")


def examined_cells(df: DataFrame, columns: Sequence[tuple[str, T.DataType]], tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """One row per cell: ``column_name``, ``v`` (its distinct text, NULL if missing), ``t`` (the same for text columns
    only), and whether that text holds a web address (``url``), a date (``date``) or a number (``number``).

    Only plain values are stacked. Each test is one expression after that, which stays small enough to be compiled
    however many columns there are.
    """
    def fields(c: Column, dt: T.DataType) -> dict[str, Column]:
        value = distinct_text(c, dt)
        return {"is_text": F.lit(is_string(dt)), "v": F.when(~F.isnan(c), value) if is_floating(dt) else value}

    v, t = F.col("v"), F.col("t")
    present = stacked(df, columns, fields).select(
        "column_name", "is_text", F.when(~(F.col("is_text") & is_missing(v, T.StringType(), tokens)), v).alias("v"))
    return present.select("column_name", "v", F.when(F.col("is_text"), v).alias("t")).select(
        "column_name", "v", "t",
        # Looking for fixed characters first is much cheaper than a pattern, and most texts hold none.
        (t.contains("http") & t.rlike(URL_PATTERN)).alias("url"),
        F.when((t.contains("/") | t.contains("-")) & t.rlike(DATE_PATTERN), parse_datetime_named("t")).isNotNull().alias("date"),
        (t.rlike(DIRTY_NUMBER_PATTERN) & ~(t.contains(":") & t.rlike(TIME_OF_DAY))).alias("number"),
    )


def cell_measures() -> dict[str, Column]:
    """Counts over :func:`examined_cells` that decide what a column holds."""
    v = F.col("v")
    return {
        "row_count": F.count(F.lit(1)), "missing_count": F.count_if(v.isNull()), "nonnull": F.count(v),
        "lo": F.min(F.xxhash64(v)), "hi": F.max(F.xxhash64(v)), "short": F.min(F.length(v)), "long": F.max(F.length(v)),
        "url_count": F.count_if("url"), "date_count": F.count_if("date"), "clean_count": F.count_if("number"),
    }


def profile_missing(df: DataFrame, threshold: float = 30.0, columns: Sequence[str] | None = None,
                    tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Flag columns whose share of missing cells is at least ``threshold`` percent.

    Missing: NULL; NaN in floating columns; in text, a whole value whose trimmed
    lower-case form is a token. An empty table flags nothing.
    """
    cols = _select_columns(df, columns, lambda dt: True)
    names = [n for n, _ in cols]
    out = per_column(
        df, names,
        {"missing_count": [F.count_if(is_missing(qcol(n), dt, tokens)) for n, dt in cols]},
        {"row_count": F.count(F.lit(1))},
    )
    return out.select(
        "column_name", "missing_count", "row_count",
        F.try_divide(100.0 * F.col("missing_count"), F.col("row_count")).alias("missing_pct"),
        ((F.col("row_count") > 0) & (100.0 * F.col("missing_count") >= F.lit(float(threshold)) * F.col("row_count"))).alias("flagged"),
    )


def _distinct_ready(c: Column, dt: T.DataType) -> Column:
    # Maps cannot be grouped; their JSON text stands in for them.
    return F.to_json(c) if isinstance(dt, T.MapType) else c


def profile_constant(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Flag columns with exactly one distinct non-NULL value (exact distinct counts).

    One value plus NULLs is flagged, an all-NULL column is not; text compares exactly
    and NaN is one value. The columns are stacked, so the distinct values of all
    columns are counted by one two-level aggregation.
    """
    cols = _select_columns(df, columns, lambda dt: True)
    out = by_column(df, cols, lambda c, dt: {"v": distinct_text(c, dt)}, {"distinct_count": F.count_distinct("v")})
    if out is None:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint, flagged boolean")
    return out.select("column_name", "distinct_count", (F.col("distinct_count") == 1).alias("flagged"))


def constant_flags(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cheap constancy test for huge tables: non-NULL ``min`` equals ``max``.

    Same verdicts as :func:`profile_constant` without the exact distinct count, so it
    needs no ``Expand`` and no shuffle of distinct values.
    """
    cols = _select_columns(df, columns, lambda dt: not isinstance(dt, T.MapType))
    out = per_column(df, [n for n, _ in cols], {
        "same": [F.min(qcol(n)) == F.max(qcol(n)) for n, _ in cols],
    })
    return out.select("column_name", F.coalesce("same", F.lit(False)).alias("flagged"))


def _share_verdict(out: DataFrame, hits: str, min_share: float) -> Column:
    return (F.col("nonmissing_count") > 0) & (F.col(hits) >= F.lit(float(min_share)) * F.col("nonmissing_count"))


def detect_url_columns(df: DataFrame, columns: Sequence[str] | None = None, min_share: float = 0.5,
                       tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Flag text columns where at least ``min_share`` of non-missing values contain a web address."""
    cols = _select_columns(df, columns, is_string)
    out = by_column(df, cols, lambda c, dt: {"v": F.when(~is_missing(c, dt, tokens), c)}, {
        "nonmissing_count": F.count("v"),
        "url_count": F.count_if(F.col("v").rlike(URL_PATTERN)),
    })
    if out is None:
        return df.sparkSession.createDataFrame([], "column_name string, nonmissing_count bigint, url_count bigint, url_share double, flagged boolean")
    return out.select(
        "column_name", "nonmissing_count", "url_count",
        F.try_divide(F.col("url_count").cast("double"), F.col("nonmissing_count")).alias("url_share"),
        _share_verdict(out, "url_count", min_share).alias("flagged"),
    )


def detect_datetime_columns(df: DataFrame, columns: Sequence[str] | None = None, min_share: float = 0.5,
                            tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Flag date columns: temporal types always; text when at least ``min_share`` of the
    non-missing values look like a date and parse as one."""
    cols = _select_columns(df, columns, lambda dt: is_string(dt) or is_temporal(dt))

    def fields(c: Column, dt: T.DataType) -> dict[str, Column]:
        if is_temporal(dt):
            return {"present": c.isNotNull(), "temporal": F.lit(True), "t": F.lit(None).cast("string")}
        return {"present": ~is_missing(c, dt, tokens), "temporal": F.lit(False), "t": c}

    t = F.col("t")
    looks = F.col("present") & t.rlike(DATE_PATTERN) & parse_datetime_named("t").isNotNull()
    out = by_column(df, cols, fields, {
        "nonmissing_count": F.count_if("present"),
        "date_count": F.count_if(F.col("present") & (F.col("temporal") | looks)),
    })
    if out is None:
        return df.sparkSession.createDataFrame([], "column_name string, nonmissing_count bigint, date_count bigint, flagged boolean")
    return out.select("column_name", "nonmissing_count", "date_count",
                      _share_verdict(out, "date_count", min_share).alias("flagged"))


def numeric_string_verdict(parsed: Column, failed: Column, distinct_parsed: Column, distinct_failed: Column,
                           min_share: float = 0.95) -> Column:
    """The three-way rule for text holding numbers; the first case that applies decides.

    1. Nothing fails to parse: numeric when something parsed.
    2. Fewer than 5 distinct numbers: numeric when there is one and at most one distinct failing text.
    3. Otherwise: numeric when more than ``min_share`` of the values parse.
    """
    return (
        F.when(failed == 0, parsed > 0)
        .when(distinct_parsed < 5, (distinct_parsed >= 1) & (distinct_failed <= 1))
        .otherwise(parsed > F.lit(float(min_share)) * (parsed + failed))
    )


def detect_numeric_strings(df: DataFrame, columns: Sequence[str] | None = None,
                           tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Flag text columns holding plain numbers as they stand (no trimming or stripping).

    Missing values are ignored; distinct numbers compare as doubles (1 and 1.0 are one).
    """
    cols = _select_columns(df, columns, is_string)

    def fields(c: Column, dt: T.DataType) -> dict[str, Column]:
        return {"t": F.when(~is_missing(c, dt, tokens), c)}

    t = F.col("t")
    num = parse_number(t)
    bad = F.when(t.isNotNull() & num.isNull(), t)
    out = by_column(df, cols, fields, {
        "parsed_count": F.count(num), "failed_count": F.count(bad),
        "distinct_parsed": F.count_distinct(F.when(num == 0, F.lit(0.0)).otherwise(num)),
        "distinct_failed": F.count_distinct(bad),
    })
    schema = ("column_name string, parsed_count bigint, failed_count bigint, distinct_parsed bigint, "
              "distinct_failed bigint, flagged boolean")
    if out is None:
        return df.sparkSession.createDataFrame([], schema)
    return out.select(
        "column_name", "parsed_count", "failed_count", "distinct_parsed", "distinct_failed",
        numeric_string_verdict(F.col("parsed_count"), F.col("failed_count"),
                               F.col("distinct_parsed"), F.col("distinct_failed")).alias("flagged"),
    )


def detect_dirty_numeric(df: DataFrame, columns: Sequence[str] | None = None, exclude: Sequence[str] = (),
                         min_share: float = 0.95, tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Flag numeric columns: numeric types always; text when more than ``min_share`` of the
    non-missing values give a number once symbols are stripped (signs kept).

    ``exclude`` names date columns, which stripping would turn into numbers; they are
    measured but never flagged.
    """
    skip = set(exclude)
    cols = _select_columns(df, columns, lambda dt: is_numeric(dt) or is_string(dt))

    def fields(c: Column, dt: T.DataType) -> dict[str, Column]:
        text = F.lit(None).cast("string") if is_numeric(dt) else c
        return {"present": ~is_missing(c, dt, tokens), "typed": F.lit(is_numeric(dt)), "t": text}

    clean = F.col("present") & (F.col("typed") | clean_number(F.col("t")).isNotNull())
    out = by_column(df, cols, fields, {"nonmissing_count": F.count_if("present"), "clean_count": F.count_if(clean)})
    if out is None:
        return df.sparkSession.createDataFrame([], "column_name string, nonmissing_count bigint, clean_count bigint, flagged boolean")
    numeric_names = [n for n, dt in cols if is_numeric(dt)]
    flag = (F.col("nonmissing_count") > 0) & (F.col("clean_count") > F.lit(float(min_share)) * F.col("nonmissing_count"))
    if skip:
        flag = ~F.col("column_name").isin(*skip) & flag
    if numeric_names:
        flag = F.col("column_name").isin(*numeric_names) | flag
    return out.select("column_name", "nonmissing_count", "clean_count", flag.alias("flagged"))


def _observed(c: Column, dt: T.DataType) -> Column:
    """The value as double, NULL for NULL and NaN."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d) if is_floating(dt) else d


def detect_skewed_columns(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.7,
                          min_distinct: int = 50) -> DataFrame:
    """Flag numeric columns with more than ``min_distinct`` distinct values and
    absolute population skewness above ``threshold``. NULL and NaN are ignored."""
    cols = _select_columns(df, columns, is_numeric)
    x = F.col("x")
    out = by_column(df, cols, lambda c, dt: {"x": _observed(c, dt)}, {
        "distinct_count": F.count_distinct(F.when(x == 0, F.lit(0.0)).otherwise(x)),
        "skewness": F.when(F.stddev_pop(x) > 0, F.skewness(x)),
    })
    if out is None:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint, skewness double, flagged boolean")
    return out.select(
        "column_name", "distinct_count", "skewness",
        F.coalesce((F.col("distinct_count") > min_distinct) & (F.abs(F.col("skewness")) > threshold), F.lit(False)).alias("flagged"),
    )


def classify_columns(df: DataFrame) -> DataFrame:
    """Role of every column by its data type alone: numerical, timestamp, categorical or other."""
    rows = [(f.name, i + 1, f.dataType.simpleString(), role_of_type(f.dataType)) for i, f in enumerate(df.schema.fields)]
    schema = "column_name string, position int, data_type string, role string"
    return df.sparkSession.createDataFrame(rows, schema)


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per flat column in one pass (HyperLogLog++).

    The columns are stacked, so one sketch per column is kept whatever the table's
    width. Exact tests in the same pass make counts of 0 and 1 exact, so constancy
    verdicts never depend on the estimate.
    """
    cols = _select_columns(df, columns, is_flat)
    v, h = F.col("v"), F.xxhash64(F.col("v"))
    out = by_column(df, cols, lambda c, dt: {"v": distinct_text(c, dt)}, {
        "estimate": F.approx_count_distinct(v, rsd), "nonnull": F.count(v),
        "lo": F.min(F.when(v.isNotNull(), h)), "hi": F.max(F.when(v.isNotNull(), h)),
        "short": F.min(F.length(v)), "long": F.max(F.length(v)),
    })
    if out is None:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_estimate double")
    one = (F.col("lo") == F.col("hi")) & (F.col("short") == F.col("long")) & (F.col("estimate") <= 1)
    est = (F.when(F.col("nonnull") == 0, F.lit(0))
           .when(one, F.lit(1))
           .otherwise(F.greatest(F.col("estimate"), F.lit(2))))
    return out.select("column_name", est.cast("double").alias("distinct_estimate"))


def profile_columns(df: DataFrame, sparse_threshold: float = 30.0, min_share: float = 0.5, numeric_share: float = 0.95,
                    skew_threshold: float = 0.7, min_distinct: int = 50,
                    tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """Every verdict of every column in two scans over the stacked columns.

    Scan 1: missing share, constancy, and for text the shares of web addresses,
    dates, plain numbers and numbers once stripped (times of day excluded). Scan 2:
    skewness and exact distinct count of numeric columns (numeric types and numeric
    text). ``role`` is the first that fits: sparse, datetime, constant, url, numerical,
    categorical, or other for nested types.
    """
    fields_all = [(f.name, f.dataType) for f in df.schema.fields]
    first = listed_columns(examined_cells(df, fields_all, tokens), df.columns,
                           {**cell_measures(), "plain_count": F.count(F.when(F.col("number"), parse_number(F.col("t"))))}).collect()
    stats = {r["column_name"]: r.asDict() for r in first}
    rows, numeric_cols = [], []
    for n, dt in fields_all:
        s = stats[n]
        present = s["row_count"] - s["missing_count"]

        def share(k: str):
            return (s[k] / present) if (present > 0 and is_string(dt)) else None

        sparse = s["row_count"] > 0 and 100.0 * s["missing_count"] >= sparse_threshold * s["row_count"]
        is_date = is_temporal(dt) or (is_string(dt) and present > 0 and s["date_count"] >= min_share * present)
        constant = s["nonnull"] > 0 and s["lo"] == s["hi"] and s["short"] == s["long"]
        is_url = is_string(dt) and present > 0 and s["url_count"] >= min_share * present
        numeric_text = is_string(dt) and not is_date and present > 0 and s["clean_count"] > numeric_share * present
        if is_numeric(dt) or numeric_text:
            numeric_cols.append((n, dt))
        role = role_of_type(dt)
        if role != "other":
            role = ("sparse" if sparse else "datetime" if is_date else "constant" if constant else "url" if is_url
                    else "numerical" if (is_numeric(dt) or numeric_text) else "categorical")
        rows.append([n, dt.simpleString(), s["missing_count"], s["row_count"],
                     (100.0 * s["missing_count"] / s["row_count"]) if s["row_count"] else None, sparse, constant,
                     share("url_count"), is_url, share("date_count"), is_date, share("plain_count"), share("clean_count"),
                     is_numeric(dt) or numeric_text, None, None, False, role])
    x = F.col("x")
    second = by_column(df, numeric_cols,
                       lambda c, dt: {"x": _observed(c, dt) if is_numeric(dt) else clean_number(c)},
                       {"sk": F.when(F.stddev_pop(x) > 0, F.skewness(x)),
                        "nd": F.count_distinct(F.when(x == 0, F.lit(0.0)).otherwise(x))})
    if second is not None:
        found = {r["column_name"]: r for r in second.collect()}
        for row in rows:
            if row[0] in found:
                sk, nd = found[row[0]]["sk"], found[row[0]]["nd"]
                row[14], row[15] = sk, nd
                row[16] = bool(sk is not None and nd > min_distinct and abs(sk) > skew_threshold)
    schema = ("column_name string, data_type string, missing_count bigint, row_count bigint, missing_pct double, "
              "sparse boolean, constant boolean, url_share double, is_url boolean, date_share double, is_datetime boolean, "
              "plain_number_share double, clean_number_share double, is_numeric boolean, skewness double, "
              "distinct_count bigint, is_skewed boolean, role string")
    return df.sparkSession.createDataFrame([tuple(r) for r in rows], schema)


def approx_top_labels(df: DataFrame, columns: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Frequent labels per column: every label with at least ``min_share`` of the column's
    non-NULL values, with its count.

    One grouped count over all rows decides, so no frequent label is missed. Labels are counted
    in each task first, and only those that pass leave the cluster.
    """
    from sparkscrub.operators.impute import label_counts

    counts = label_counts(df, list(columns), tokens=None)
    # One row per column: small by construction, so it is broadcast.
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("n"))
    return (counts.join(F.broadcast(totals), "column_name").where(F.col("count") >= F.lit(min_share) * F.col("n"))
            .select("column_name", "label", F.col("count").cast("double").alias("est_count")))


def sample_skew_profile(df: DataFrame, columns: Sequence[str] | None = None, sample_rows: int = 100_000,
                        threshold: float = 0.7, min_distinct: int = 50, seed: int = 17) -> DataFrame:
    """Skewness, distinct count and the de-skewing method each numeric column would get,
    estimated from a random sample of about ``sample_rows`` rows in one cheap pass."""
    cols = _select_columns(df, columns, is_numeric)
    total = df.count()
    fraction = 1.0 if total <= sample_rows else sample_rows / total
    sample = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    out = per_column(sample, [n for n, _ in cols], {
        "observed": [F.count(_observed(qcol(n), dt)) for n, dt in cols],
        "skewness": [F.when(F.stddev_pop(_observed(qcol(n), dt)) > 0, F.skewness(_observed(qcol(n), dt))) for n, dt in cols],
        "distinct_estimate": [F.approx_count_distinct(_observed(qcol(n), dt), 0.02) for n, dt in cols],
    }, {"sample_rows": F.count(F.lit(1))})
    flagged = F.coalesce((F.col("distinct_estimate") > min_distinct) & (F.abs(F.col("skewness")) > threshold), F.lit(False))
    method = F.when(flagged & (F.col("skewness") > 0), "log").when(flagged, "boxcox").otherwise("none")
    return out.select("column_name", "sample_rows", "observed", "skewness", "distinct_estimate",
                      flagged.alias("flagged"), method.alias("method"),
                      F.lit(fraction).alias("sample_fraction"))


def unreadable_values(df: DataFrame, readers: dict[str, Callable[[Column], Column]], tokens: Sequence[str] = DEFAULT_MISSING_TOKENS) -> DataFrame:
    """``column_name, raw_value, row_count, lost_share``: texts that are not missing but that a column's reader can't read.

    ``readers`` maps columns to functions that give NULL for what they can't read. Each distinct text is
    read once. ``lost_share`` is the text's share of the column's cells that are not missing.
    """
    counts = label_counts(df, list(readers), tokens)
    read = F.lit(False)
    for c, reader in readers.items():
        read = F.when(F.col("column_name") == c, reader(F.col("label")).isNotNull()).otherwise(read)
    present = counts.groupBy("column_name").agg(F.sum("count").alias("present"))
    return (counts.where(~read).join(F.broadcast(present), "column_name")  # one row for each column
            .select("column_name", F.col("label").alias("raw_value"), F.col("count").alias("row_count"), (F.col("count") / F.col("present")).alias("lost_share")))
