"""Category encoding: frequency-ranked codes, 0 for the most frequent label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.functions import qcol
from sparkscrub.operators.impute import label_counts
from sparkscrub.session import fresh_folder

LABEL_SCHEMA = "label string, code double, place int"


def rank_labels(counts: DataFrame) -> DataFrame:
    """(column_name, label, code) ranking labels by count descending, then label, per column,
    without bringing labels to the driver or one column's labels into one task.

    Labels are numbered by one global, range-partitioned order on (column, -count, label);
    each column's codes start at its first number.
    """
    from sparkscrub.operators.rows import number_rows

    keyed = counts.select("column_name", "label", (-F.col("count")).alias("neg"))
    numbered = number_rows(keyed, ["column_name", "neg", "label"], name="rn")
    # One row per column: small by construction, so it is broadcast.
    starts = numbered.groupBy("column_name").agg(F.min("rn").alias("first"))
    return numbered.join(F.broadcast(starts), "column_name").select(
        "column_name", "label", (F.col("rn") - F.col("first")).cast("double").alias("code"))


def fit_labels(counts: DataFrame, columns: Sequence[str], location: str) -> dict:
    """Write the code of every label to a Parquet table at ``location``, one folder per column.

    Returns what applying the codes needs: where the table is, and each column's number of labels.
    """
    place = F.array_position(F.array(*map(F.lit, columns)), F.col("column_name")).cast("int")
    ranked = rank_labels(counts).select("label", "code", place.alias("place"))
    ranked.write.partitionBy("place").parquet(location)
    sizes = {r["place"]: r["n"] for r in label_table(counts.sparkSession, location).groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"table": location, "sizes": {c: sizes.get(i, 0) for i, c in enumerate(columns, 1)}}


def extend_labels(fitted: dict, counts: DataFrame, location: str) -> dict:
    """Codes for the labels in ``counts`` that have none yet, in a new table at ``location``; no code changes.

    New labels follow the known ones, the most frequent first.
    """
    known = label_table(counts.sparkSession, fitted["table"])
    place = F.array_position(F.array(*map(F.lit, fitted["sizes"])), F.col("column_name")).cast("int")
    unknown = counts.withColumn("place", place).join(known.select("place", "label"), ["place", "label"], "left_anti")
    first = F.element_at(F.array(*[F.lit(float(n)) for n in fitted["sizes"].values()]), F.col("place"))
    added = rank_labels(unknown).withColumn("place", place).select("label", (F.col("code") + first).alias("code"), "place")
    known.unionByName(added).write.partitionBy("place").parquet(location)
    sizes = {r["place"]: r["n"] for r in label_table(counts.sparkSession, location).groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {**fitted, "table": location, "sizes": {c: sizes.get(i, 0) for i, c in enumerate(fitted["sizes"], 1)}}


def label_table(spark, location: str) -> DataFrame:
    return spark.read.schema(LABEL_SCHEMA).parquet(location)


def most_frequent(spark, fitted: dict) -> dict[str, str | None]:
    """The label with code 0 of each column."""
    if not fitted["sizes"]:
        return {}
    first = {r["place"]: r["label"] for r in label_table(spark, fitted["table"]).where("code = 0").collect()}
    return {c: first.get(i) for i, c in enumerate(fitted["sizes"], 1)}


def index_with_labels(df: DataFrame, fitted: dict, drop_source: bool = True) -> DataFrame:
    """Apply fitted codes as ``<c>_index``; NULL and unseen labels get the number of labels.

    Each column joins its part of the label table on the exact text. Spark broadcasts a part
    only if its files are small. The join adds no job and also works on streams.
    """
    codes = {}
    out = df
    for i, (c, size) in enumerate(fitted["sizes"].items(), 1):
        if c in df.columns:
            codes[c] = F.lit(float(size))
            if size:
                part = label_table(df.sparkSession, fitted["table"]).where(F.col("place") == i)
                part = part.select(F.col("label").alias(f"__l{i}"), F.col("code").alias(f"__k{i}"))
                out = out.join(part, qcol(c).cast("string") == F.col(f"__l{i}"), "left")
                codes[c] = F.coalesce(F.col(f"__k{i}"), codes[c])
    final = []
    for c in df.columns:
        if c not in codes or not drop_source:
            final.append(qcol(c))
        if c in codes:
            final.append(codes[c].alias(f"{c}_index"))
    return out.select(*final)


def encode_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column with ``<c>_index`` (double): labels ranked by row count
    descending, ties by label ascending; NULL gets the number of labels.

    Labels are exact text: case, spaces and tokens such as 'N/A' are ordinary labels. They are
    ranked and joined on the cluster, however many there are.
    """
    cols = list(columns)
    if not cols:
        return df
    return index_with_labels(df, fit_labels(label_counts(df, cols, tokens=None), cols, fresh_folder(df.sparkSession, "labels")))
