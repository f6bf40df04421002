"""Jobs over ``traffic_stops``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions import clean_number, normalize_id, qcol
from sparkscrub.jobs import sqltext as _q
from sparkscrub.jobs.tables import read, table_path
from sparkscrub.operators import (
    approx_top_labels, cast_numeric_strings, detect_datetime_columns, detect_numeric_strings, drop_constant_columns,
    drop_sparse_columns, encode_categories, head_sample, id_variant_groups, impute_categories, normalize_ids,
    normalize_missing, profile_columns, profile_constant, reduce_skew, sample_skew_profile, split_timestamps,
)
from sparkscrub.operators.history import trailing_sums
from sparkscrub.operators.spelling import correct_spelling, learn_dictionary
from sparkscrub.plans import AutoPrepare, CategoryEncoder, DateSplitter, MissingTokens, ModeImputer, chain_steps, recipe_report
from sparkscrub.session import fresh_folder
from sparkscrub.sources import read_table, write_csv, write_parquet
from sparkscrub.sources.io import read_written_csv

KEY = "stop_id"


def stops(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "traffic_stops")


def cast_numeric_strings_stops(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["vehicle_year", "speed_recorded"]
    return cast_numeric_strings(stops(spark, folder).select(KEY, *cols), cols)


def normalize_ids_stops(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_ids(stops(spark, folder).select(KEY, "officer_ref"), ["officer_ref"])


def id_variant_groups_stops(spark: SparkSession, folder: str) -> DataFrame:
    return id_variant_groups(stops(spark, folder), "officer_ref", key_name="officer_key", count_name="stop_count")


def correct_spelling_makes(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle makes corrected against the words that make up at least 2% of the column."""
    df = stops(spark, folder).select(KEY, "make")
    return correct_spelling(df, ["make"], learn_dictionary(df, "make", 0.02))


def split_timestamps_stops(spark: SparkSession, folder: str) -> DataFrame:
    return split_timestamps(stops(spark, folder).select(KEY, "received_at"), ["received_at"])


def reduce_skew_stops(spark: SparkSession, folder: str) -> DataFrame:
    return reduce_skew(stops(spark, folder).select(KEY, "latitude"), ["latitude"], 0.7)


def encode_categories_stops(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["sub_agency", "violation_type", "color", "make"]
    return encode_categories(stops(spark, folder).select(KEY, *cols), cols)


def impute_categories_stops(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["color", "make", "article"]
    return impute_categories(stops(spark, folder).select(KEY, *cols), cols)


def chain_steps_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Missing tokens, then mode fill, then codes for color; each fitted on the previous output."""
    df = stops(spark, folder).select(KEY, "color")
    model = chain_steps(df, [MissingTokens(columns=["color"]), ModeImputer(columns=["color"]),
                             CategoryEncoder(columns=["color"], keep_source=True)])
    return model.transform(df).select(KEY, "color", "color_index")


def auto_split_dates_stops(spark: SparkSession, folder: str) -> DataFrame:
    df = stops(spark, folder)
    return DateSplitter().fit(df).transform(df)


def detect_datetime_columns_stops(spark: SparkSession, folder: str) -> DataFrame:
    return detect_datetime_columns(stops(spark, folder))


def detect_numeric_strings_stops(spark: SparkSession, folder: str) -> DataFrame:
    return detect_numeric_strings(stops(spark, folder))


def detect_numeric_strings_head(spark: SparkSession, folder: str) -> DataFrame:
    """The same rule judged on the 500 rows with the smallest stop_id only."""
    return detect_numeric_strings(head_sample(stops(spark, folder), 500, [KEY]))


def head_sample_stops(spark: SparkSession, folder: str) -> DataFrame:
    return head_sample(stops(spark, folder), 500, [KEY])


def drop_constant_columns_stops(spark: SparkSession, folder: str) -> DataFrame:
    return drop_constant_columns(stops(spark, folder))


def profile_constant_stops(spark: SparkSession, folder: str) -> DataFrame:
    return profile_constant(stops(spark, folder))


def normalize_missing_stops(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_missing(stops(spark, folder))


def read_parquet_stops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "traffic_stops"), "parquet")


def write_csv_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Written as CSV with a header, then read back with the source types."""
    df = stops(spark, folder)
    target = write_csv(df, fresh_folder(spark, "csv"))
    return read_written_csv(spark, target, df.schema)


def drop_useless_columns_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Read through the single entry point, drop columns at least 30% missing, then
    single-valued ones, and write the slimmer table as Parquet."""
    df = read_table(spark, table_path(folder, "traffic_stops"), "parquet")
    slim = drop_constant_columns(drop_sparse_columns(df, 30.0))
    target = write_parquet(slim, fresh_folder(spark, "slim"))
    return spark.read.parquet(target)


def approx_top_labels_stops(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_labels(stops(spark, folder), ["make", "color", "officer_ref"], 0.01)


def sample_skew_profile_stops(spark: SparkSession, folder: str) -> DataFrame:
    return sample_skew_profile(stops(spark, folder).drop(KEY))


def prepare_stops_full(spark: SparkSession, folder: str) -> DataFrame:
    """All-numeric traffic_stops in one call (latitude de-skewed, categories encoded), written out."""
    df = stops(spark, folder)
    model = AutoPrepare(keep=[KEY]).fit(df)
    target = write_parquet(model.transform(df), fresh_folder(spark, "stops-prepared"))
    return spark.read.parquet(target)


def profile_columns_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Every verdict of every traffic_stops column in two scans."""
    return profile_columns(stops(spark, folder))


def recipe_report_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Role, action and outputs of each traffic_stops column in the full recipe."""
    return recipe_report(spark, AutoPrepare(keep=[KEY]).fit(stops(spark, folder)))


def officer_keys(df: DataFrame) -> DataFrame:
    return df.select(KEY, normalize_id(qcol("officer_ref")).alias("officer_key"))


def recent_officer_fines_stops(spark: SparkSession, folder: str) -> DataFrame:
    """How many stops each officer had in the 30 days before each stop, and their mean fine."""
    df = read(spark, folder, "traffic_stops").select("stop_id", normalize_id(F.col("officer_ref")).alias("officer_key"), "received_at",
                                                     clean_number(F.col("fine_amount")).alias("fine"))
    recent = trailing_sums(df, "officer_key", "received_at", "fine")
    return recent.select("stop_id", "officer_key", F.col("recent_rows").alias("recent_stops"),
                         F.when(F.col("recent_values") > 0, F.col("recent_sum") / F.col("recent_values")).alias("recent_fine"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


_STRING_STOPS = [c for c, k in _q.STOPS_COLUMNS if k == "string"]

PLAIN_NUMBERS_SQL = (
    f"SELECT stop_id, {_q.plain_number('vehicle_year')} AS vehicle_year, {_q.plain_number('speed_recorded')} AS speed_recorded "
    "FROM traffic_stops"
)

NORMALIZED_OFFICER_SQL = f"SELECT stop_id, officer_ref, {_q.normalized_id('officer_ref')} AS officer_ref_new FROM traffic_stops"

OFFICER_VARIANTS_SQL = (
    f"SELECT {_q.normalized_id('officer_ref')} AS officer_key, count(DISTINCT officer_ref) AS variant_count, "
    "count(*) AS stop_count FROM traffic_stops WHERE officer_ref IS NOT NULL GROUP BY 1"
)

ARRIVAL_PARTS_SQL = (
    "SELECT stop_id, CAST(year(received_at) AS INT) AS received_at_year, CAST(month(received_at) AS INT) AS received_at_month, "
    "CAST(day(received_at) AS INT) AS received_at_day, CAST(dayofweek(received_at) + 1 AS INT) AS received_at_dayofweek, "
    "CAST(hour(received_at) AS INT) AS received_at_hour, CAST(minute(received_at) AS INT) AS received_at_minutes, "
    "CAST(second(received_at) AS INT) AS received_at_seconds FROM traffic_stops"
)


def _codes(c: str) -> str:
    return (f"c_{c} AS (SELECT {c} AS label, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS code, count(*) OVER () AS k "
            f"FROM traffic_stops WHERE {c} IS NOT NULL GROUP BY {c}), n_{c} AS (SELECT count(*) AS k FROM c_{c})")


_ENCODED = ("sub_agency", "violation_type", "color", "make")
FREQUENCY_CODES_SQL = (
    "WITH " + ", ".join(_codes(c) for c in _ENCODED) + " SELECT s.stop_id, "
    + ", ".join(f"CAST(coalesce(c_{c}.code, (SELECT k FROM n_{c})) AS DOUBLE) AS {c}_index" for c in _ENCODED)
    + " FROM traffic_stops s " + " ".join(f"LEFT JOIN c_{c} ON s.{c} = c_{c}.label" for c in _ENCODED)
)


def _mode(c: str) -> str:
    return (f"(SELECT {c} FROM traffic_stops WHERE NOT {_q.missing(c, 'string')} "
            f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)")


MODE_FILLED_SQL = "SELECT stop_id, " + ", ".join(
    f"CASE WHEN {_q.missing(c, 'string')} THEN coalesce({_mode(c)}, {c}) ELSE {c} END AS {c}" for c in ("color", "make", "article")
) + " FROM traffic_stops"

CHAINED_COLOR_SQL = (
    f"WITH s1 AS (SELECT stop_id, CASE WHEN {_q.missing('color', 'string')} THEN NULL ELSE color END AS color FROM traffic_stops), "
    "m AS (SELECT color FROM s1 WHERE color IS NOT NULL GROUP BY color ORDER BY count(*) DESC, color LIMIT 1), "
    "s2 AS (SELECT stop_id, coalesce(s1.color, (SELECT color FROM m)) AS color FROM s1), "
    "codes AS (SELECT color, row_number() OVER (ORDER BY count(*) DESC, color) - 1 AS code FROM s2 WHERE color IS NOT NULL GROUP BY color) "
    "SELECT s2.stop_id, s2.color, CAST(coalesce(codes.code, (SELECT count(*) FROM codes)) AS DOUBLE) AS color_index "
    "FROM s2 LEFT JOIN codes ON s2.color = codes.color"
)

FIRST_500_STOPS_SQL = "SELECT * FROM traffic_stops ORDER BY stop_id LIMIT 500"

NULLED_TOKENS_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN {_q.missing(c, k)} THEN NULL ELSE {c} END AS {c}" if k in ("string", "double") else c)
    for c, k in _q.STOPS_COLUMNS) + " FROM traffic_stops"

DISTINCT_COUNTS_SQL = "SELECT column_name, distinct_count, distinct_count = 1 AS flagged FROM (" + _q.union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM traffic_stops" for c, _ in _q.STOPS_COLUMNS]) + ")"


def _numeric_strings(source: str) -> str:
    rows = []
    for c in _STRING_STOPS:
        present = f"NOT {_q.missing(c, 'string')}"
        num = _q.plain_number(c)
        rows.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER ({present} AND {num} IS NOT NULL) AS parsed_count, "
            f"count(*) FILTER ({present} AND {num} IS NULL) AS failed_count, "
            f"count(DISTINCT {num}) FILTER ({present}) AS distinct_parsed, "
            f"count(DISTINCT {c}) FILTER ({present} AND {num} IS NULL) AS distinct_failed FROM {source}")
    return ("SELECT *, CASE WHEN failed_count = 0 THEN parsed_count > 0 "
            "WHEN distinct_parsed < 5 THEN distinct_parsed >= 1 AND distinct_failed <= 1 "
            "ELSE parsed_count > 0.95 * (parsed_count + failed_count) END AS flagged FROM (" + _q.union(rows) + ")")


NUMERIC_TEXT_FLAGS_SQL = _numeric_strings("traffic_stops")
NUMERIC_TEXT_FLAGS_FIRST_500_SQL = _numeric_strings("(SELECT * FROM traffic_stops ORDER BY stop_id LIMIT 500)")

MISSING_PROFILE_STOPS_SQL = "SELECT column_name, missing_count, row_count, 100.0 * missing_count / row_count AS missing_pct, " \
    "(row_count > 0 AND 100 * missing_count >= 30 * row_count) AS flagged FROM (" + _q.union([
        f"SELECT '{c}' AS column_name, count(*) FILTER ({_q.missing(c, k)}) AS missing_count, count(*) AS row_count FROM traffic_stops"
        for c, k in _q.STOPS_COLUMNS]) + ")"

CLEANED_OFFICER_AND_FINE_SQL = (
    f"SELECT stop_id, {_q.normalized_id('officer_ref')} AS officer_key, {_q.clean_number('fine_amount')} AS fine_amount, "
    "received_at FROM traffic_stops"
)

ALL_STOPS_SQL = "SELECT * FROM traffic_stops"

_LAT_CTES, _LAT_BOXCOX = _q.boxcox_sql("(SELECT stop_id, CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude FROM traffic_stops)",
                                       "stop_id", "latitude")
DESKEWED_LATITUDE_SQL = (
    f"WITH {_LAT_CTES}, mom AS (SELECT avg(x) AS mu FROM base), "
    "sk AS (SELECT CASE WHEN avg(power(x - mu, 2)) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS s "
    "FROM base, mom WHERE x IS NOT NULL) "
    f"SELECT stop_id, CASE WHEN (SELECT s FROM sk) > 0.7 THEN round(ln(y), 3) WHEN (SELECT s FROM sk) < -0.7 THEN {_LAT_BOXCOX} "
    "ELSE x END AS latitude FROM ys"
)
# At the test scale agency and fatal hold one value each, and article and speed_recorded
# are at least 30% missing.
WITHOUT_CONSTANT_COLUMNS_SQL = "SELECT * EXCLUDE (agency, fatal) FROM traffic_stops"
WITHOUT_USELESS_COLUMNS_SQL = "SELECT * EXCLUDE (agency, fatal, article, speed_recorded) FROM traffic_stops"

RECENT_OFFICER_FINES_SQL = f"""
WITH s AS (SELECT stop_id, {_q.normalized_id('officer_ref')} AS officer_key, received_at, {_q.clean_number('fine_amount')} AS fine FROM traffic_stops)
SELECT s.stop_id, s.officer_key, CASE WHEN s.officer_key IS NOT NULL THEN count(p.stop_id) END AS recent_stops, avg(p.fine) AS recent_fine
FROM s LEFT JOIN s p ON s.officer_key = p.officer_key AND p.received_at < s.received_at AND p.received_at >= s.received_at - INTERVAL 720 HOUR
GROUP BY s.stop_id, s.officer_key
"""
