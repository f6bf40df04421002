"""Jobs over ``property_sales`` (and its later batch ``property_sales_next``)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions import DEFAULT_MISSING_TOKENS, clean_number, parse_datetime, qcol
from sparkscrub.functions.columns import is_flat, is_numeric, is_string
from sparkscrub.jobs import sqltext as _q
from sparkscrub.jobs.tables import read
from sparkscrub.operators import (
    approx_distinct_profile, boxcox_transform, classify_columns, clean_urls, detect_dirty_numeric, detect_skewed_columns,
    detect_url_columns, drop_columns, drop_sparse_columns, impute_mean, log_transform, normalize_datetimes, normalize_ids,
    number_rows, prepare_label, profile_columns, profile_missing, reorder_columns, shift_positive, split_datetime,
    url_groups, widen_integers,
)
from sparkscrub.operators.columns import flagged_names
from sparkscrub.operators.encode import encode_categories
from sparkscrub.operators.model_impute import impute_labels, impute_numbers, model_impute
from sparkscrub.operators.profile import detect_datetime_columns, unreadable_values
from sparkscrub.operators.spelling import correct_spelling
from sparkscrub.plans import (
    AutoPrepare, CategoryEncoder, ConstantColumnDropper, DateSplitter, MeanImputer, MissingTokens, NumberCaster, ShiftLog,
    SkewReducer, SparseColumnDropper, UrlCleaner, auto_fill_missing, chain_steps, load_recipe, recipe_report, save_recipe,
)
from sparkscrub.plans.stages import NumberCastModel
from sparkscrub.session import fresh_folder
from sparkscrub.sources import read_parquet, write_chunks, write_csv, write_parquet
from sparkscrub.sources.io import read_written_csv

KEY = "sale_id"


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "property_sales")


def clean_numeric_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Prices and areas stored as text become doubles (signs kept, symbols stripped)."""
    df = sales(spark, folder)
    cols = ["sale_price", "land_square_feet", "gross_square_feet"]
    return df.select(KEY, *[clean_number(qcol(c)).alias(c) for c in cols])


def widen_integers_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Integer columns other than the key, as doubles."""
    df = sales(spark, folder)
    ints = [f.name for f in df.schema.fields if f.name != KEY and f.dataType.typeName() in ("integer", "long", "short", "byte")]
    return widen_integers(df.select(KEY, *ints), keep=[KEY])


def prepare_label_sales(spark: SparkSession, folder: str) -> DataFrame:
    """sale_price as the learning target, with the list of feature columns."""
    df, features = prepare_label(sales(spark, folder), "sale_price", key=[KEY])
    return df.select(KEY, F.col("sale_price").alias("label"), F.array(*[F.lit(f) for f in features]).alias("feature_columns"))


def normalize_ids_sales(spark: SparkSession, folder: str) -> DataFrame:
    df = normalize_ids(sales(spark, folder).select(KEY, "parcel_ref", "zip_code"), ["parcel_ref", "zip_code"])
    return df.select(KEY, "parcel_ref", "parcel_ref_new", "zip_code", "zip_code_new")


def clean_urls_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_urls(sales(spark, folder).select(KEY, "listing_url"), ["listing_url"])


def url_groups_sales(spark: SparkSession, folder: str) -> DataFrame:
    return url_groups(sales(spark, folder), "listing_url")


def correct_spelling_notes(spark: SparkSession, folder: str) -> DataFrame:
    """agent_notes corrected in full against the lexicon."""
    lexicon = read(spark, folder, "lexicon")
    return correct_spelling(sales(spark, folder).select(KEY, "agent_notes"), ["agent_notes"], lexicon)


def split_datetime_sales(spark: SparkSession, folder: str) -> DataFrame:
    return split_datetime(sales(spark, folder).select(KEY, "sale_date"), ["sale_date"])


def shift_positive_sales(spark: SparkSession, folder: str) -> DataFrame:
    return shift_positive(sales(spark, folder).select(KEY, "year_built"), ["year_built"])


def log_transform_sales(spark: SparkSession, folder: str) -> DataFrame:
    return log_transform(sales(spark, folder).select(KEY, "assessed_value"), ["assessed_value"])


def boxcox_lambda_sales(spark: SparkSession, folder: str) -> DataFrame:
    return boxcox_transform(sales(spark, folder).select(KEY, "year_built"), "year_built", lambda_column="boxcox_lambda")


def impute_mean_sales(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["residential_units", "commercial_units", "total_units", "year_built"]
    return impute_mean(sales(spark, folder).select(KEY, *cols), cols)


def _with_clean_areas(df: DataFrame) -> DataFrame:
    return df.withColumns({c: clean_number(F.col(c)) for c in ("land_square_feet", "gross_square_feet")})


#: Columns that may tell a missing label, beside the other labels to fill.
TELLING_COLUMNS = ["borough", "neighborhood", "building_class_category"]


def model_impute_tax_class(spark: SparkSession, folder: str) -> DataFrame:
    """Missing tax_class predicted from the columns that tell it best where it is known."""
    df = sales(spark, folder).select(KEY, "tax_class", "is_condo", "zip_code", *TELLING_COLUMNS)
    return impute_labels(df, ["tax_class"], ["is_condo", "zip_code", *TELLING_COLUMNS]).select(KEY, "tax_class")


def model_impute_gross_area(spark: SparkSession, folder: str) -> DataFrame:
    """Missing gross area predicted by a regression on land area and units for each building class."""
    others = ["residential_units", "commercial_units", "total_units", "year_built", "land_square_feet"]
    df = _with_clean_areas(sales(spark, folder)).select(KEY, "gross_square_feet", "building_class_category", *others)
    return impute_numbers(df, ["gross_square_feet"], others, ["building_class_category"]).select(KEY, "gross_square_feet")


def model_impute_all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap in the labels and numbers of a sale filled by models, in one call."""
    labels = ["tax_class", "zip_code", "is_condo"]
    numbers = ["residential_units", "commercial_units", "total_units", "year_built", "assessed_value", "land_square_feet", "gross_square_feet"]
    df = _with_clean_areas(sales(spark, folder)).select(KEY, *labels, *numbers, *TELLING_COLUMNS)
    return model_impute(df, labels, numbers, TELLING_COLUMNS, ["building_class_category"]).select(KEY, *labels, *numbers)


def encode_high_cardinality_sales(spark: SparkSession, folder: str) -> DataFrame:
    """A code for every parcel_ref and address, however many there are."""
    return encode_categories(sales(spark, folder).select(KEY, "parcel_ref", "address"), ["parcel_ref", "address"])


def unreadable_values_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of prices, areas and dates that give no number or date, and how often each occurs."""
    readers = {c: clean_number for c in ("sale_price", "land_square_feet", "gross_square_feet")}
    return unreadable_values(sales(spark, folder), {**readers, "sale_date": parse_datetime})


def number_rows_sales(spark: SparkSession, folder: str) -> DataFrame:
    keys = [KEY, "received_at", "source_file"]
    return number_rows(sales(spark, folder).select(*keys), keys)


def export_sales_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """CSV chunks of 100 rows in sale order, written by one job and read back."""
    keys = [KEY, "received_at", "source_file"]
    target = fresh_folder(spark, "chunks")
    whole = sales(spark, folder)
    flat = whole.select(*[qcol(f.name) if is_flat(f.dataType) else F.to_json(qcol(f.name)).alias(f.name) for f in whole.schema.fields])
    written = write_chunks(flat, target, keys, 100)
    back = read_written_csv(spark, target, written.drop("chunk").schema)
    return back.select(*keys, "row_number", F.col("chunk").cast("bigint").alias("chunk"))


def auto_clean_urls_sales(spark: SparkSession, folder: str) -> DataFrame:
    df = sales(spark, folder)
    model = UrlCleaner().fit(df)
    strings = [f.name for f in df.schema.fields if is_string(f.dataType)]
    return model.transform(df).select(KEY, *strings)


def _date_columns(df: DataFrame) -> list[str]:
    return flagged_names(detect_datetime_columns(df))


def auto_fill_missing_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens to NULL everywhere; numeric-looking columns to double and mean-filled."""
    return auto_fill_missing(sales(spark, folder), keep=[KEY])


def auto_reduce_skew_sales(spark: SparkSession, folder: str) -> DataFrame:
    df = sales(spark, folder)
    numbers = [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name != KEY]
    model = SkewReducer(columns=numbers).fit(df)
    return model.transform(df).select(KEY, *numbers)


def price_recipe(df: DataFrame):
    """Clean sale_price, fill with the mean, shift to positive and take the log; all frozen."""
    return chain_steps(df, [NumberCastModel({"clean": ["sale_price"]}), MeanImputer(columns=["sale_price"]),
                            ShiftLog(columns=["sale_price"])])


def apply_recipe_drift_next(spark: SparkSession, folder: str) -> DataFrame:
    model = price_recipe(sales(spark, folder))
    return model.transform(read(spark, folder, "property_sales_next")).select(KEY, "sale_price")


def neighborhood_fill_recipe(df: DataFrame):
    """Mean fill of year_built and total_units, codes for neighborhood."""
    return chain_steps(df, [MeanImputer(columns=["year_built", "total_units"]), CategoryEncoder(columns=["neighborhood"])])


def _save_and_reload(spark: SparkSession, model, name: str):
    target = fresh_folder(spark, name)
    save_recipe(model, target)
    return load_recipe(target, spark)


def save_load_recipe_next(spark: SparkSession, folder: str) -> DataFrame:
    model = neighborhood_fill_recipe(sales(spark, folder))
    loaded = _save_and_reload(spark.newSession(), model, "recipe")
    nxt = read(spark, folder, "property_sales_next")
    return loaded.transform(nxt).select(KEY, "year_built", "total_units", "neighborhood_index")


def recipe_report_saved(spark: SparkSession, folder: str) -> DataFrame:
    model = neighborhood_fill_recipe(sales(spark, folder))
    loaded = _save_and_reload(spark, model, "recipe")
    return recipe_report(spark, loaded)


def detect_dirty_numeric_sales(spark: SparkSession, folder: str) -> DataFrame:
    return detect_dirty_numeric(sales(spark, folder), exclude=["sale_date"])


def detect_skewed_columns_sales(spark: SparkSession, folder: str) -> DataFrame:
    return detect_skewed_columns(sales(spark, folder))


def classify_columns_sales(spark: SparkSession, folder: str) -> DataFrame:
    return classify_columns(sales(spark, folder))


def profile_columns_sales(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(sales(spark, folder))


def drop_columns_sales(spark: SparkSession, folder: str) -> DataFrame:
    return drop_columns(sales(spark, folder), ["easement", "record_type"])


def drop_sparse_columns_sales(spark: SparkSession, folder: str) -> DataFrame:
    return drop_sparse_columns(sales(spark, folder), 80.0)


def reorder_columns_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_columns(sales(spark, folder), [KEY, "sale_date", "sale_price", "neighborhood", "borough"])


def write_parquet_sales(spark: SparkSession, folder: str) -> DataFrame:
    target = write_parquet(sales(spark, folder), fresh_folder(spark, "parquet"))
    return spark.read.parquet(target)


def profile_missing_sales(spark: SparkSession, folder: str) -> DataFrame:
    return profile_missing(sales(spark, folder), 30.0)


def detect_url_columns_sales(spark: SparkSession, folder: str) -> DataFrame:
    return detect_url_columns(sales(spark, folder))


def approx_distinct_profile_sales(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_profile(sales(spark, folder))


# In these sales records a bare dash, with or without a currency sign, means "no
# consideration", and an empty area is an unknown one: both are read as missing values,
# so prices and areas become numeric features.
SALES_MISSING_TOKENS = [*DEFAULT_MISSING_TOKENS, "", "-", "$ -", "$-"]


def full_recipe(df: DataFrame):
    return AutoPrepare(keep=[KEY], tokens=SALES_MISSING_TOKENS).fit(df)


def auto_prepare_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: fit the full recipe on property_sales and apply it (lazily, no write)."""
    df = sales(spark, folder)
    return full_recipe(df).transform(df)


def prepare_sales_full(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, fit the full recipe, apply it and write the all-numeric table."""
    df = sales(spark, folder)
    target = write_parquet(full_recipe(df).transform(df), fresh_folder(spark, "prepared"))
    return spark.read.parquet(target)


def profile_columns_next(spark: SparkSession, folder: str) -> DataFrame:
    """Every verdict of every column of the later batch, to compare with property_sales."""
    return profile_columns(read(spark, folder, "property_sales_next"))


def recipe_report_sales(spark: SparkSession, folder: str) -> DataFrame:
    return recipe_report(spark, full_recipe(sales(spark, folder)))


def apply_saved_recipe_next(spark: SparkSession, folder: str) -> DataFrame:
    """Full recipe fitted on property_sales, saved, loaded in a new session, applied to the next batch."""
    model = full_recipe(sales(spark, folder))
    fresh = spark.newSession()
    loaded = _save_and_reload(fresh, model, "full-recipe")
    return loaded.transform(read(fresh, folder, "property_sales_next"))


def stepwise_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One treatment at a time, each fitted on the previous output, with CSV snapshots
    after the date, fill and skew steps. Returns the final table."""
    df = sales(spark, folder)
    steps = [("sparse", SparseColumnDropper(threshold=30.0)), ("constant", ConstantColumnDropper()),
             ("urls", UrlCleaner()), ("dates", DateSplitter())]
    for name, step in steps:
        before = set(df.columns)
        df = step.fit(df).transform(df)
    date_parts = set(df.columns) - before
    df = _written(df, "dates")
    write_csv(_flat(df), fresh_folder(spark, "after-dates"))
    features = [c for c in df.columns if c != KEY and c not in date_parts]
    df = chain_steps(df, [MissingTokens(columns=features), NumberCaster(columns=features),
                          MeanImputer(columns=features)]).transform(df)
    df = _written(df, "fill")
    write_csv(_flat(df), fresh_folder(spark, "after-fill"))
    numbers = [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name != KEY and f.name not in date_parts]
    df = _written(SkewReducer(columns=numbers).fit(df).transform(df), "skew")
    write_csv(_flat(df), fresh_folder(spark, "after-skew"))
    return df


def _written(df: DataFrame, name: str) -> DataFrame:
    """The same table, read back from files, so that later steps don't compute it again."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path)


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, so the table can be written as CSV."""
    return df.select(*[F.to_json(qcol(f.name)).alias(f.name) if f.dataType.typeName() in ("array", "struct", "map") else qcol(f.name)
                       for f in df.schema.fields])


def legacy_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Drop columns at least 80% missing and single-valued ones, add normalised dates,
    flag web-address and date columns, and export 100-row CSV chunks in sale order."""
    df = sales(spark, folder)
    keys = [KEY, "received_at", "source_file"]
    df = drop_sparse_columns(df, 80.0, [c for c in df.columns if c not in keys])
    df = ConstantColumnDropper(columns=[c for c in df.columns if c not in keys and df.schema[c].dataType.typeName() != "map"]).fit(df).transform(df)
    dates = [c for c in _date_columns(df) if is_string(df.schema[c].dataType)]
    urls = flagged_names(detect_url_columns(df))
    df = normalize_datetimes(df, dates)
    target = fresh_folder(spark, "legacy-chunks")
    written = write_chunks(_flat(df), target, keys, 100)
    return written.withColumn("url_columns", F.lit(",".join(urls))).withColumn("date_columns", F.lit(",".join(dates)))


# ---------------------------------------------------------------- reference SQL (DuckDB)


_NUMERIC_SALES = [c for c, k in _q.SALES_COLUMNS if k in ("bigint", "int", "decimal")]
_STRING_SALES = [c for c, k in _q.SALES_COLUMNS if k == "string"]

CLEANED_PRICE_AND_AREAS_SQL = (
    f"SELECT sale_id, {_q.clean_number('sale_price')} AS sale_price, {_q.clean_number('land_square_feet')} AS land_square_feet, "
    f"{_q.clean_number('gross_square_feet')} AS gross_square_feet FROM property_sales"
)

WIDENED_INTEGERS_SQL = (
    "SELECT sale_id, CAST(block AS DOUBLE) AS block, CAST(lot AS DOUBLE) AS lot, CAST(residential_units AS DOUBLE) AS residential_units, "
    "CAST(commercial_units AS DOUBLE) AS commercial_units, CAST(total_units AS DOUBLE) AS total_units, "
    "CAST(year_built AS DOUBLE) AS year_built FROM property_sales"
)

LABEL_AND_FEATURES_SQL = (
    f"SELECT sale_id, {_q.plain_number('trim(sale_price)')} AS label, "
    f"[{', '.join(repr(c) for c, _ in _q.SALES_COLUMNS if c not in ('sale_id', 'sale_price'))}] AS feature_columns FROM property_sales"
)

NORMALIZED_PARCEL_AND_ZIP_SQL = (
    f"SELECT sale_id, parcel_ref, {_q.normalized_id('parcel_ref')} AS parcel_ref_new, zip_code, "
    f"{_q.normalized_id('zip_code')} AS zip_code_new FROM property_sales"
)

SHIFTED_YEAR_BUILT_SQL = (
    "WITH m AS (SELECT min(year_built) AS m FROM property_sales) "
    "SELECT sale_id, CAST(year_built AS DOUBLE) + CASE WHEN m <= 0 THEN abs(m) + 0.01 ELSE 0 END AS year_built FROM property_sales, m"
)

LOG_ASSESSED_VALUE_SQL = (
    "SELECT sale_id, CASE WHEN assessed_value > 0 THEN round(ln(CAST(assessed_value AS DOUBLE)), 3) END AS assessed_value FROM property_sales"
)

_BOXCOX_CTES, _BOXCOX_VALUE = _q.boxcox_sql("property_sales", "sale_id", "year_built")
BOXCOX_YEAR_BUILT_SQL = (
    f"WITH {_BOXCOX_CTES} SELECT sale_id, CASE WHEN y > 0 THEN {_BOXCOX_VALUE} END AS year_built, "
    "CAST((SELECT lam FROM best) AS DOUBLE) AS boxcox_lambda FROM ys"
)

MEAN_FILLED_UNITS_SQL = "SELECT sale_id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT avg({c}) FROM property_sales)) AS {c}"
    for c in ("residential_units", "commercial_units", "total_units", "year_built")) + " FROM property_sales"

ROW_NUMBERS_SQL = (
    "SELECT sale_id, received_at, source_file, "
    "row_number() OVER (ORDER BY sale_id, received_at, source_file) AS row_number FROM property_sales"
)

PARCEL_AND_ADDRESS_CODES_SQL = (
    "WITH " + ", ".join(f"{c}_codes AS (SELECT {c}, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS code FROM property_sales "
                        f"WHERE {c} IS NOT NULL GROUP BY {c})" for c in ("parcel_ref", "address"))
    + " SELECT sale_id, " + ", ".join(f"CAST(coalesce({c}_codes.code, (SELECT count(*) FROM {c}_codes)) AS DOUBLE) AS {c}_index" for c in ("parcel_ref", "address"))
    + " FROM property_sales LEFT JOIN parcel_ref_codes USING (parcel_ref) LEFT JOIN address_codes USING (address)"
)

CHUNKED_ROWS_SQL = (
    "SELECT sale_id, received_at, source_file, row_number, (row_number - 1) // 100 AS chunk FROM ("
    + ROW_NUMBERS_SQL + ")"
)

_PRICE_FIT = (
    f"p AS (SELECT {_q.clean_number('sale_price')} AS x FROM property_sales), "
    "st AS (SELECT avg(x) AS mu, min(x) AS m FROM p), "
    "sh AS (SELECT mu, CASE WHEN m <= 0 THEN abs(m) + 0.01 ELSE 0 END AS shift FROM st), "
    "fl AS (SELECT min(coalesce(x, mu) + shift) AS floor FROM p, sh)"
)
PRICE_RECIPE_ON_NEXT_SQL = (
    f"WITH {_PRICE_FIT}, v AS (SELECT sale_id, received_at, coalesce({_q.clean_number('sale_price')}, mu) + shift AS v "
    "FROM property_sales_next, sh) "
    "SELECT sale_id, round(ln(CASE WHEN v <= 0 THEN floor ELSE v END), 3) AS sale_price FROM v, fl"
)
PRICE_RECIPE_ON_NEXT_WITH_ARRIVAL_SQL = (
    f"WITH {_PRICE_FIT}, v AS (SELECT sale_id, received_at, coalesce({_q.clean_number('sale_price')}, mu) + shift AS v "
    "FROM property_sales_next, sh) "
    "SELECT sale_id, round(ln(CASE WHEN v <= 0 THEN floor ELSE v END), 3) AS sale_price, received_at FROM v, fl"
)

NEIGHBORHOOD_RECIPE_ON_NEXT_SQL = (
    "WITH means AS (SELECT avg(year_built) AS my, avg(total_units) AS mt FROM property_sales), "
    "labels AS (SELECT neighborhood, row_number() OVER (ORDER BY count(*) DESC, neighborhood) - 1 AS code "
    "FROM property_sales WHERE neighborhood IS NOT NULL GROUP BY neighborhood), "
    "n AS (SELECT count(*) AS k FROM labels) "
    "SELECT s.sale_id, coalesce(CAST(s.year_built AS DOUBLE), my) AS year_built, "
    "coalesce(CAST(s.total_units AS DOUBLE), mt) AS total_units, CAST(coalesce(l.code, k) AS DOUBLE) AS neighborhood_index "
    "FROM property_sales_next s LEFT JOIN labels l ON s.neighborhood = l.neighborhood, means, n"
)

NEIGHBORHOOD_RECIPE_REPORT_SQL = (
    "SELECT 'year_built' AS column_name, 'numerical' AS role, 'fill_mean' AS action, 'year_built' AS output_column, "
    "avg(year_built) AS fitted_value FROM property_sales UNION ALL "
    "SELECT 'total_units', 'numerical', 'fill_mean', 'total_units', avg(total_units) FROM property_sales UNION ALL "
    "SELECT 'neighborhood', 'categorical', 'encode', 'neighborhood_index', CAST(count(DISTINCT neighborhood) AS DOUBLE) FROM property_sales"
)


def _dirty_numeric_row(c: str, kind: str) -> str:
    present = f"NOT {_q.missing(c, kind)}"
    if kind == "string":
        clean = f"count(*) FILTER ({present} AND {_q.clean_number(c)} IS NOT NULL)"
        flag = "false" if c == "sale_date" else f"(count(*) FILTER ({present}) > 0 AND {clean} > 0.95 * count(*) FILTER ({present}))"
    else:
        clean, flag = f"count(*) FILTER ({present})", "true"
    return (f"SELECT '{c}' AS column_name, count(*) FILTER ({present}) AS nonmissing_count, {clean} AS clean_count, "
            f"{flag} AS flagged FROM property_sales")


DIRTY_NUMERIC_FLAGS_SQL = _q.union([_dirty_numeric_row(c, k) for c, k in _q.SALES_COLUMNS if k in ("bigint", "int", "decimal", "string")])


def _skew_row(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, count(DISTINCT x) AS distinct_count, "
            "CASE WHEN avg(power(x - mu, 2)) > 0 THEN avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness "
            f"FROM (SELECT CAST({c} AS DOUBLE) AS x FROM property_sales WHERE {c} IS NOT NULL) v, "
            f"(SELECT avg(CAST({c} AS DOUBLE)) AS mu FROM property_sales) m")


SKEWED_COLUMN_FLAGS_SQL = (
    "SELECT column_name, distinct_count, skewness, coalesce(distinct_count > 50 AND abs(skewness) > 0.7, false) AS flagged FROM ("
    + _q.union([_skew_row(c) for c in _NUMERIC_SALES]) + ")"
)

URL_COLUMN_FLAGS_SQL = "SELECT column_name, n AS nonmissing_count, u AS url_count, CASE WHEN n > 0 THEN u / n END AS url_share, " \
    "coalesce(n > 0 AND u >= 0.5 * n, false) AS flagged FROM (" + _q.union([
        f"SELECT '{c}' AS column_name, count(*) FILTER (NOT {_q.missing(c, 'string')}) AS n, "
        f"count(*) FILTER (NOT {_q.missing(c, 'string')} AND regexp_matches({c}, '{_q.URL}')) AS u FROM property_sales"
        for c in _STRING_SALES]) + ")"

MISSING_PROFILE_SALES_SQL = "SELECT column_name, missing_count, row_count, 100.0 * missing_count / row_count AS missing_pct, " \
    "(row_count > 0 AND 100 * missing_count >= 30 * row_count) AS flagged FROM (" + _q.union([
        f"SELECT '{c}' AS column_name, count(*) FILTER ({_q.missing(c, k)}) AS missing_count, count(*) AS row_count FROM property_sales"
        for c, k in _q.SALES_COLUMNS]) + ")"

WITHOUT_EASEMENT_AND_RECORD_TYPE_SQL = "SELECT * EXCLUDE (easement, record_type) FROM property_sales"
LISTED_COLUMNS_SQL = "SELECT sale_id, sale_date, sale_price, neighborhood, borough FROM property_sales"
ALL_SALES_SQL = "SELECT * FROM property_sales"
SALES_WITHOUT_NESTED_SQL = "SELECT * EXCLUDE (tags, coords) FROM property_sales"
# At the test scale only easement (always NULL) is at least 80% missing.
WITHOUT_SPARSE_COLUMNS_SQL = "SELECT * EXCLUDE (easement) FROM property_sales"
