"""Jobs over several deliveries of property sales: merging them, features from earlier sales, and recipes that outlive a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.functions import clean_number, normalize_id, parse_datetime, parse_datetime_named
from sparkscrub.jobs import sqltext as _q
from sparkscrub.jobs.sales import KEY, neighborhood_fill_recipe, sales
from sparkscrub.jobs.tables import read
from sparkscrub.operators.columns import drop_columns
from sparkscrub.operators.history import previous_match
from sparkscrub.operators.intake import append_new
from sparkscrub.operators.period_profiles import merge_profiles, period_profiles, read_profiles
from sparkscrub.operators.value_shares import distribution_shift, feature_importance
from sparkscrub.operators.versions import latest_versions
from sparkscrub.plans import AutoPrepare, NestedFeatures, chain_steps, drift_report, fitted_values, load_recipe, refresh_recipe, save_recipe
from sparkscrub.session import fresh_folder


def later_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "property_sales_next")


def all_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales(spark, folder).unionByName(later_sales(spark, folder))


def typed_sales(df: DataFrame) -> DataFrame:
    """Sales with prices, areas and dates read from their texts and a parcel key that spelling variants share."""
    return df.select(
        KEY, normalize_id(F.col("parcel_ref")).alias("parcel_key"), "building_class_category",
        *[clean_number(F.col(c)).alias(c) for c in ("land_square_feet", "gross_square_feet", "sale_price")],
        parse_datetime_named("sale_date").alias("sale_date"), "received_at", "source_file")


def build_sales_master(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every sale of both deliveries, and how many versions there were."""
    return latest_versions(typed_sales(all_sales(spark, folder)), [KEY], ["received_at", "source_file"], "version_count")


def previous_area_price_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The last price known in its area when each sale arrived."""
    price = clean_number(F.col("sale_price"))
    df = all_sales(spark, folder).select(KEY, "received_at", F.lower(F.trim("neighborhood")).alias("area"), F.when(price > 0, price).alias("price"))
    return previous_match(df, "area", "received_at", KEY, "price").select(
        KEY, "received_at", F.col("previous_value").alias("previous_price"), F.col("previous_at").alias("previous_received_at"))


def refresh_saved_recipe_next(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of a saved recipe before and after the later delivery was merged into it."""
    location = save_recipe(neighborhood_fill_recipe(sales(spark, folder)), fresh_folder(spark, "recipe"))
    saved = load_recipe(location, spark)
    updated = save_recipe(refresh_recipe(saved, later_sales(spark, folder)), fresh_folder(spark, "refreshed-recipe"))
    before = fitted_values(spark, saved).withColumnRenamed("value", "saved_value")
    after = fitted_values(spark, load_recipe(updated, spark)).withColumnRenamed("value", "updated_value")
    return after.join(before, ["column_name", "label"], "left").select("column_name", "label", "saved_value", "updated_value")


def prepare_sales_recipe_drift_next(spark: SparkSession, folder: str) -> DataFrame:
    """How far the later delivery falls outside the labels and numbers that the full recipe was fitted on."""
    return drift_report(AutoPrepare(keep=[KEY]).fit(sales(spark, folder)), later_sales(spark, folder))


def nested_features_next(spark: SparkSession, folder: str) -> DataFrame:
    """Places and tags of the later delivery as numbers, by a saved recipe that knows only the first."""
    location = save_recipe(chain_steps(sales(spark, folder), [NestedFeatures()]), fresh_folder(spark, "nested-recipe"))
    return load_recipe(location, spark).transform(later_sales(spark, folder)).select(
        KEY, "coords_lat", "coords_lon", F.col("tags_flags").alias("tag_flags"), F.col("tags_unseen").alias("unseen_tags"))


def rollup_profile_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of each month's arrivals, stored as sketches, and of years and the whole table, merged from those."""
    df = sales(spark, folder)
    columns = [c for c in df.columns if c not in ("tags", "coords")]
    numbers = {c: clean_number(F.col(c)) for c in ("sale_price", "land_square_feet", "gross_square_feet")}
    location = fresh_folder(spark, "month-profiles")
    period_profiles(df, F.date_format("received_at", "yyyy-MM"), columns, numbers).write.partitionBy("period").parquet(location)
    months = spark.read.option("recursiveFileLookup", False).parquet(location).withColumn("period", F.col("period").cast("string"))
    years = merge_profiles(months, F.substring("period", 1, 4))
    return read_profiles(months.unionByName(years).unionByName(merge_profiles(years, F.lit("all"))))


NUMBERS_AS_TEXT = {c: clean_number for c in ("sale_price", "land_square_feet", "gross_square_feet")}


def distribution_shift_next(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column of the later delivery has moved from the first, to tell whether a saved recipe still fits."""
    old = sales(spark, folder)
    columns = [c for c in old.columns if c not in (KEY, "sale_date", "received_at", "source_file", "tags", "coords")]
    return distribution_shift(old, later_sales(spark, folder), columns, NUMBERS_AS_TEXT)


def select_features_next(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the first delivery help to predict prices of the later one; the others are left out of a written copy."""
    old = sales(spark, folder)
    price = clean_number(F.col("sale_price"))
    columns = [c for c in old.columns if c not in (KEY, "sale_price", "tags", "coords")]
    found = feature_importance(old, later_sales(spark, folder), F.when(price > 0, F.ln(price)), columns, NUMBERS_AS_TEXT | {"sale_date": parse_datetime})
    location = fresh_folder(spark, "feature-importance")
    found.write.parquet(location)
    found = spark.read.parquet(location)
    drop_columns(old, [r["column_name"] for r in found.where("not important").collect()]).write.parquet(fresh_folder(spark, "selected-features"))
    return found


def take_in(delivery: DataFrame, recipe: str, prepared: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Prepare a delivery with a saved recipe and append it once: sales with a readable price to ``prepared``, others to ``quarantine``.

    Only the latest version of each sale is taken. Returns both tables as they stand afterwards.
    """
    version = ["received_at", "source_file"]
    price = clean_number(F.col("sale_price"))
    ready = load_recipe(recipe, delivery.sparkSession).transform(delivery.withColumn("label", price))
    ready = latest_versions(ready.select(KEY, F.col("label").isNotNull().alias("accepted"), "label", "year_built", "total_units", "neighborhood_index", *version),
                            [KEY], version)
    return append_new(ready.where("accepted"), prepared, [KEY, *version]), append_new(ready.where("not accepted"), quarantine, [KEY, *version])


def take_in_sales_next(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale of the later delivery as it was taken in by a recipe saved after the first one."""
    recipe = save_recipe(neighborhood_fill_recipe(sales(spark, folder)), fresh_folder(spark, "recipe"))
    accepted, others = take_in(later_sales(spark, folder), recipe, fresh_folder(spark, "prepared-sales"), fresh_folder(spark, "quarantined-sales"))
    return accepted.unionByName(others)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BOTH = "(SELECT * FROM property_sales UNION ALL BY NAME SELECT * FROM property_sales_next)"

PREVIOUS_AREA_PRICE_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS i, sale_id, received_at, lower(trim(neighborhood, ' ')) AS area, {_q.clean_number('sale_price')} AS price FROM {_BOTH}),
m AS (SELECT s.i, max({{'t': p.received_at, 'id': p.sale_id, 'price': p.price}}) AS p
      FROM s JOIN s p ON s.area = p.area AND p.price > 0 AND p.sale_id <> s.sale_id AND p.received_at < s.received_at GROUP BY s.i)
SELECT sale_id, received_at, p.price AS previous_price, p.t AS previous_received_at FROM s LEFT JOIN m USING (i)
"""

REFRESHED_RECIPE_SQL = f"""
WITH old AS (SELECT neighborhood AS label, row_number() OVER (ORDER BY count(*) DESC, neighborhood) - 1 AS code
             FROM property_sales WHERE neighborhood IS NOT NULL GROUP BY neighborhood),
new AS (SELECT neighborhood AS label, (SELECT count(*) FROM old) + row_number() OVER (ORDER BY count(*) DESC, neighborhood) - 1 AS code
        FROM property_sales_next WHERE neighborhood NOT IN (SELECT label FROM old) GROUP BY neighborhood)
SELECT 'year_built' AS column_name, '' AS label, (SELECT avg(year_built) FROM property_sales) AS saved_value, avg(year_built) AS updated_value FROM {_BOTH}
UNION ALL SELECT 'total_units', '', (SELECT avg(total_units) FROM property_sales), avg(total_units) FROM {_BOTH}
UNION ALL SELECT 'neighborhood', label, code, code FROM old
UNION ALL SELECT 'neighborhood', label, NULL, code FROM new
"""

NESTED_FEATURES_SQL = """
WITH f AS (SELECT avg(coords.lat) FILTER (NOT isnan(coords.lat)) AS lat, avg(coords.lon) FILTER (NOT isnan(coords.lon)) AS lon FROM property_sales),
t AS (SELECT coalesce(list(DISTINCT tag ORDER BY tag), []) AS known FROM (SELECT unnest(tags) AS tag FROM property_sales) WHERE tag IS NOT NULL)
SELECT sale_id, CASE WHEN coords.lat IS NULL OR isnan(coords.lat) THEN f.lat ELSE coords.lat END AS coords_lat,
       CASE WHEN coords.lon IS NULL OR isnan(coords.lon) THEN f.lon ELSE coords.lon END AS coords_lon,
       list_transform(known, lambda x: CAST(coalesce(list_contains(tags, x), false) AS INT)) AS tag_flags,
       CAST(coalesce(len(list_filter(list_distinct(tags), lambda x: NOT list_contains(known, x))), 0) AS INT) AS unseen_tags
FROM property_sales_next, f, t
"""
