"""Each job whose result SQL can state, compared with its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from sparkscrub.jobs import deliveries, sales, stops, survey
from tests.conftest import data_dir
from tests.frames import assert_same_rows

CASES = {
    "cast_numeric_strings_stops": (stops.cast_numeric_strings_stops, stops.PLAIN_NUMBERS_SQL),
    "clean_numeric_sales": (sales.clean_numeric_sales, sales.CLEANED_PRICE_AND_AREAS_SQL),
    "widen_integers_sales": (sales.widen_integers_sales, sales.WIDENED_INTEGERS_SQL),
    "prepare_label_sales": (sales.prepare_label_sales, sales.LABEL_AND_FEATURES_SQL),
    "normalize_ids_stops": (stops.normalize_ids_stops, stops.NORMALIZED_OFFICER_SQL),
    "normalize_ids_sales": (sales.normalize_ids_sales, sales.NORMALIZED_PARCEL_AND_ZIP_SQL),
    "normalize_text_survey": (survey.normalize_text_survey, survey.NORMALIZED_ANSWERS_SQL),
    "squeeze_repeats_survey": (survey.squeeze_repeats_survey, survey.SQUEEZED_ANSWERS_SQL),
    "split_timestamps_stops": (stops.split_timestamps_stops, stops.ARRIVAL_PARTS_SQL),
    "shift_positive_sales": (sales.shift_positive_sales, sales.SHIFTED_YEAR_BUILT_SQL),
    "log_transform_sales": (sales.log_transform_sales, sales.LOG_ASSESSED_VALUE_SQL),
    "boxcox_lambda_sales": (sales.boxcox_lambda_sales, sales.BOXCOX_YEAR_BUILT_SQL),
    "reduce_skew_stops": (stops.reduce_skew_stops, stops.DESKEWED_LATITUDE_SQL),
    "impute_mean_sales": (sales.impute_mean_sales, sales.MEAN_FILLED_UNITS_SQL),
    "encode_categories_stops": (stops.encode_categories_stops, stops.FREQUENCY_CODES_SQL),
    "impute_categories_stops": (stops.impute_categories_stops, stops.MODE_FILLED_SQL),
    "number_rows_sales": (sales.number_rows_sales, sales.ROW_NUMBERS_SQL),
    "chain_steps_stops": (stops.chain_steps_stops, stops.CHAINED_COLOR_SQL),
    "apply_recipe_drift_next": (sales.apply_recipe_drift_next, sales.PRICE_RECIPE_ON_NEXT_SQL),
    "save_load_recipe_next": (sales.save_load_recipe_next, sales.NEIGHBORHOOD_RECIPE_ON_NEXT_SQL),
    "recipe_report_saved": (sales.recipe_report_saved, sales.NEIGHBORHOOD_RECIPE_REPORT_SQL),
    "detect_dirty_numeric_sales": (sales.detect_dirty_numeric_sales, sales.DIRTY_NUMERIC_FLAGS_SQL),
    "detect_skewed_columns_sales": (sales.detect_skewed_columns_sales, sales.SKEWED_COLUMN_FLAGS_SQL),
    "drop_columns_sales": (sales.drop_columns_sales, sales.WITHOUT_EASEMENT_AND_RECORD_TYPE_SQL),
    "reorder_columns_sales": (sales.reorder_columns_sales, sales.LISTED_COLUMNS_SQL),
    "normalize_missing_stops": (stops.normalize_missing_stops, stops.NULLED_TOKENS_SQL),
    "head_sample_stops": (stops.head_sample_stops, stops.FIRST_500_STOPS_SQL),
    "read_parquet_stops": (stops.read_parquet_stops, stops.ALL_STOPS_SQL),
    "read_table_uri": (survey.read_table_uri, survey.ALL_SURVEY_SQL),
    "write_csv_stops": (stops.write_csv_stops, stops.ALL_STOPS_SQL),
    "write_parquet_sales": (sales.write_parquet_sales, sales.ALL_SALES_SQL),
    "profile_missing_sales": (sales.profile_missing_sales, sales.MISSING_PROFILE_SALES_SQL),
    "profile_constant_stops": (stops.profile_constant_stops, stops.DISTINCT_COUNTS_SQL),
    "detect_url_columns_sales": (sales.detect_url_columns_sales, sales.URL_COLUMN_FLAGS_SQL),
    "detect_numeric_strings_stops": (stops.detect_numeric_strings_stops, stops.NUMERIC_TEXT_FLAGS_SQL),
    "detect_numeric_strings_head": (stops.detect_numeric_strings_head, stops.NUMERIC_TEXT_FLAGS_FIRST_500_SQL),
    "id_variant_groups_stops": (stops.id_variant_groups_stops, stops.OFFICER_VARIANTS_SQL),
    "encode_high_cardinality_sales": (sales.encode_high_cardinality_sales, sales.PARCEL_AND_ADDRESS_CODES_SQL),
    "previous_area_price_sales": (deliveries.previous_area_price_sales, deliveries.PREVIOUS_AREA_PRICE_SQL),
    "refresh_saved_recipe_next": (deliveries.refresh_saved_recipe_next, deliveries.REFRESHED_RECIPE_SQL),
    "nested_features_next": (deliveries.nested_features_next, deliveries.NESTED_FEATURES_SQL),
    "recent_officer_fines_stops": (stops.recent_officer_fines_stops, stops.RECENT_OFFICER_FINES_SQL),
    "export_sales_chunks": (sales.export_sales_chunks, sales.CHUNKED_ROWS_SQL),
}

# Their SQL names the columns dropped at the sf0.01 scale.
MID_SCALE_ONLY = {
    "drop_sparse_columns_sales": (sales.drop_sparse_columns_sales, sales.WITHOUT_SPARSE_COLUMNS_SQL),
    "drop_constant_columns_stops": (stops.drop_constant_columns_stops, stops.WITHOUT_CONSTANT_COLUMNS_SQL),
    "drop_useless_columns_stops": (stops.drop_useless_columns_stops, stops.WITHOUT_USELESS_COLUMNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_small(spark, duck_small, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir("sf0.001")), duck_small.execute(sql))


@pytest.mark.parametrize("name", sorted(MID_SCALE_ONLY))
def test_job_matches_sql_mid(spark, duck_mid, name):
    job, sql = MID_SCALE_ONLY[name]
    assert_same_rows(job(spark, data_dir("sf0.01")), duck_mid.execute(sql))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_stays_in_the_jvm(spark, name):
    job, _ = CASES[name]
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
