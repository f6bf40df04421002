"""Jobs over ``survey_text``, ``lexicon`` and ``date_texts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkscrub.jobs import sqltext as _q
from sparkscrub.jobs.tables import read, table_path
from sparkscrub.operators import normalize_datetimes, normalize_text_columns, squeeze_repeat_columns
from sparkscrub.operators.spelling import correct_spelling
from sparkscrub.sources import read_table


def normalize_text_survey(spark: SparkSession, folder: str) -> DataFrame:
    df = read(spark, folder, "survey_text").select("entry_id", "col1", "col2")
    return normalize_text_columns(df, ["col1", "col2"])


def squeeze_repeats_survey(spark: SparkSession, folder: str) -> DataFrame:
    return squeeze_repeat_columns(read(spark, folder, "survey_text").select("entry_id", "col2"), ["col2"])


def spell_fix_survey(spark: SparkSession, folder: str) -> DataFrame:
    """col1 and col2 normalised and corrected against the lexicon."""
    df = read(spark, folder, "survey_text").select("entry_id", "col1", "col2")
    return correct_spelling(df, ["col1", "col2"], read(spark, folder, "lexicon"))


def read_table_uri(spark: SparkSession, folder: str) -> DataFrame:
    """The same table read by plain path and by file:// URI; the rows must agree."""
    import os

    path = table_path(folder, "survey_text")
    plain = read_table(spark, path, "parquet")
    uri = read_table(spark, "file://" + os.path.abspath(path), "PARQUET")
    if plain.schema != uri.schema:
        raise ValueError("reads by path and by URI disagree on the schema")
    return uri


def normalize_datetimes_texts(spark: SparkSession, folder: str) -> DataFrame:
    df = read(spark, folder, "date_texts").select("text_id", "dates")
    return normalize_datetimes(df, ["dates"])


# ---------------------------------------------------------------- reference SQL (DuckDB)


NORMALIZED_ANSWERS_SQL = (
    f"SELECT entry_id, {_q.normalized_text('col1')} AS col1, {_q.normalized_text('col2')} AS col2 FROM survey_text"
)
SQUEEZED_ANSWERS_SQL = f"SELECT entry_id, {_q.squeeze('col2')} AS col2 FROM survey_text"
ALL_SURVEY_SQL = "SELECT * FROM survey_text"
