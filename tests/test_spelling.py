"""Spelling correction compared with a brute-force corrector on small inputs."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from sparkscrub.operators import spelling
from sparkscrub.operators.spelling import correct_spelling, corrections_by_text, learn_dictionary
from tests.conftest import data_dir


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_force(text, words):
    if text is None:
        return None
    t = re.sub(r"[^a-z0-9]", " ", text.lower().strip(" "))
    t = re.sub(r"([a-z])\1{2,}", r"\1\1", t)
    out = []
    for tok in t.split(" "):
        if re.fullmatch(r"[a-z]{3,}", tok) and tok not in words:
            best = min(((levenshtein(tok, w), -f, w) for w, f in words.items()), default=None)
            if best is not None and best[0] <= 2:
                tok = best[2]
        out.append(tok)
    return " ".join(out)


def test_matches_brute_force_on_survey(spark):
    folder = data_dir("sf0.001")
    survey = spark.read.parquet(os.path.join(folder, "survey_text.parquet")).select("entry_id", "col1", "col2")
    lexicon = spark.read.parquet(os.path.join(folder, "lexicon.parquet"))
    words = {r.word: r.freq for r in lexicon.collect()}
    got = {r.entry_id: (r.col1, r.col2) for r in correct_spelling(survey, ["col1", "col2"], lexicon).collect()}
    for r in survey.collect():
        assert got[r.entry_id] == (brute_force(r.col1, words), brute_force(r.col2, words)), r.entry_id


def test_planted_typos_with_part_names(spark):
    part = spark.read.parquet(os.path.join(data_dir("sf0.001"), "part.parquet"))
    dictionary = learn_dictionary(part, "p_name", 0.0)
    # Made-up notes for the test: one with two typos, one unknown word, digits and a NULL.
    notes = spark.createDataFrame([(1, "smalll widgt"), (2, "qwxyz"), (3, "42"), (4, None)], "id int, t string")
    got = {r.id: r.t for r in correct_spelling(notes, ["t"], dictionary).collect()}
    words = {r.word for r in dictionary.collect()}
    if {"small", "widget"} <= words:
        assert got[1] == "small widget"
    assert got[2] == "qwxyz" and got[3] == "42" and got[4] is None


def test_learned_dictionary_threshold(spark):
    df = spark.createDataFrame([("ford",)] * 60 + [("frod",)] * 1 + [("toyota",)] * 39, "make string")
    words = {r.word for r in learn_dictionary(df, "make", 0.02).collect()}
    assert words == {"ford", "toyota"}
    fixed = correct_spelling(df.withColumn("id", F.monotonically_increasing_id()), ["make"], learn_dictionary(df, "make", 0.02))
    assert {r.make for r in fixed.collect()} == {"ford", "toyota"}


def test_spelling_recipe_saves_and_applies_without_a_job(spark):
    import tempfile

    from sparkscrub.plans import SpellingCorrector, chain_steps, load_recipe, save_recipe
    from tests.test_recipes import jobs_started

    folder = data_dir("sf0.001")
    survey = spark.read.parquet(os.path.join(folder, "survey_text.parquet")).select("entry_id", "col1", "col2")
    lexicon = spark.read.parquet(os.path.join(folder, "lexicon.parquet"))
    model = chain_steps(survey, [SpellingCorrector(lexicon, columns=["col1", "col2"])])
    assert jobs_started(spark, lambda: model.transform(survey)) == 0
    location = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "recipe")
    save_recipe(model, location)
    loaded = load_recipe(location)
    direct = correct_spelling(survey, ["col1", "col2"], lexicon)
    assert sorted(map(tuple, loaded.transform(survey).collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_dictionary_words_are_dropped_before_the_shuffle(spark):
    lexicon = spark.read.parquet(os.path.join(data_dir("sf0.001"), "lexicon.parquet"))
    texts = spark.createDataFrame([("a small text",)], "text string")
    plan = corrections_by_text(texts, lexicon)._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(token" in line)
    assert "LeftAnti" in plan[shuffled + 1]


def test_odd_rows_and_dictionaries(spark):
    # Made-up rows for the test: repeated ids and texts, texts without letters, no text, and a dictionary with a null and a repeated word.
    rows = [(1, "smal widget"), (1, "smal widget"), (None, "smal widget"), (2, ""), (3, " "), (4, None), (None, None), (5, "small  smal 42"), (6, "qwxyzq")]
    dictionary = spark.createDataFrame([("small", 3), ("small", 3), ("widget", 2), (None, 9)], "word string, freq long")
    got = correct_spelling(spark.createDataFrame(rows, "id int, t string"), ["t"], dictionary).collect()
    words = {"small": 3, "widget": 2}
    assert sorted(map(tuple, got), key=repr) == sorted([(i, brute_force(t, words)) for i, t in rows], key=repr)


def test_texts_that_share_a_key_keep_their_own_corrections(spark, monkeypatch):
    monkeypatch.setattr(spelling, "text_key", lambda text: F.lit(1).cast("long"))
    dictionary = spark.createDataFrame([("small", 3), ("widget", 2)], "word string, freq long")
    # Made-up notes for the test, with typos.
    rows = [(1, "smal widget"), (2, "widgte smal"), (3, "small qwxyzq"), (4, None)]
    got = correct_spelling(spark.createDataFrame(rows, "id int, t string"), ["t"], dictionary).collect()
    assert sorted(map(tuple, got)) == [(1, "small widget"), (2, "widget small"), (3, "small qwxyzq"), (4, None)]
