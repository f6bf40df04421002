"""Every corpus job and the pipeline over the odd tables: nulls, repeated rows, empty and long texts."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkscrub.llm import jobs
from sparkscrub.llm.guess_cost import DATE, KEYS, YEARS, DAYS, WALK_TURNS, character_cost, guess_cost, step
from sparkscrub.llm.secrets import find_secrets, secret_spans
from tests.conftest import data_dir
from math import inf, log10

PER_DOCUMENT = [jobs.statistical_outliers, jobs.documents_taken_by_mix, jobs.documents_in_shards, jobs.overlapping_documents,
                jobs.document_token_counts, jobs.encoded_documents, jobs.document_toxicity, jobs.equal_documents]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_every_document_has_its_row(spark, job):
    got = sorted(r[0] for r in job(spark, data_dir("odd")).select("doc_id").collect())
    assert got == sorted(r[0] for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id").collect())


def test_every_vector_has_its_row(spark):
    assert jobs.near_equal_embeddings(spark, data_dir("odd")).count() == spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").count()


def test_collocations_are_ranked(spark):
    rows = jobs.document_collocations(spark, data_dir("odd")).collect()
    assert rows and all(r["a"] <= min(r["l"], r["r"]) and r["score"] == 1000 * r["a"] * r["n"] // (r["l"] * r["r"]) for r in rows)


def plain_spans(text):
    """Known shapes of secrets, found by patterns of their own."""
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 12:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets_of_documents_equal_plain_patterns(spark):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    total = 0
    for row in jobs.secret_spans_of_documents(spark, data_dir("odd")).collect():
        want = plain_spans(texts[row["doc_id"]])
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(k == kind for k, *_ in want) for kind in ("assign", "access", "hex"))
        assert row["base_sha256"] == sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()
        assert len(row["assign_log10_guesses"]) == row["n_assign"]
        total += len(want)
    assert total


def cheapest(value, ranks):
    """Guess cost by trying every way to cut a value into parts."""
    def part(text, start):
        costs = [character_cost(text) if len(text) == 1 else inf]
        extra = log10(2) if start else 0
        if len(text) > 1 and text.lower() in ranks:
            costs.append(extra + log10(ranks[text.lower()]) + (log10(2) if text != text.lower() else 0))
        if DATE.fullmatch(text):
            costs.append(extra + log10(YEARS * (DAYS if len(text) > 4 else 1)))
        for size in range(1, len(text) // 2 + 1):
            if text == text[:size] * (len(text) // size):
                costs.append(extra + sum(map(character_cost, text[:size])) + log10(len(text) // size))
        moves = [step(a, b) for a, b in zip(text.lower(), text.lower()[1:])]
        if len(text) > 2 and None not in moves:
            costs.append(extra + log10(len(KEYS) * len(text)) + log10(WALK_TURNS) * (1 + sum(a != b for a, b in zip(moves, moves[1:]))))
        return min(costs)

    def rest(start):
        return min((part(value[start:end], start) + rest(end) for end in range(start + 1, len(value) + 1)), default=0.0)
    return rest(0)


def test_guess_cost_is_near_the_cheapest_way_to_cut_a_value():
    rng, ranks = Random(3), {"pass": 3, "word": 7, "password": 1, "ab": 50}
    exact = 0
    for _ in range(150):
        value = "".join(rng.choices(["pass", "Word", "ab", "qwe", "2019", "12", "a", "é", "z-"], k=4))[:11]
        least, got = cheapest(value, ranks), guess_cost(value, ranks)
        assert got >= least - 1e-9  # only the longest walk and repeat from each place are tried
        exact += got < least + 1e-9
    assert exact > 135


def test_very_long_values_and_many_overlapping_ones_take_linear_time():
    # Made-up credentials.
    assert [s[:3] for s in secret_spans("login=" + "qw" * 100_000, {}, 8.0)] == []  # one repeat, so easy to guess
    assert len(secret_spans("login=é" * 20_000, {}, 8.0)) == 19_999


def test_secrets_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string, kind string, spans int")
    assert find_secrets(docs, {}).count() == 0


def test_pipeline_over_odd_tables(spark):
    out = corpus_pipeline.run(spark, data_dir("odd"))
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    assert 0 < out.select("doc_id").distinct().count() <= docs.count()
    assert out.where(F.col("ids").isNull()).count() == 0
