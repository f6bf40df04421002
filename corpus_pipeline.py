"""From raw documents to encoded training text, in stages that are written out one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.jobs.tables import read
from sparkscrub.llm.fair_mix import mixed_documents
from sparkscrub.llm.groups import settle
from sparkscrub.llm.jaccard_join import jaccard_join
from sparkscrub.llm.piece_model import read_model
from sparkscrub.llm.piece_spans import encode_spans
from sparkscrub.llm.secrets import common_words, mask_secrets
from sparkscrub.llm.toxicity import remove_toxic, train_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that the severity model, fitted on the labelled ones, finds toxic."""
    return remove_toxic(docs, train_severity(docs, read(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group linked by 80% of their five-word shingles."""
    groups = jaccard_join(docs, words=5, percent=80)
    copies = settle(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = mask_secrets(docs, common_words(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for; repeats are repeated rows."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the bytes that each piece covers."""
    return encode_spans(docs, read_model()).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each starts from the files that the one before wrote."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
