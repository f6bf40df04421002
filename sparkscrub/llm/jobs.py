"""Ready-made jobs over the corpus tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkscrub.jobs.tables import read
from sparkscrub.llm.binary_codes import similar_vectors
from sparkscrub.llm.collocations import collocations
from sparkscrub.llm.digest_runs import exact_groups
from sparkscrub.llm.fair_mix import fair_mix, times_taken
from sparkscrub.llm.jaccard_join import jaccard_join
from sparkscrub.llm.piece_model import read_model
from sparkscrub.llm.piece_spans import encode_spans
from sparkscrub.llm.secrets import SHAPES, common_words, find_secrets
from sparkscrub.llm.slot_shards import shard_records
from sparkscrub.llm.text_outliers import reject_outliers
from sparkscrub.llm.token_counts import count_tokens
from sparkscrub.llm.toxicity import score_toxicity, train_severity
from sparkscrub.session import fresh_folder


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and survivor of every vector, by cosine 0.93 among equal labels."""
    return similar_vectors(read(spark, folder, "embeddings"))


def statistical_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it is kept beside its language and source."""
    return reject_outliers(read(spark, folder, "documents"))


def secret_spans_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, and how hard its assigned values are to guess.

    The words to guess with come from the documents themselves.
    """
    docs = read(spark, folder, "documents")
    found = find_secrets(docs, common_words(docs))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in SHAPES],
                        F.sha2(listed(of_kinds(*SHAPES)), 256).alias("base_sha256"), listed("spans").alias("spans"),
                        F.transform(of_kinds("assign"), lambda s: s["log10_guesses"]).alias("assign_log10_guesses"))


def documents_taken_by_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    sources, rows = fair_mix(read(spark, folder, "documents"))
    return (rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken()).alias("taken")))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every document, for 40 shards of near equal bytes."""
    docs = read(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    sharded = shard_records(records, fresh_folder(spark, "slot-map"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                          F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard_join(read(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read(spark, folder, "documents"), read_model())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of what they decode to."""
    encoded = encode_spans(read(spark, folder, "documents"), read_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, by a model fitted on the labelled ones."""
    docs = read(spark, folder, "documents")
    return score_toxicity(docs, train_severity(docs, read(spark, folder, "labels")))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each stays."""
    return exact_groups(read(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that are far more frequent than their parts suggest."""
    return collocations(read(spark, folder, "documents"))
