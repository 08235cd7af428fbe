"""Corpus jobs over stored tables: each takes a Spark session and a data folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import (
    ann,
    byte_bpe,
    centroids,
    embedding_dedup,
    host_reputation,
    language_id,
    mixing,
    ngram_lm,
    personal_data,
    quality_rules,
    simhash,
    toxicity,
)
from .folds import in_fold


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    documents = read(spark, folder, "documents")
    found = documents.select("doc_id", personal_data.personal_data(F.col("text"), personal_data.train(documents)).alias("all"))
    base = F.filter("all", lambda s: s["base"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"),
                        (F.size("all") - F.size(base)).alias("n_added"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to fixed weights takes."""
    documents = read(spark, folder, "documents")
    sizes = materialize(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix(sizes).select("doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 3, 1)
    dictionaries = language_id.language_dictionaries(documents.where(~held_out))
    margins = language_id.usual_margins(documents.where(~held_out), dictionaries)
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), dictionaries, margins).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    vocabulary = byte_bpe.read_vocabulary()
    encoded = byte_bpe.encode_texts(read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document it reaches over close fingerprints."""
    documents = read(spark, folder, "documents")
    prints = materialize(documents.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    grouped = simhash.duplicate_groups(prints)
    return grouped.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    labels = read(spark, folder, "labels").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(toxicity.labelled_sample(documents.select("doc_id", "text"), labels))
    score = toxicity.toxicity(F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a model of four fifths of them."""
    held_out = in_fold("doc_id", 5, 1)
    documents = read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return ngram_lm.score_texts(documents, ~F.col("held_out"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page, by rules and by the reputation of its host.

    The number in a page's address is the document made from it; a page is bad if that document's
    label calls it toxic or of low quality.
    """
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")).alias("bad"))
    document = F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/]*/?[^/]*$', 1) as bigint)")
    pages = read(spark, folder, "pages").select("page_id", "url", document.alias("doc_id")).join(labels, "doc_id", "left")
    judged = host_reputation.judge(pages, allow=("example.net/en/", "org/fr/"), block=("net/", "example.com/de/"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share", "lower_bound")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and survivor of every embedding among near duplicates of the same label."""
    found = embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read(spark, folder, "embeddings")
    return ann.nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and centroid digest of every embedding, after three rounds around 16 centroids."""
    found = centroids.clusters(read(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge(read(spark, folder, "documents"), ["doc_id"])
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", F.size("removed_lines").alias("n_removed_lines"))
