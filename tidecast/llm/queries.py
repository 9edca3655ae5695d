"""Corpus jobs over the tables of one folder, each returning counts, digests or ids of what its operator made."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.centroids import cluster_vectors
from tidecast.llm.importance import resample_towards
from tidecast.llm.licenses import scan_licenses
from tidecast.llm.lines import drop_recurring_lines
from tidecast.llm.merge_dropout import encode_documents
from tidecast.llm.near_duplicates import near_duplicate_classes
from tidecast.llm.packing import pack
from tidecast.llm.passages import drop_repeated_passages
from tidecast.llm.personal_data import find_personal_data, learn_tagger
from tidecast.llm.quality import judge_quality
from tidecast.llm.similar_texts import similar_text_components
from tidecast.llm.storage import shared_folder
from tidecast.llm.training_order import write_training_order
from tidecast.llm.vectors import nearest_vectors


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def _text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Each document's measures and whether it passes the thresholds learnt for its language and source."""
    return judge_quality(_documents(spark, location))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Each document's near-duplicate class."""
    return near_duplicate_classes(_documents(spark, location))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Counts of each document's personal data, and where it stands."""
    docs = _documents(spark, location)
    found = find_personal_data(docs, learn_tagger(docs))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    return pack(_documents(spark, location), tokenizer_file("word_bpe_49k.json"))


def line_deduplication(spark: SparkSession, location: str) -> DataFrame:
    """How many lines each document loses because they recur elsewhere, and a digest of the rest."""
    cleaned = drop_recurring_lines(_documents(spark, location).select("doc_id", "text"), counts=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", _text_digest(F.col("text")).alias("kept_sha256"))


def license_statements(spark: SparkSession, location: str) -> DataFrame:
    """Licence statements of each document."""
    return scan_licenses(_documents(spark, location)).drop("places")


def passage_deduplication(spark: SparkSession, location: str) -> DataFrame:
    """How many words each document loses to earlier passages, and a digest of the rest."""
    cut = drop_repeated_passages(_documents(spark, location).select("doc_id", "text"), counts=True)
    return cut.select("doc_id", "n_words", "n_removed", _text_digest(F.col("text")).alias("kept_sha256"))


def training_slots(spark: SparkSession, location: str) -> DataFrame:
    """The slot, shard and byte offset of every packed sequence, written to the shared folder in training order."""
    return write_training_order(_documents(spark, location), tokenizer_file("word_bpe_49k.json"),
                                shared_folder(spark, "training-order"))


def varied_segmentations(spark: SparkSession, location: str) -> DataFrame:
    """Length and digest of one merge-dropout segmentation of each document, and whether it decodes to the text."""
    coded = encode_documents(_documents(spark, location), tokenizer_file("piece_bpe_32k.model"), seed=1)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"), "lossless")


def vector_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """The cluster of every vector, with the clusters' inertia and centroids."""
    return cluster_vectors(spark.read.parquet(f"{location}/embeddings.parquet"))


def benchmark_like_documents(spark: SparkSession, location: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the rank of those drawn."""
    return resample_towards(_documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))


def similar_texts(spark: SparkSession, location: str) -> DataFrame:
    """Each document's component of texts that share four in five of their word runs."""
    return similar_text_components(_documents(spark, location))
