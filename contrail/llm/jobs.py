"""Runnable corpus jobs: each reads the tables of a data folder and returns its result.

A job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (documents, labels, benchmark, pages, embeddings).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import benchmark_matches
from contrail.llm.hard_negatives import hard_negatives
from contrail.llm.html_text import extract_text
from contrail.llm.importance import importance_sample
from contrail.llm.language_model import score_documents
from contrail.llm.neighbours import nearest_neighbours
from contrail.llm.packing import pack_documents
from contrail.llm.personal_data import KINDS, fit_potentials, personal_data
from contrail.llm.quality import fit_quality
from contrail.llm.repeated_passages import without_repeats
from contrail.llm.similarity_join import near_duplicates
from contrail.llm.text import fold
from contrail.llm.toxicity import fit_toxicity
from contrail.llm.web_archive import read_archives, write_archives
from contrail.session import scratch_path
from contrail.sources.tables import read_table

LABEL_FOLDS = 5
TEXT_FOLDS, TEXT_HELD_OUT = 7, 2
TOXIC_FROM = 0.5
GOOD_FROM = 0.3
QUERY_EVERY = 20
ANCHOR_EVERY = 100
TOKENIZER_FILE = "word_bpe_49k.json"


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    return docs.select(
        "doc_id", (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 0 (of 5) are held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(fold("doc_id", LABEL_FOLDS) != 0))
    return _scored(docs, model.score("text"), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the labels of fold 0 (of 5) are held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(fold("doc_id", LABEL_FOLDS) != 0))
    return _scored(docs, model.score("text"), GOOD_FROM)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a window of a benchmark item, and the items found."""
    found = benchmark_matches(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    hits = F.col("contamination")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["item_ids"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["item_ids"], ",").cast("binary"), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
        hits["spans"].alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data("text", fit_potentials(docs)).alias("found"))
    base = F.filter("found", lambda s: s["base"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def page_archives(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all pages to web archives below ``output`` and read every record back."""
    output = output or scratch_path(spark, "archives")
    index = write_archives(read_table(spark, folder, "pages"), output)
    return read_archives(index, output).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page, laid out as it is shown."""
    return read_table(spark, folder, "pages").select("page_id", "url", extract_text("html").alias("text"))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of all documents, packed into training sequences; token ids as a checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_path(tokenizer_folder))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; fold 2 (of 7) is held out from learning."""
    in_training = fold("doc_id", TEXT_FOLDS) != TEXT_HELD_OUT
    scored = score_documents(read_table(spark, folder, "documents"), in_training)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like benchmark items, with all weights and scores."""
    drawn = importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 100.

    Every seventh vector gets the next label, a known share of wrong labels
    that a user of the negatives can measure against.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, folder, "embeddings"), F.col("vec_id") % ANCHOR_EVERY == 0, label_col=label)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words removed from every document as repeated passages, and a digest of those kept."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "unique.n_words", "unique.n_removed", F.sha2(F.col("unique.text").cast("binary"), 256).alias("kept_sha256"), "unique.spans"
    )
