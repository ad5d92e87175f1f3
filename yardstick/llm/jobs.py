"""Jobs over the tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.llm.decontaminate import find_contained
from yardstick.llm.divergence import source_divergence
from yardstick.llm.html_text import visible_text
from yardstick.llm.language import fit_language, predict_language
from yardstick.llm.licences import find_notices
from yardstick.llm.pieces import checked_segmentations
from yardstick.llm.sharding import balanced_shards
from yardstick.llm.simhash import near_duplicates
from yardstick.llm.storage import small_batches, store
from yardstick.llm.token_files import read_tokens, write_tokens
from yardstick.llm.toxicity import fit_toxicity, toxicity_score
from yardstick.llm.vector_codes import encode_vectors
from yardstick.llm.vectors import near_vectors
from yardstick.llm.warc import read_archives, write_archives
from yardstick.sources.tables import read_table


def _fold(key: str, folds: int) -> Column:
    """Remainder of the CRC-32 of the key as text, to hold out rows that stay the same in every run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fifth."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    held_out = _fold("doc_id", 5) == 0
    model = fit_toxicity(documents, labels.where(~held_out), "doc_id", "text", "toxic")
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = fit_language(documents.where(~held_out), "doc_id", "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"),
                             predict_language(documents, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item found in it."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_contained(documents, "doc_id", "text", read_table(spark, tables, "benchmark"))
    return found.select("doc_id", F.col("item").alias("item_id"), F.col("share").alias("containment"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    documents = read_table(spark, tables, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    return balanced_shards(documents, "doc_id", "size", 8).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, by SimHash fingerprints."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return near_duplicates(documents, "doc_id", "text", words=3, distance=2)


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Checksums of every document's token ids, as read back from the compressed token files."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_tokens(documents, "doc_id", "text", path, end_id=2)
    return read_tokens(index).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                     F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """What the WARC archives of all pages hold of each page, as read back from them."""
    archives = write_archives(read_table(spark, tables, "pages"), "page_id", "url", "html")
    return read_archives(archives, payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri", "digest_ok")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every page, in its layout."""
    small_batches(spark, 200)
    return read_table(spark, tables, "pages").select("page_id", visible_text("html").alias("text"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The number of near copies of every embedding, and its group."""
    return near_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding", cosine=0.95)


def document_pieces(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """The two best segmentations of every document into pieces, and whether the best decodes to the text."""
    small_batches(spark, 500)
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = documents.select("doc_id", checked_segmentations(spark, "text", path, n=2).alias("found"))
    return found.select("doc_id", "found.segmentations", "found.decodes")


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as eight code numbers, with its own error and the error of its label."""
    coded = encode_vectors(read_table(spark, tables, "embeddings").select("vec_id", "label", "embedding"), "vec_id", "embedding")
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    rows = store(coded.rows.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error"), "vector-codes")
    labels = store(rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(coded.checksum()).alias("codebooks_sha256"))


# Phrases by which a document names its own licence.
STATED_LICENCES = ("under the mit license", "apache license version 2", "cc by nc")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document: where the three common statements stand, and all licences found.

    ``score`` is the largest share of a notice that stands in one place, 0 without a notice."""
    found = find_notices(read_table(spark, tables, "documents").select("doc_id", "text"), "text")
    stated = F.filter("licence_notices", lambda n: n["phrase"].isin(*STATED_LICENCES))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    found = found.select("doc_id", F.col("licence_words").alias("n_words"), "licence_notices", stated.alias("stated"))
    return found.select("doc_id", "n_words", F.size("stated").cast("long").alias("n_base"),
                        F.array_min("stated.start").alias("first_word"), F.array_max("stated.start").alias("last_word"),
                        labels(F.col("stated")).alias("base_labels"), labels(F.col("licence_notices")).alias("labels"),
                        F.coalesce(F.array_max("licence_notices.share"), F.lit(0.0)).alias("score"))


def source_term_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's word use departs from other sources of its language, and the words behind it."""
    return source_divergence(read_table(spark, tables, "documents"), "lang", "source", "text")
