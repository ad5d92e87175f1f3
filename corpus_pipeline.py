"""From crawled documents to piece ids for training, stage by stage.

Every stage takes all documents that the one before it kept, and its result is written and read
again before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.llm.decontaminate import drop_contaminated
from yardstick.llm.language import UNKNOWN, fit_language, predict_language
from yardstick.llm.pieces import checked_segmentations
from yardstick.llm.simhash import near_duplicates
from yardstick.llm.storage import small_batches, store
from yardstick.llm.toxicity import fit_toxicity, toxicity_score
from yardstick.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, judged by a classifier learned from ``labels``."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    return docs.where(toxicity_score(model, "text") < 0.5)


LONG_ENOUGH = 300  # characters from which on a text surely shows its language


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names somewhere in the corpus.

    A long text goes if the classifiers of all languages take it for another language (a score below one
    half), as do null texts and texts without a letter. Shorter texts show too little to be judged and stay, and
    so do all texts with a letter where only two languages are known, as each text then is taken for one of them.
    Where ``lang`` names no language, there is nothing to learn from, and all texts with a letter stay."""
    model = fit_language(docs.where(F.col("lang") != UNKNOWN), "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, model, "text")
    return docs.where((found["language"] != UNKNOWN) & ((F.length("text") < LONG_ENOUGH) | (found["score"] >= 0.5)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, also where documents share an id or have none."""
    row = "_row"
    while row in docs.columns:
        row += "_"
    rows = store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, row, "text", words=3, distance=2)
    return rows.join(groups.where(F.col(row) == F.col("component_id")).select(row), row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return drop_contaminated(docs, "text", read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(``doc_id``, ``score``, ``ids``, ``second``, ``decodes``): the best segmentation of every document into pieces, the
    second best one (null, if there is no other) and whether the best one gives the text back."""
    small_batches(spark, 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = docs.select("doc_id", checked_segmentations(spark, "text", path, n=2).alias("found"))
    best, second = (F.get("found.segmentations", F.lit(i)) for i in (0, 1))
    return found.select("doc_id", best["score"].alias("score"), best["ids"].alias("ids"), second.alias("second"), "found.decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
