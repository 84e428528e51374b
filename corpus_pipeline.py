"""Turn a table of raw documents into packed training sequences.

Each stage takes the documents that the one before kept and returns the same
columns (doc_id, text, lang, source, n_chars); the last returns the places of all
token pieces in training sequences. Stages are written as Parquet and read again,
so a lost executor never repeats more than one stage.

Defined results for odd input: null and empty texts go through all stages and end as
single pieces unless the classifier rejects them; rows without a doc_id are dropped
with the shared lines; of rows that repeat a doc_id one is kept, always the same one;
an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm import line_dedup, near_duplicates, packing, passage_dedup, quality_classifier
from shoplens.session import scratch_path

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(changed: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*_COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; without any label to learn from, none."""
    labels = load_table(spark, sf_dir, "labels").where(~quality_classifier.held_out())
    model = quality_classifier.fit_quality_model(docs, labels)
    if not len(model.leaf):
        return docs.select(*_COLUMNS)
    return quality_classifier.score_quality(docs, model).where("predicted = 1").select(*_COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that several documents share from all but the last of them."""
    return _documents(line_dedup.drop_shared_lines(docs, ("lang", "source")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    first = near_duplicates.near_duplicate_groups(docs).where("component_id = doc_id").select("doc_id").distinct()
    rest = F.struct(*_COLUMNS[1:])
    return docs.join(first, "doc_id").groupBy("doc_id").agg(F.min(rest).alias("row")).select("doc_id", "row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return _documents(passage_dedup.remove_repeated_passages(docs, ("lang", "source")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in as few training sequences as possible."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("passage dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
