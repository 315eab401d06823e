"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``; each takes the documents that the
one before it left. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.llm.common import held_out_rows, numbered_rows, stored
from cytospark.llm.jaccard import near_duplicates
from cytospark.llm.language import fit_languages, identify_languages
from cytospark.llm.mixing import mixed_documents
from cytospark.llm.packing import pack_documents
from cytospark.llm.secrets import redact_secrets
from cytospark.sources.tables import read_table


def _documents(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a known language and name it; texts without letters go."""
    model = fit_languages(docs.where(~held_out_rows("doc_id")))
    found = identify_languages(docs, model).where("lang_accepted")
    return _documents(found.withColumn("lang", F.col("lang_pred")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest id, of each class of near copies; ids may repeat or be null."""
    rows = numbered_rows(docs, "distinct-rows")
    classes = near_duplicates(rows, key="row_number").select("row_number", "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number"))
    kept = rows.select("row_number", "doc_id").join(classes, "row_number").groupBy("class_id").agg(first.alias("first"))
    return _documents(rows.join(kept.select("first.row_number"), "row_number", "left_semi"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _documents(redact_secrets(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take parts of documents so that the sources have their target weights."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("secret redaction", without_secrets),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
