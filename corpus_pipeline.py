"""Preparing a training corpus: select, de-duplicate, mix and pack the table ``documents``.

Each stage takes (spark, docs, base_dir), works on all documents that the stage before
it kept and returns a DataFrame, which is written as Parquet and read again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import mixing, near_duplicates, packing, passages, quality
from ledgerline.llm.tables import saved
from ledgerline.tables import read_table


def select(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents that a classifier fitted to the table ``labels`` grades as clean."""
    return quality.select_clean(docs, read_table(spark, base_dir, "labels")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows without a doc_id cannot be named in a group and all stay. Equal rows of one doc_id become one.
    """
    named = docs.filter("doc_id is not null").dropDuplicates()
    kept = near_duplicates.near_duplicate_groups(named).filter("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.filter("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave each passage that several documents share in the first of them only."""
    return passages.without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights. Rows without a doc_id are left out."""
    return mixing.emit_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))


STAGES = [("select quality", select), ("drop near copies", drop_near_copies),
          ("drop repeated passages", drop_repeated_passages), ("mix sources", mix), ("pack sequences", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
