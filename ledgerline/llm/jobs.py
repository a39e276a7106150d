"""The corpus operators applied to whole tables, one function ``(spark, base_dir)`` each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import archives, fingerprints, licenses, mixing, near_duplicates, near_vectors, packing, passages, pieces, quality, sharding, vector_codes
from ledgerline.tables import read_table

SHARDS = 16
#: Parts that the rows of one label are dealt into, so that a frequent label does not meet in one task.
LABEL_PARTS = 64


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that a classifier fitted to the graded ones selects, with their expected grade (0 to 2)
    and the probability of the top grade."""
    chosen = quality.select_clean(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                                  read_table(spark, base_dir, "labels"))
    return chosen.select("doc_id", "expected_grade", "tail_probability", F.lit(True).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document of it to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements in all documents: places of the known phrases and all licenses found."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all web pages into archives, equal payloads once, and list the records read back."""
    return archives.archive_pages(read_table(spark, base_dir, "pages")).drop("url", "payload")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each embedding belongs to, and its number of direct links."""
    return near_vectors.near_vector_groups(read_table(spark, base_dir, "embeddings"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return (mixing.mix_sources(read_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary, with_ids=False)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return fingerprints.fingerprint_stability(read_table(spark, base_dir, "documents"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents into 16 shards by doc_id and list what each shard holds."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return (sharding.write_shards(documents, "doc_id", [1.0] * SHARDS)
            .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                    F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable embeddings as codes of eight parts, with the error of each vector and of its label."""
    embeddings = read_table(spark, base_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(embeddings)
    digest = hashlib.sha256(",".join(map(str, codebooks.components())).encode()).hexdigest()
    coded = (vector_codes.compress_vectors(embeddings, codebooks)
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PARTS)).cast("int")))
    labels = (coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
              .withColumn("part_of", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1)))))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")) & F.coalesce("part", F.lit(0)).eqNullSafe(F.col("part_of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def text_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of each document, and the digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (pieces.encode_texts(read_table(spark, base_dir, "documents"), model, decoded=True)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
