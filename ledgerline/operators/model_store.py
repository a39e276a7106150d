"""Fitted models that later jobs load instead of fitting them again.

A model is kept under a key made of its parameters and of the files that its input consists of, so
changed data or parameters get a model of their own. It is listed only once it is wholly written; a
job that stops half-way leaves nothing that another would load.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_dir
from ledgerline.tables import literal_frame

LISTED = "key string, name string, saved_at timestamp, details string"


def input_version(table: DataFrame) -> str:
    """A digest of the names, sizes and times of the files that ``table`` is read from."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()
    return f"{seen[0]}-{seen[1]}"


def model_key(name: str, version: str, parameters: dict) -> str:
    return hashlib.sha256(json.dumps([name, version, parameters], sort_keys=True).encode()).hexdigest()


def listed_models(spark: SparkSession) -> DataFrame:
    """Everything in the store: key, name, saved_at and details."""
    try:
        return spark.read.schema(LISTED).parquet(f"{shared_dir(spark)}/model-list")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_frame(spark, [], LISTED)


def find_model(spark: SparkSession, key: str) -> dict | None:
    """The details of the newest model under ``key``, or None."""
    newest = listed_models(spark).where(F.col("key") == key).orderBy(F.desc("saved_at")).select("details").first()
    return json.loads(newest["details"]) if newest else None


def list_model(spark: SparkSession, key: str, name: str, details: dict) -> None:
    """Enter a saved model with what a job needs to load it, such as its path."""
    row = literal_frame(spark, [(key, name, json.dumps(details, ensure_ascii=False))], "key string, name string, details string")
    (row.select("key", "name", F.current_timestamp().alias("saved_at"), "details")
     .write.mode("append").parquet(f"{shared_dir(spark)}/model-list"))
