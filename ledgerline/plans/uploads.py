"""Jobs over uploaded sales-entry CSV files (entry_uploads): scan, validate, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.contracts import (Check, apply_contract, reject_documents, reject_rows,
                                            upload_contract, valid_rows, with_rule)
from ledgerline.session import fresh_dir
from ledgerline.sources.sinks import read_csv_strings, write_csv, write_json
from ledgerline.sources.uploads import ENTRY_COLUMNS, parse_uploads
from ledgerline.tables import read_table

KEYS = ("upload_id", "row_no")


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_uploads(read_table(spark, base_dir, "entry_uploads"))


def entry_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parsed(spark, base_dir).select(*KEYS, *ENTRY_COLUMNS, "extra_fields")


def checked_rows(uploads: DataFrame, rules=None) -> DataFrame:
    return apply_contract(parse_uploads(uploads), rules or upload_contract())


def checked_uploads(spark: SparkSession, base_dir: str, rules=None) -> DataFrame:
    return checked_rows(read_table(spark, base_dir, "entry_uploads"), rules)


def entry_quarantine_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid typed rows; rejects go to a JSON quarantine; valid rows are written as CSV
    with a BOM, reloaded and counted; valid + rejected must equal the parsed records."""
    rules = upload_contract()
    checked = checked_uploads(spark, base_dir, rules).persist()
    valid = valid_rows(checked, KEYS, rules).persist()
    rejected = reject_documents(checked, KEYS, [*ENTRY_COLUMNS, "extras"])
    write_json(rejected, fresh_dir(spark, "entry_rejects"))
    path = write_csv(valid, fresh_dir(spark, "entry_valid"), bom=True)
    n_valid = valid.count()
    if read_csv_strings(spark, path).count() != n_valid:
        raise AssertionError("reloaded valid rows do not match the written count")
    if n_valid + rejected.count() != checked.count():
        raise AssertionError("valid plus rejected records do not equal parsed records")
    return valid


def entry_quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per failing field of each rejected record; also written as JSON with raw rows."""
    checked = checked_uploads(spark, base_dir).persist()
    write_json(reject_documents(checked, KEYS, [*ENTRY_COLUMNS, "extras"]), fresh_dir(spark, "entry_rejects"))
    return reject_rows(checked, KEYS)


# An example of caller-supplied rules: regions are upper-cased and must be
# known labels, and amounts above a review limit are rejected after coercion.
KNOWN_REGIONS = ("서울", "부산", "대구", "인천", "광주", "대전", "울산", "경기", "강원")
REVIEW_LIMIT = 10_000_000.0


def entry_custom_rule_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upload contract extended with caller rules: a rewrite before coercion
    (collapse inner whitespace in region) and checks after it (known region,
    amount within the review limit). Returns per-record verdicts."""
    rules = with_rule(upload_contract(), "region",
                      before=[lambda c: F.regexp_replace(c, r"(?U)\s+", " ")],
                      after=[Check("unknown_region", lambda v: ~v.isin(*KNOWN_REGIONS))])
    rules = with_rule(rules, "amount", after=[Check("over_review_limit", lambda v: v > F.lit(REVIEW_LIMIT))])
    checked = apply_contract(_parsed(spark, base_dir), rules)
    return checked.select(*KEYS, (F.size("_errors") == 0).alias("valid"),
                          F.col("_value_region").alias("region"), F.col("_value_amount").alias("amount"),
                          F.transform("_errors", lambda e: F.concat_ws(":", e["field"], e["error_type"]))
                          .alias("errors"))
