"""Password policy audit over user accounts; outputs verdicts, never passwords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.passwords import password_verdict
from ledgerline.tables import read_table


def password_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    a = read_table(spark, base_dir, "user_accounts")
    return a.select("account_id", password_verdict(F.col("password")).alias("verdict"))


def password_policy_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return password_verdicts(spark, base_dir).groupBy("verdict").agg(F.count(F.lit(1)).alias("accounts"))
