"""Order exports: the raw order-line table and its typed form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label, parse_order_day
from ledgerline.functions.numbers import nan_to_null
from ledgerline.sources.typed_csv import read_typed_csv
from ledgerline.tables import read_table, require_columns

ORDER_COLUMNS = (
    "order_id", "order_date", "region", "category", "payment_method", "customer_gender",
    "quantity", "unit_price", "customer_age", "amount", "customer_id", "loaded_at",
)
NUMERIC_COLUMNS = ("quantity", "unit_price", "customer_age", "amount")
CATEGORICAL_COLUMNS = ("region", "category", "payment_method", "customer_gender")


#: Tell order rows apart: two hashes of the content and, for copies, the place in the table's files.
ROW_KEYS = ("_content", "_content_again", "_place")


def read_orders(spark: SparkSession, base_dir: str, with_row_key: bool = False) -> DataFrame:
    """The raw order lines, with ROW_KEYS if asked for."""
    df = read_table(spark, base_dir, "retail_orders")
    require_columns(df, ORDER_COLUMNS)
    if not with_row_key:
        return df.select(*ORDER_COLUMNS)
    keys = F.xxhash64(*ORDER_COLUMNS), F.xxhash64(F.lit(1), *ORDER_COLUMNS), F.struct("_metadata.file_path", "_metadata.row_index")
    return df.select(*ORDER_COLUMNS, *[key.alias(name) for key, name in zip(keys, ROW_KEYS)])


def typed_orders(raw: DataFrame) -> DataFrame:
    """Typed order rows: parsed order day and month label, NaN amount folded to NULL.

    Text columns are kept exactly as stored; nothing is deduplicated.
    """
    day = parse_order_day(F.col("order_date"))
    return raw.select(
        "order_id",
        day.alias("order_day"),
        month_label(day).alias("month"),
        "region", "category", "payment_method", "customer_gender",
        "quantity", "unit_price", "customer_age",
        nan_to_null(F.col("amount")).alias("amount"),
        "customer_id", "loaded_at",
    )


#: Column types of an order export, and the columns that it cannot do without.
EXPORT_SCHEMA = ("order_id bigint, order_date string, region string, category string, payment_method string, "
                 "customer_gender string, quantity bigint, unit_price bigint, customer_age bigint, amount double, "
                 "customer_id bigint, loaded_at timestamp_ntz")
REQUIRED_COLUMNS = ("region", "category", "amount")


def load_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order lines from the CSV exports at ``path``; fails when region, category or amount is missing."""
    return read_typed_csv(spark, path, EXPORT_SCHEMA, REQUIRED_COLUMNS)
