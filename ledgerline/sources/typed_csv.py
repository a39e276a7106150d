"""Headed CSV files loaded with declared column types and tokens for missing values."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from ledgerline.functions.numbers import nan_to_null, parse_float_like, reads_as_number
from ledgerline.sources.sinks import BOM, write_parquet
from ledgerline.tables import literal_frame, require_columns

#: Field texts that mean "no value" when they are the whole field, case and spaces included.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
                  "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


#: Types that a column can turn out to have, narrowest first; text otherwise.
NARROWEST = ("bigint", "double", "boolean")
#: What a text must look like to be worth a cast: one that fails costs an exception, many times the price of this look.
CASTABLE = {"bigint": r"^[^0-9A-Za-z]*[0-9]+[^0-9A-Za-z]*\z", "boolean": r"(?i)^[^0-9a-z]*(t|true|y|yes|1|f|false|n|no|0)[^0-9a-z]*\z"}


def typed_text(text: Column, kind: str) -> Column:
    """The value of a field's text as ``kind``; NULL if it has none."""
    if kind == "string":
        return text
    if kind == "double":
        return nan_to_null(parse_float_like(text))
    return F.when(text.rlike(CASTABLE[kind]), text.try_cast(kind)) if kind in CASTABLE else text.try_cast(kind)


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files at ``path``, those with the same first line together; empty files are left out."""
    lines = (spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
             .withColumn("line", F.monotonically_increasing_id()).where("file_block_start = 0"))
    first = lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    return [[unquote(file) for file in group["files"]] for group in groups]


#: How texts of an untyped column must look to be of a type, narrowest first; any other column is text.
TEXT_FORMS = {
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z",
}


def fitting_values(raw: DataFrame, fits: dict[str, Callable[[Column], Column]], missing: Sequence[str]) -> list[dict[str, int]]:
    """For each text column of ``raw``, in order: its rows, its values and how many of these pass each test of ``fits``.

    The columns are tested as rows of one long column, so that the code that Spark compiles stays short however many there are.
    """
    long = raw.select(F.posexplode(F.array(*[F.col(f"`{name}`") for name in raw.columns])).alias("at", "text"))
    value = F.when(~F.col("text").isin(*missing), F.col("text"))
    counts = [F.count_if(test(F.col("value"))).alias(name) for name, test in fits.items()]
    found = (long.select("at", value.alias("value")).groupBy("at")
             .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("values"), *counts).collect())
    by_column = {row["at"]: row.asDict() for row in found}
    return [by_column.get(i, dict.fromkeys(["rows", "values", *fits], 0)) for i in range(len(raw.columns))]


def column_types(raw: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """(column_name, data_type, rows, missing) of each text column of ``raw``.

    The type is the first of TEXT_FORMS that all values fit, so one text value anywhere makes a column text; without
    values it is NULL. All columns are judged in one scan.
    """
    fits = {kind: lambda value, kind=kind, form=form: value.rlike(form) & value.try_cast(kind).isNotNull() for kind, form in TEXT_FORMS.items()}

    def kind_of(found: dict[str, int]) -> str | None:
        return next((kind for kind in TEXT_FORMS if found[kind] == found["values"]), "string") if found["values"] else None

    rows = [(name, kind_of(found), found["rows"], found["rows"] - found["values"])
            for name, found in zip(raw.columns, fitting_values(raw, fits, missing))]
    return literal_frame(raw.sparkSession, rows, "column_name string, data_type string, rows bigint, missing bigint")


def inferred_schema(raw: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> str:
    """The narrowest type of each text column that fits all its rows, as a DDL string. A column without values is text."""
    fits = {kind: lambda value, kind=kind: typed_text(value, kind).isNotNull() for kind in NARROWEST}
    fits["double"] = reads_as_number
    kinds = [next((kind for kind in NARROWEST if found["values"] and found[kind] == found["values"]), "string")
             for found in fitting_values(raw, fits, missing)]
    return ", ".join(f"`{name}` {kind}" for name, kind in zip(raw.columns, kinds))


def read_typed_csv(spark: SparkSession, path: str, schema: str | None = None, required: Sequence[str] = (),
                   missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The columns of ``schema`` (a DDL string), found by header name in any order, from the CSV files at ``path``.
    Without a schema, all columns, each with the narrowest type that fits all its rows.

    Text stays as written, padding and line breaks included; a field in ``missing`` is NULL, and so is one that
    cannot be read as its type. A required column that the header of a file lacks fails the load; any other absent
    column is NULL. The files of a folder may have different headers; each header is read once.
    """
    raw = read_csv_text(spark, path, required)
    schema = schema or inferred_schema(raw, missing)
    return raw.select(*[typed_column(raw, f.name, f.dataType.simpleString(), missing) for f in _parse_datatype_string(schema).fields])


def typed_column(raw: DataFrame, name: str, kind: str, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Text column ``name`` of ``raw`` as ``kind``; NULL throughout if there is none."""
    if name not in raw.columns:
        return F.lit(None).cast(kind).alias(name)
    text = F.col(f"`{name}`")
    return typed_text(F.when(~text.isin(*missing), text), kind).alias(name)


def load_untyped_csv(spark: SparkSession, path: str, target: str, required: Sequence[str] = ()) -> DataFrame:
    """Load CSV files of which no types are known, write their rows to ``target`` as Parquet and report column_types.

    Headers may differ from file to file; only a required column that no header has fails the load. A column
    without values is written as text.
    """
    raw = require_columns(read_csv_text(spark, path), required)
    types = column_types(raw)
    kinds = {row["column_name"]: row["data_type"] or "string" for row in types.collect()}
    write_parquet(raw.select(*[typed_column(raw, name, kind) for name, kind in kinds.items()]), target)
    return types


def read_csv_text(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """All columns in any header of the CSV files at ``path``, as written; NULL where a file lacks one.
    Each file must have the ``required`` ones."""
    options = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "maxColumns": 100_000, "enforceSchema": False}
    parts = []
    for files in files_by_header(spark, path) or [path]:
        header = spark.read.options(**options).csv(files).columns
        fields = StructType([StructField(c, StringType()) for c in header])
        part = spark.read.options(**options).schema(fields).csv(files).toDF(*[c.removeprefix(BOM) for c in header])
        parts.append(require_columns(part, required))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
