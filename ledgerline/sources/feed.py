"""JSON sales feed files: parsing, strict per-file validation and record extraction.

Each feed file is one row (doc_id, body). The body is parsed once into a
VARIANT; all per-record checks run as higher-order array expressions inside
that row, so validating a file never needs a shuffle. Only the accepted
records are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.jsonv import as_array, as_object, field, json_kind
from ledgerline.functions.numbers import shortest_decimal
from ledgerline.functions.text import utrim

RECORD_KEYS = ("region", "amount", "month", "category")
TEXT_KEYS = ("region", "month", "category")
WRAPPER_KEYS = ("Sales", "sales")  # preferred first


def _record_list(v: Column) -> tuple[Column, Column]:
    """(record array or NULL, file-level error or NULL) for a parsed body."""
    is_obj = as_object(v).isNotNull()
    under = [field(v, k) for k in WRAPPER_KEYS]
    lst = F.when(is_obj, F.coalesce(*under)).otherwise(v)
    arr = as_array(lst)
    err = (F.when(v.isNull(), F.lit("unparsable"))
           .when(is_obj & under[0].isNull() & under[1].isNull(), F.lit("no_sales_key"))
           .when(arr.isNull(), F.lit("not_a_list")))
    return F.when(err.isNull(), arr), err


def record_facts(x: Column) -> Column:
    """JSON facts of one array element, each computed once: its kind, the kind of
    each record key, the amount as double and the text of string fields."""
    facts = [json_kind(x).alias("kind")]
    for k in RECORD_KEYS:
        facts.append(json_kind(field(x, k)).alias(f"{k}_kind"))
    facts.append(F.try_variant_get(x, "$['amount']", "double").alias("amount_value"))
    for k in TEXT_KEYS:
        facts.append(F.try_variant_get(x, f"$['{k}']", "string").alias(f"{k}_text"))
    obj = as_object(x)
    facts.append(F.size(F.filter(F.map_keys(obj), lambda key: ~key.isin(*RECORD_KEYS))).alias("extra_keys"))
    return F.struct(*facts)


def record_error(f: Column) -> Column:
    """First failing strict rule of one record's facts, or NULL when it passes."""
    missing = F.lit(False)
    for k in RECORD_KEYS:
        missing = missing | (f[f"{k}_kind"] == "absent")
    blank = F.lit(False)
    for k in TEXT_KEYS:
        blank = blank | (f[f"{k}_kind"] != "string") | (utrim(f[f"{k}_text"]) == F.lit(""))
    return (F.when(f["kind"] != "object", F.lit("not_an_object"))
            .when(missing, F.lit("missing_key"))
            .when(f["amount_kind"] != "number", F.lit("amount_not_number"))
            .when(f["amount_value"] < 0, F.lit("amount_negative"))
            .when(blank, F.lit("blank_text")))


def parse_feed(docs: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """doc_id, ``_records`` (array<variant>, NULL when the list cannot be found),
    ``_facts`` (one struct of JSON facts per element) and ``_file_error``.

    A leading BOM or invalid JSON makes the body unparsable.
    """
    body = F.col(body_col)
    v = F.when(~body.startswith("\ufeff"), F.try_parse_json(body))
    parsed = docs.select(F.col(id_col).alias("doc_id"), v.alias("_v"))
    arr, err = _record_list(F.col("_v"))
    listed = parsed.select("doc_id", arr.alias("_records"), err.alias("_file_error"))
    return listed.withColumn("_facts", F.transform(F.col("_records"), record_facts))


def validate_feed(docs: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """Per file: valid, record_count, error_index (first failing record) and error_kind."""
    p = parse_feed(docs, id_col, body_col).withColumn("_errs", F.transform(F.col("_facts"), record_error))
    first = F.array_position(F.transform(F.col("_errs"), lambda e: e.isNotNull()), True).cast("int")
    first_idx = F.when(first > 0, first - 1)
    error_kind = F.coalesce(F.col("_file_error"), F.when(first > 0, F.element_at(F.col("_errs"), first)))
    return p.select(
        "doc_id",
        error_kind.isNull().alias("valid"),
        F.when(F.col("_records").isNotNull(), F.size(F.col("_records"))).cast("int").alias("record_count"),
        first_idx.alias("error_index"),
        error_kind.alias("error_kind"),
        "_records", "_facts",
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per array element: doc_id, position (0-based), the element and its facts."""
    z = F.arrays_zip(F.col("_records").alias("rec"), F.col("_facts").alias("facts"))
    return (parsed.select("doc_id", F.posexplode(z).alias("position", "_z"))
            .select("doc_id", F.col("position").cast("int").alias("position"),
                    F.col("_z.rec").alias("_rec"), F.col("_z.facts").alias("_f")))


def typed_record_columns(f: Column) -> list[Column]:
    """Typed views of a record: strings only when JSON strings, amount only when a JSON number."""
    return [
        F.when(f["region_kind"] == "string", f["region_text"]).alias("region"),
        F.when(f["amount_kind"] == "number", f["amount_value"]).alias("amount"),
        F.when(f["month_kind"] == "string", f["month_text"]).alias("month"),
        F.when(f["category_kind"] == "string", f["category_text"]).alias("category"),
    ]


def scan_feed_records(docs: DataFrame) -> DataFrame:
    """Every element of every findable record list, with typed views and shape facts."""
    f = F.col("_f")
    is_obj = f["kind"] == "object"
    region, amount, month, category = typed_record_columns(f)
    return explode_records(parse_feed(docs)).select(
        "doc_id", "position", is_obj.alias("is_object"),
        F.when(is_obj, region).alias("region"),
        F.when(is_obj, amount).alias("amount"),
        F.when(is_obj, f["amount_kind"]).alias("amount_type"),
        F.when(is_obj, month).alias("month"),
        F.when(is_obj, category).alias("category"),
        F.when(is_obj, f["extra_keys"]).cast("int").alias("extra_keys"),
    )


def accepted_records(docs: DataFrame) -> DataFrame:
    """Records of strictly valid files: doc_id, position, region, amount, month, category."""
    checked = validate_feed(docs).where(F.col("valid"))
    return explode_records(checked).select("doc_id", "position", *typed_record_columns(F.col("_f")))


def _csv_text(v: Column) -> Column:
    """CSV text of a JSON value: strings as is, integers plain, other numbers with the
    fewest digits that read back, booleans as True / False, null or absent as NULL."""
    kind = json_kind(v)
    s = F.schema_of_variant(v)
    is_int = s.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | s.rlike(r"^DECIMAL\(\d+,0\)$")
    as_double = F.try_variant_get(v, "$", "double")
    return (F.when(kind == "string", F.variant_get(v, "$", "string"))
            .when((kind == "number") & is_int, F.variant_get(v, "$", "string"))
            .when(kind == "number", shortest_decimal(as_double))
            .when(kind == "boolean", F.when(F.variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
            .when(kind.isin("object", "array"), F.to_json(v)))


def records_as_csv_text(docs: DataFrame) -> DataFrame:
    """Object records of every findable list as CSV field text in month, region, amount, category order."""
    rows = explode_records(parse_feed(docs)).where(F.col("_f.kind") == "object")
    rec = F.col("_rec")
    return rows.select("doc_id", "position",
                       *[_csv_text(field(rec, k)).alias(k) for k in ("month", "region", "amount", "category")])
