"""Uploaded CSV files of sales entries: one row per file, CSV text in a column.

Spark's CSV reader works on files with one shared header, while each upload
has its own header order, BOM and line endings. The split of one file's text
into records therefore runs in ``mapInPandas`` with the standard ``csv``
module (a small per-file helper, Arrow-batched); everything after that -
typing, the record contract, quarantine - is Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.workers import ship_package

ENTRY_COLUMNS = ("month", "region", "amount", "category")
FIRST_ROW_NO = 2  # the header is line 1

PARSED_SCHEMA = (
    "upload_id bigint, row_no int, month string, region string, amount string, category string, "
    "extra_fields int, extra_first string, extras array<string>"
)


def split_csv_text(content: str, columns=ENTRY_COLUMNS) -> list[tuple]:
    """Records of one CSV text mapped to ``columns`` by header name.

    Drops a leading BOM, honours double-quote quoting (doubled quotes, quoted
    commas and line breaks) and skips wholly blank lines. A short line leaves
    the missing fields NULL; fields beyond the header's width are extras.
    Returns (row_no, *fields, extra_count, first_extra, extras) tuples.
    """
    if content.startswith("﻿"):
        content = content[1:]
    reader = csv.reader(io.StringIO(content, newline=""))
    header = next(reader, None)
    while header == []:
        header = next(reader, None)
    if header is None:
        return []
    pos = {name: i for i, name in enumerate(header) if name in columns}
    width = len(header)
    out = []
    index = 0
    for fields in reader:
        if not fields:
            continue
        values = [fields[pos[c]] if c in pos and pos[c] < len(fields) else None for c in columns]
        extras = fields[width:]
        out.append((FIRST_ROW_NO + index, *values, len(extras), extras[0] if extras else None, extras))
        index += 1
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    cols = ["upload_id", "row_no", *ENTRY_COLUMNS, "extra_fields", "extra_first", "extras"]
    for pdf in batches:
        rows = []
        for uid, content in zip(pdf["upload_id"], pdf["content"]):
            for rec in split_csv_text(content or ""):
                rows.append((int(uid), *rec))
        yield pd.DataFrame(rows, columns=cols).astype({"upload_id": "int64", "row_no": "int32",
                                                       "extra_fields": "int32"})


def parse_uploads(uploads: DataFrame, id_col: str = "upload_id", content_col: str = "content") -> DataFrame:
    """One row per data record of every uploaded file, all fields as text."""
    ship_package()
    src = uploads.selectExpr(f"`{id_col}` AS upload_id", f"`{content_col}` AS content")
    return src.mapInPandas(_parse_batches, PARSED_SCHEMA)
