"""Quarterly district sales files stored as raw bytes, encoding not recorded.

Encoding detection and decoding run per file in ``mapInPandas`` with
Python's strict codecs (Spark's CSV reader can only decode files on disk, and
reading bytes as UTF-8 silently substitutes characters instead of failing).
Each file is handled inside one task; the decoded rows then flow through
ordinary Spark aggregations.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ledgerline.workers import ship_package

# Candidate encodings in the order they are tried: UTF-8 with optional BOM,
# the Windows Korean code page (a superset of EUC-KR), then EUC-KR.
CANDIDATE_ENCODINGS = ("utf-8-sig", "cp949", "euc-kr")
PROBE_LINES = 4  # the header and the first three data lines

# The ten columns kept from each file, in output order (Korean headers).
TEXT_COLUMNS = ("상권_코드_명", "상권_구분_코드_명", "서비스_업종_코드", "서비스_업종_코드_명")
NUMERIC_COLUMNS = ("당월_매출_금액", "남성_매출_금액", "여성_매출_금액",
                   "연령대_10_매출_금액", "연령대_20_매출_금액", "연령대_30_매출_금액")
SELECTED_COLUMNS = TEXT_COLUMNS + NUMERIC_COLUMNS
FIRST_ROW_NO = 2
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?", re.ASCII)


class MissingColumns(ValueError):
    """A district file whose header lacks some of the selected columns."""

    def __init__(self, columns):
        self.columns = sorted(columns)
        super().__init__(f"district file lacks columns: {', '.join(self.columns)}")


def detect_encoding(data: bytes, candidates=CANDIDATE_ENCODINGS, lines: int = PROBE_LINES) -> str | None:
    """First candidate that strictly decodes the first ``lines`` lines; None when none does."""
    head = b"\n".join(data.split(b"\n", lines)[:lines])
    for enc in candidates:
        try:
            text = head.decode(enc, errors="strict")
        except (UnicodeDecodeError, LookupError):
            continue
        if "�" not in text:
            return enc
    return None


def _number(text):
    if text is None:
        return None
    t = text.strip()
    if t in ("", "-"):
        return None
    return float(t) if NUMBER.fullmatch(t) else None


def decode_rows(data: bytes, encoding: str) -> list[tuple]:
    """Rows of the ten selected columns from one file. Texts are trimmed, and an empty field is NULL;
    numbers are coerced, unparsable ones NULL."""
    text = data.decode(encoding, errors="strict")
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, None)
    if header is None:
        header = []
    pos = {name.strip(): i for i, name in enumerate(header)}
    missing = [c for c in SELECTED_COLUMNS if c not in pos]
    if missing:
        raise MissingColumns(missing)
    out = []
    index = 0
    for fields in reader:
        if not fields:
            continue
        vals = {c: fields[pos[c]] if pos[c] < len(fields) else None for c in SELECTED_COLUMNS}
        out.append((FIRST_ROW_NO + index, *[vals[c].strip() if vals[c] else None for c in TEXT_COLUMNS],
                    *[_number(vals[c]) for c in NUMERIC_COLUMNS]))
        index += 1
    return out


def _detect_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"file_id": pdf["file_id"].astype("int64"),
                            "encoding": [detect_encoding(bytes(b)) for b in pdf["content"]]})


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    cols = ["file_id", "row_no", *SELECTED_COLUMNS]
    for pdf in batches:
        rows = []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            data = bytes(content)
            enc = detect_encoding(data)
            if enc is None:
                continue
            try:
                decoded = decode_rows(data, enc)
            except UnicodeDecodeError:
                continue  # named by intake_district_files
            rows.extend((int(fid), *r) for r in decoded)
        out = pd.DataFrame(rows, columns=cols)
        yield out.astype({"file_id": "int64", "row_no": "int32", **{c: "float64" for c in NUMERIC_COLUMNS}})


def _intake_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    for pdf in batches:
        found = []
        for data in map(bytes, pdf["content"]):
            encoding, missing, rows = detect_encoding(data), None, 0
            if encoding is None:
                status = "no_encoding"
            else:
                try:
                    rows = len(decode_rows(data, encoding))
                    status = "decoded" if rows else "no_rows"
                except UnicodeDecodeError:
                    status = "undecodable"
                except MissingColumns as e:
                    status, missing = "missing_columns", ", ".join(e.columns)
            found.append((encoding, status, missing, rows))
        columns = [pd.Series(c, dtype=object) for c in zip(*found)] or [[]] * 4
        yield pd.DataFrame({"file_id": pdf["file_id"], "path": pdf["path"].astype(object),
                            **dict(zip(("encoding", "status", "missing_columns", "rows"), columns))})


INTAKE_SCHEMA = "file_id bigint, path string, encoding string, status string, missing_columns string, rows bigint"
DETECT_SCHEMA = "file_id bigint, encoding string"
ROW_SCHEMA = ("file_id bigint, row_no int, "
              + ", ".join(f"`{c}` string" for c in TEXT_COLUMNS) + ", "
              + ", ".join(f"`{c}` double" for c in NUMERIC_COLUMNS))


def detect_file_encodings(files: DataFrame) -> DataFrame:
    """One (file_id, encoding) row per file; encoding NULL when no candidate decodes."""
    ship_package()
    return files.select("file_id", "content").mapInPandas(_detect_batches, DETECT_SCHEMA)


def decode_district_files(files: DataFrame) -> DataFrame:
    """Decoded rows of every file that can be decoded to its end: file_id, row_no and the ten columns.

    A file without all ten columns fails the job; ``intake_district_files`` names every file that gives no rows.
    """
    ship_package()
    return files.select("file_id", "content").mapInPandas(_decode_batches, ROW_SCHEMA)


def intake_district_files(files: DataFrame) -> DataFrame:
    """What became of each file: decoded with how many rows, or why it gives none. Never fails on a bad file."""
    ship_package()
    return files.select("file_id", "path", "content").mapInPandas(_intake_batches, INTAKE_SCHEMA)
