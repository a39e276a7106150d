"""Document fingerprints by one-permutation MinHash.

Each shingle hash falls into one of BINS bins by its top bits and every bin keeps
its smallest hash; an empty bin borrows from the first full one in a random order of
its own (optimal densification). Only BITS low-order bits of each bin are stored, and
the likeness of two fingerprints is corrected for bins that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hashing import mix64, shingle_set
from ledgerline.llm.tables import columns_of, map_batches, saved

BINS_LOG2 = 9
BINS = 1 << BINS_LOG2
BITS = 4


_lenders: list[np.ndarray] = []


def lenders() -> np.ndarray:
    """For each bin (row) all bins in a random order; the first full one lends. Made once a process."""
    if not _lenders:
        pairs = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
        _lenders.append(mix64(pairs + np.uint64(1)).argsort(axis=1))
    return _lenders[0]


def fingerprint(text: str | None) -> np.ndarray:
    """The BINS values, of BITS bits each, of a text; all zero for a text without words."""
    hashes = shingle_set(text)
    if not len(hashes):
        return np.zeros(BINS, np.uint8)
    bins = (hashes >> np.uint64(64 - BINS_LOG2)).astype(np.int64)
    full = np.flatnonzero(np.diff(bins, prepend=-1))  # hashes are sorted: the first of a bin is its smallest
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[full]] = hashes[full]
    filled[bins[full]] = True
    empty, known = np.flatnonzero(~filled), 0
    while len(empty):  # look at 16 lenders of each empty bin at a time
        some = lenders()[empty, known:known + 16]
        is_full = filled[some]
        first = is_full.argmax(axis=1)
        found = is_full[np.arange(len(empty)), first]
        values[empty[found]] = values[some[found, first[found]]]
        empty, known = empty[~found], known + 16
    own = values + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # bins that borrowed one hash differ
    return (mix64(own) & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def packed(values: np.ndarray) -> bytes:
    """A fingerprint as bytes, two bins in each."""
    return ((values[::2] << 4) | values[1::2]).tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles: the agreeing bins, less those that agree by chance."""
    chance = 1 / (1 << BITS)
    return float(min(1.0, max(0.0, ((a == b).mean() - chance) / (1 - chance))))


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COLUMNS = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")


def _described(doc_id: int, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    """The values of COLUMNS for one document."""
    edited = spliced(text, following)
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest(), packed(own),
            packed(changed), likeness(own, changed), likeness(own, next_own))


def fingerprint_texts(df: DataFrame, column: str = "text") -> DataFrame:
    """Add ``fingerprint`` (bytes) to every row of ``df``; a null text counts as empty."""
    def add(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield batch | {"fingerprint": [packed(fingerprint(t)) for t in batch[column]]}

    df = df.drop("fingerprint")
    return map_batches(df, add, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", fingerprint binary")


def fingerprint_stability(df: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited form of it, and compare with the next document.

    The next document is the one with the next higher doc_id, after the last the first.
    Ranges of doc_id are read in order; each range hands its first and last document on,
    and these few are compared in a second step. A null text counts as empty.
    """
    def walk(batches: Iterator[dict]) -> Iterator[dict]:
        last, first = None, True
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                own = fingerprint(text)
                if last:
                    rows.append((*_described(*last, text, own), last[1] if first else None, False))
                    first = False
                last = (doc_id, text, own)
            yield columns_of(rows, names)
        if last:  # the last document of the range still lacks its successor
            yield columns_of([(last[0], *[None] * 6, last[1], True)], names)

    def close(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = [_described(i, t, fingerprint(t), n, fingerprint(n)) for i, t, n in zip(batch["doc_id"], batch["edge"], batch["following"])]
            yield columns_of(rows, names[:-2])

    names = [c.split()[0] for c in COLUMNS.split(", ")] + ["edge", "open"]
    ranges = df.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    walked = saved(map_batches(ranges, walk, f"{COLUMNS}, edge string, open boolean"), "fingerprints")
    in_order = Window.orderBy("doc_id", "open")
    edges = walked.filter(F.col("edge").isNotNull()).select("doc_id", "edge", "open")
    after = edges.withColumn("following", F.coalesce(F.lead("edge").over(in_order), F.first("edge").over(in_order)))
    described = (walked.filter("not open").drop("edge", "open")
                 .unionByName(map_batches(after.filter("open").drop("open"), close, COLUMNS)))
    return described.withColumns({c: F.lower(F.hex(c)) for c, kind in described.dtypes if kind == "binary"})
