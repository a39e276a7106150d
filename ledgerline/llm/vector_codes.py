"""Compressing vectors to short codes, in whole numbers throughout.

A vector is cut into parts, and each part is stored as the number of the nearest entry of a
small codebook. To find it, parts and entries are filled up with zeros to a power of two and
transformed with the Walsh-Hadamard matrix, which multiplies every squared distance by the same
number. The first coefficients, those with the fewest changes of sign, hold most of a
distance, so most entries can be ruled out before the rest is added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_batches

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LARGEST = 2**63 - 1


def whole_numbers(vectors: list, width: int) -> np.ndarray:
    """floor(SCALE * x) of each component; shorter vectors end in zeros."""
    table = np.zeros((len(vectors), width))
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector
    if len(table) and np.abs(table).max(initial=0) >= 2**50:
        return np.array([[int(x) * SCALE if abs(x) >= 2**50 else math.floor(x * SCALE) for x in row] for row in table.tolist()], object)
    return np.floor(table * SCALE).astype(np.int64)


def walsh_matrix(size: int) -> np.ndarray:
    """The Hadamard matrix of ``size`` (a power of two), its rows by their changes of sign."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((matrix[:, 1:] != matrix[:, :-1]).sum(axis=1), kind="stable")]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, its squared distance) for each part (row); the first of equally near ones."""
    if not parts.size:
        return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    size = 1 << (parts.shape[1] - 1).bit_length()
    largest = max(int(abs(parts).max()), int(abs(entries).max()))
    kind = np.int64 if 4 * size * size * largest * largest <= LARGEST else object  # Python's integers have no limit
    walsh = walsh_matrix(size)[:, :parts.shape[1]].T.astype(kind)  # the zeros need no columns
    ours, theirs = parts.astype(kind) @ walsh, entries.astype(kind) @ walsh
    so_far = (ours[:, :1] - theirs[:, 0]) ** 2
    guess = so_far.argmin(axis=1)
    bound = ((ours - theirs[guess]) ** 2).sum(axis=1)
    part, entry = np.nonzero(so_far <= bound[:, None])
    distance = so_far[part, entry]
    for place in range(1, size):
        distance = distance + (ours[part, place] - theirs[entry, place]) ** 2
        left = distance <= bound[part]
        part, entry, distance = part[left], entry[left], distance[left]
    order = np.lexsort((entry, distance, part)) if kind is np.int64 else sorted(range(len(part)), key=lambda i: (part[i], distance[i], entry[i]))
    part, entry, distance = part[order], entry[order], distance[order]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    return entry[first], distance[first] // size


@dataclass
class Codebooks:
    """For each part position, the entries as rows of whole numbers. ``width`` is the length of the vectors."""

    entries: list[np.ndarray]
    width: int

    def assign(self, vectors: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vectors as whole numbers, entry numbers, squared distances), the last two with one column for each part."""
        table = whole_numbers(vectors, self.width)
        found = [nearest_entries(part, entries) for part, entries in zip(np.split(table, PARTS, axis=1), self.entries)]
        return table, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def components(self) -> list[int]:
        """All components, by part, entry and position."""
        return [int(x) for entries in self.entries for x in entries.ravel()]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is neither null nor holds null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))


def cell_sums(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """(part, entry, place, total, n): sums over the parts assigned to each entry; a few thousand rows at most."""
    def add_up(batches: Iterator[dict]) -> Iterator[dict]:
        totals = [np.zeros((len(e), codebooks.width // PARTS), object) for e in codebooks.entries]
        counts = np.zeros((PARTS, ENTRIES), np.int64)
        for batch in batches:
            table, numbers, _ = codebooks.assign(batch["embedding"])
            for part, values in enumerate(np.split(table, PARTS, axis=1)):
                for entry in np.unique(numbers[:, part]):
                    chosen = values[numbers[:, part] == entry]
                    totals[part][entry] += chosen.sum(axis=0)
                    counts[part, entry] += len(chosen)
        part, entry = np.nonzero(counts)
        places = codebooks.width // PARTS
        yield {"part": np.repeat(part, places), "entry": np.repeat(entry, places), "place": np.tile(np.arange(places), len(part)),
               "total": [int(x) for p, e in zip(part, entry) for x in totals[p][e]], "n": np.repeat(counts[part, entry], places)}

    return (map_batches(vectors.select("embedding"), add_up, "part int, entry int, place int, total decimal(38,0), n long")
            .groupBy("part", "entry", "place").agg(F.sum("total").cast("decimal(38,0)").alias("total"), F.sum("n").alias("n")))


def fit_codebooks(vectors: DataFrame) -> Codebooks:
    """Codebooks for the ``usable`` rows of ``vectors`` (vec_id, embedding).

    They start as the parts of the ENTRIES smallest vec_ids (nulls last, equal ones by their components; fewer rows give
    fewer entries). In each of ROUNDS rounds every entry becomes the mean of the parts nearest to it, rounded down; an entry without
    parts stays. Vectors shorter than the longest, or than a multiple of PARTS, count as filled up with zeros.
    """
    vectors = usable(vectors)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // PARTS) * PARTS
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).collect()
    codebooks = Codebooks(np.split(whole_numbers([r["embedding"] for r in first], width), PARTS, axis=1), width)
    for _ in range(ROUNDS if first else 0):
        entries = [e.copy() for e in codebooks.entries]
        for cell in cell_sums(vectors, codebooks).collect():
            entries[cell["part"]][cell["entry"], cell["place"]] = int(cell["total"]) // cell["n"]
        codebooks = Codebooks(entries, width)
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """(vec_id, label, code, error) for the ``usable`` rows of ``vectors``: two hexadecimal digits for each part, and the
    squared distances from the entries in all (null if a long cannot hold it)."""
    def encode(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            _, numbers, distances = codebooks.assign(batch["embedding"])
            errors = [e if e <= LARGEST else None for e in distances.astype(object).sum(axis=1).tolist()]
            yield {"vec_id": batch["vec_id"], "label": batch["label"], "code": [bytes(row).hex() for row in numbers.astype(np.uint8)],
                   "error": pa.array(errors, pa.int64())}

    label = vectors.schema["label"].dataType.simpleString()
    return map_batches(usable(vectors).select("vec_id", "label", "embedding"), encode, f"vec_id long, label {label}, code string, error long")
