"""Near-duplicate documents by a join of inverted MinHash signatures.

A signature has COORDINATES values. Every document is posted under each run of TOGETHER
values, so documents meet where a whole run is equal: near copies all but surely, texts that
merely share a passage seldom. Pairs that meet are kept from MATCHES equal coordinates on and
confirmed on their full shingle sets.

Large groups do not give all their pairs: documents with equal shingle sets are one from
the start, and each posting list is first linked to a few of its members in turn. Lists that
still join different groups mostly hold texts of one template, alike but not enough. Their
documents are posted once more, under their rarest shingles, which a template does not share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.hashing import mix64, shingle_set
from ledgerline.llm.tables import Intermediates, columns_of, map_batches

#: At 75 % common shingles, fewer than 34 of 64 coordinates agree once in 10,000 pairs. More
#: coordinates tell texts that merely share a frequent passage apart before they meet.
COORDINATES, MATCHES = 64, 34
#: Values that a posting joins. At 75 % common shingles, none of the 21 runs of three is equal once in 100,000 pairs.
TOGETHER = 3
RUNS = COORDINATES // TOGETHER
#: Cells that count how frequent shingles are; the counts steer cost, never results.
CELLS = 1 << 20
#: Bits that mark which documents meet others, as a power of two. Texts of the rest are not moved, but for those that share a bit.
MARK_BITS = 24
#: How often every posting list is linked to one of its members before the rest meets by rare shingles.
HEADS = 3
SEEDS = mix64(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value, in 32 bits, of the shingles under each of COORDINATES orders."""
    return np.array([(((shingles ^ s) * (s | np.uint64(1))) >> np.uint64(32)).min() for s in SEEDS], np.uint32)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, signature) of each text; texts without words have no signature."""
    def sign(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text)
                whole = np.array([np.bitwise_xor.reduce(shingles), mix64(shingles).sum(dtype=np.uint64), len(shingles)], np.uint64)
                rows.append((doc_id, len(shingles), whole.tobytes(), signature(shingles).tobytes() if len(shingles) else None))
            yield columns_of(rows, ["doc_id", "n_shingles", "set_hash", "signature"])

    return map_batches(docs.select("doc_id", "text"), sign, "doc_id long, n_shingles long, set_hash binary, signature binary")


def run_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each run of TOGETHER coordinates of signatures (rows)."""
    keys = mix64(values[:, :RUNS * TOGETHER].astype(np.uint64) ^ SEEDS[:RUNS * TOGETHER])
    return mix64(keys.reshape(-1, RUNS, TOGETHER).sum(axis=2, dtype=np.uint64))


def shingle_keys(batch: dict) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *map(shingle_set, batch["text"])])


def frequent_cells(rows: DataFrame, keys_of: Callable[[dict], np.ndarray], n_keys: int) -> np.ndarray:
    """How many keys fall into each of CELLS cells, where that is well above the mean; else 0."""
    def cells(batches: Iterator[dict]) -> Iterator[dict]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            total += np.bincount((keys_of(batch) >> np.uint64(44)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(total > 1)
        yield {"cell": used, "n": total[used]}

    counted = map_batches(rows, cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    usual = n_keys / CELLS
    frequent = np.zeros(CELLS, np.int64)
    for row in counted.filter(F.col("n") >= 4 * usual + 16).collect():  # at most a quarter of the cells
        frequent[row["cell"]] = row["n"]
    return frequent


def postings(signed: DataFrame) -> DataFrame:
    """(key, doc) for each run of coordinates of each document."""
    def post(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            keys = run_keys(np.frombuffer(b"".join(batch["signature"]), np.uint32).reshape(-1, COORDINATES))
            yield {"key": keys.ravel().view(np.int64), "doc": np.repeat(np.array(batch["doc_id"], np.int64), RUNS)}

    return map_batches(signed.select("doc_id", "signature"), post, "key long, doc long")


def marked(ids: DataFrame) -> Callable[[str], Column]:
    """A test for long columns that holds for every id in ``ids`` (doc) and for few others. It needs no join."""
    def bits(values: np.ndarray) -> np.ndarray:
        return (mix64(np.asarray(values, np.int64).view(np.uint64)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)

    def mark(batches: Iterator[dict]) -> Iterator[dict]:
        marks = np.zeros(1 << MARK_BITS, bool)
        for batch in batches:
            marks[bits(batch["doc"])] = True
        yield {"marks": [np.packbits(marks).tobytes()]}

    found = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for row in map_batches(ids.select("doc").coalesce(8), mark, "marks binary").toLocalIterator():
        found |= np.frombuffer(row["marks"], np.uint8)
    marks = ids.sparkSession.sparkContext.broadcast(found)

    def test(values: pd.Series) -> pd.Series:
        at = bits(values)
        return pd.Series((marks.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1)

    holds = F.pandas_udf(test, "boolean")
    return lambda column: holds(F.coalesce(column, F.lit(0)))


def rare_postings(docs: DataFrame, n_shingles: int) -> DataFrame:
    """(key, doc, root, size, place) for the rarest quarter of the shingles of ``docs`` (doc_id, root, text), in an order that all share.

    Documents that share 75 % of their union have 3 / 7 of their sizes in common, so enough shingles must
    follow the first common one in both.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_cells(docs.select("text"), shingle_keys, n_shingles))

    def post(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            keys, sizes = [np.zeros(0, np.uint64)], []
            for text in batch["text"]:
                shingles = shingle_set(text)
                order = np.lexsort((shingles, frequent.value[(shingles >> np.uint64(44)).astype(np.int64)]))
                keys.append(shingles[order[:len(order) // 4 + 1]])
                sizes.append(len(order))
            posted = np.array([len(k) for k in keys[1:]], np.int64)
            yield {"key": np.concatenate(keys).view(np.int64), "doc": np.repeat(np.array(batch["doc_id"], np.int64), posted),
                   "root": np.repeat(np.array(batch["root"], np.int64), posted), "size": np.repeat(np.array(sizes, np.int64), posted),
                   "place": np.arange(posted.sum()) - np.repeat(np.cumsum(posted) - posted, posted)}

    return map_batches(docs, post, "key long, doc long, root long, size int, place int")


def possible(rare: DataFrame) -> DataFrame:
    """The pairs (a, b, root_a, root_b) across groups that may share 75 % of their union, judged by their ``rare_postings``.

    A shingle that two documents share is posted for both, or follows the last posted one of either.
    """
    one, other = (rare.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "root", "size", "place")]) for side in "ab")
    enough = "7L * least(size_a - place_a, size_b - place_b) >= 3L * (size_a + size_b)"
    met = (one.join(other, "key").filter(f"root_a < root_b and {enough}")
           .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "root_a", "root_b", "size_a", "size_b").distinct())
    posted = rare.groupBy("doc").agg(F.collect_list("key").alias("keys"))
    a, b = (posted.select(F.col("doc").alias(side), F.col("keys").alias(f"keys_{side}")) for side in "ab")
    after = "greatest(size_a - size_a div 4, size_b - size_b div 4) - 1"
    return (met.join(a, "a").join(b, "b")
            .filter(f"7L * (size(array_intersect(keys_a, keys_b)) + {after}) >= 3L * (size_a + size_b)")
            .select("a", "b", "root_a", "root_b"))


def likely(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b, root_a, root_b) with at least MATCHES equal coordinates, and their number,
    if the sizes allow the similarity."""
    def side(name: str) -> DataFrame:
        return signed.select(F.col("doc_id").alias(name), F.struct("n_shingles", "signature").alias(f"of_{name}"))

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(x["signature"] for x in batch[c]), np.uint32).reshape(-1, COORDINATES) for c in ("of_a", "of_b"))
            size_a, size_b = (np.array([x["n_shingles"] for x in batch[c]], np.int64) for c in ("of_a", "of_b"))
            equal = (a == b).sum(axis=1)
            good = (equal >= MATCHES) & (100 * np.minimum(size_a, size_b) >= 75 * np.maximum(size_a, size_b))
            yield {c: np.array(batch[c], np.int64)[good] for c in ("a", "b", "root_a", "root_b")} | {"equal": equal[good]}

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), compare,
                       "a long, b long, root_a long, root_b long, equal int")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The roots (root_a, root_b) of the pairs (a, b) whose full shingle sets share 75 % of their union.

    Only texts that occur in a pair are moved to others.
    """
    paired = docs.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")

    def side(name: str) -> DataFrame:
        return paired.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            good, last, ours = [], None, None
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, ours = a, shingle_set(text_a)
                theirs = shingle_set(text_b)
                common = len(np.intersect1d(ours, theirs, assume_unique=True))
                good.append(100 * common >= 75 * (len(ours) + len(theirs) - common))
            yield {c: np.array(batch[c], np.int64)[np.array(good, bool)] for c in ("root_a", "root_b")}

    return map_batches(pairs.join(side("b"), "b").join(side("a"), "a"), compare, "root_a long, root_b long")


def rooted(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Add ``root``, the smallest member of the group that ``column`` belongs to so far."""
    named = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return df.join(named, column, "left").withColumn("root", F.coalesce("_root", column)).drop("_root")


def merged(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """The groups (node, root) after linking the roots (root_a, root_b)."""
    links = links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    return components(links if roots is None else links.union(roots.select("node", "root")))


def across_groups(postings: DataFrame) -> DataFrame:
    """The ``postings`` (key, root, ...) whose key occurs in several groups. They are moved once."""
    of_key = Window.partitionBy("key")
    return (postings.withColumns({"_low": F.min("root").over(of_key), "_high": F.max("root").over(of_key)})
            .filter("_low < _high").drop("_low", "_high"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Groups are connected by links of 75 % common five-word shingles; their smallest doc_id
    names them and is kept. A null text, or one without words, stands alone. A row without a doc_id
    is kept too and has no component_id.
    """
    steps = Intermediates()
    signed = steps.saved(signatures(docs), "signatures")
    sets = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    firsts = steps.saved(signed.join(sets, (signed.doc_id == sets.first_id) & (signed.set_hash == sets.set_hash))
                   .select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"]), "distinct-sets")
    left = steps.saved(across_groups(postings(firsts).withColumn("root", F.col("doc"))), "postings")
    meets = marked(left)
    firsts = steps.saved(firsts.filter(meets("doc_id")), "met-sets")
    texts = steps.saved(docs.select("doc_id", "text").filter(meets("doc_id")), "met-texts")
    steps.keep_only(signed, firsts, texts, left)
    roots = None
    for turn in range(HEADS):
        # The same order in all lists: those of one group mostly have the same head, so its members meet few others.
        head = F.min(F.struct(F.xxhash64(F.lit(turn), "doc"), F.col("doc").alias("b"), F.col("root").alias("root_b")))
        headed = across_groups(left).withColumn("head", head.over(Window.partitionBy("key")))
        mixed = steps.saved(headed.select("key", "doc", "root", "head.b", "head.root_b"), "mixed-postings")
        steps.keep_only(signed, firsts, texts, mixed)
        left = mixed
        pairs = left.filter("root <> root_b").select(F.col("doc").alias("a"), "b", F.col("root").alias("root_a"), "root_b").distinct()
        best = (likely(pairs, firsts).groupBy("root_a", "root_b").agg(F.max(F.struct("equal", "a", "b")).alias("pair"))
                .select("pair.a", "pair.b", "root_a", "root_b"))
        links = confirmed(steps.saved(best, "likely-pairs"), texts)
        roots = merged(roots, links)
        steps.keep_only(signed, firsts, texts, mixed)
        left = rooted(left.select("key", "doc"), "doc", roots)
    undecided = steps.saved(across_groups(left).select("doc", "root").distinct(), "undecided-documents")
    steps.keep_only(signed, firsts, texts, undecided)
    chosen = firsts.join(undecided, F.col("doc_id") == F.col("doc"), "left_semi").select("doc_id", "n_shingles")
    unlike = texts.join(undecided.withColumnRenamed("doc", "doc_id"), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "root", "text")
    unlike = steps.saved(unlike, "undecided-texts")
    rare = steps.saved(across_groups(rare_postings(unlike, chosen.agg(F.sum("n_shingles")).first()[0] or 0)), "mixed-rare-postings")
    steps.keep_only(signed, firsts, texts, rare)
    roots = merged(roots, confirmed(steps.saved(possible(rare), "possible-pairs"), texts))
    steps.keep_only(signed)
    named = rooted(sets.withColumnRenamed("first_id", "doc_id"), "doc_id", roots).select(F.col("set_hash"), "root")
    grouped = signed.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
