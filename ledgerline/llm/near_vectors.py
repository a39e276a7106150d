"""Near-duplicate embeddings by NN-descent.

Each vector gets a list of its nearest known neighbours, first from small blocks of vectors
on the same side of random planes. Neighbours of neighbours then meet in rounds and improve the lists,
until no list gains a link. An audit compares a sample of vectors with all others; while it misses
links, of small groups or of large ones, the search goes on with new planes. A list that is
full of links is too short; it is enlarged to all members of its component, which are
compared tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.tables import columns_of, map_batches, saved

LIKE = 0.9
NEIGHBOURS = 8
#: Members of a block, and of a tile, at most on average.
BLOCK = 128
#: How likely the planes of one search bring two vectors with a cosine of LIKE into one block.
MEETING = 0.99
AUDITED, RECALL, SEARCHES = 1024, 0.98, 10


def units(vectors: list[bytes]) -> np.ndarray:
    """Vectors of one dimension, as unit vectors in double precision."""
    table = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)  # keeps squares in range
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) without vectors that are null, empty, zero or not finite throughout."""
    def convert(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for vec_id, values in zip(batch["vec_id"], batch["embedding"]):
                vector = np.array(values if values is not None else [], np.float64)  # null components become NaN
                if len(vector) and np.isfinite(vector).all() and vector.any():
                    rows.append((vec_id, (vector + 0.0).tobytes()))
            yield columns_of(rows, ["vec_id", "vector"])

    return map_batches(embeddings.select("vec_id", "embedding"), convert, "vec_id long, vector binary")


def plane_tables(bits: int) -> int:
    """How many sets of ``bits`` random planes it takes to reach MEETING."""
    together = (1 - np.arccos(LIKE) / np.pi) ** bits
    return int(np.ceil(np.log(1 - MEETING) / np.log(1 - together)))


def side_codes(vectors: DataFrame, bits: int, search: int) -> DataFrame:
    """Blocks (key, id): for each set of random planes the sides a vector lies on. Each ``search`` has its own planes."""
    tables = plane_tables(bits)

    def code(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            keys, rows = np.zeros((len(batch["id"]), tables), np.int64), np.array([len(v) for v in batch["vector"]])
            for width in np.unique(rows):
                same = np.flatnonzero(rows == width)
                planes = np.random.default_rng([int(width), search]).standard_normal((width // 8, tables * bits))
                sides = (units([batch["vector"][i] for i in same]) @ planes > 0).reshape(len(same), tables, bits)
                keys[same] = (sides @ (1 << np.arange(bits))) * tables + np.arange(tables) + (int(width) << 40)
            yield {"key": keys.ravel(), "id": np.repeat(np.array(batch["id"], np.int64), tables)}

    return map_batches(vectors, code, "key long, id long")


def nearest_in_blocks(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """(a, b, cosine): the NEIGHBOURS nearest of each of the ``members`` (key, id) of a block. Large blocks are split at random."""
    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
            for block in batch["block"]:
                ids, cosine = np.array([m["id"] for m in block]), units([m["vector"] for m in block])
                cosine = cosine @ cosine.T
                np.fill_diagonal(cosine, -2)
                near = np.argpartition(-cosine, min(NEIGHBOURS, len(ids) - 1) - 1, axis=1)[:, :min(NEIGHBOURS, len(ids) - 1)]
                found.append((np.repeat(ids, near.shape[1]), ids[near].ravel(), np.take_along_axis(cosine, near, 1).ravel()))
            yield dict(zip(("a", "b", "cosine"), map(np.concatenate, zip(*found))))

    members = saved(members, "block-members")
    sizes = members.groupBy("key").count().filter("count > 1")
    part = F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("count") / BLOCK))
    blocks = (members.join(sizes, "key").select("key", "id", part.alias("part")).join(vectors, "id").groupBy("key", "part")
              .agg(F.collect_list(F.struct("id", "vector")).alias("block")).filter("size(block) > 1").select("block"))
    return map_batches(blocks, compare, "a long, b long, cosine double")


def best_lists(found: DataFrame) -> DataFrame:
    """The NEIGHBOURS best distinct (b, cosine) of each a."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("cosine", "b")), asc=False), 1, NEIGHBOURS)
    once = found.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))  # blocks round differently
    return once.groupBy("a").agg(best.alias("best")).select("a", F.inline("best")).select("a", "b", "cosine")


def audited_recall(vectors: DataFrame) -> float:
    """The share of its links that an audited vector has in its own component, on average.

    ``vectors`` (id, vector, root) are all compared with AUDITED of them. Each vector with links counts once.
    Those with fewer links than a list holds are averaged apart from the others; the lower average is returned.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).collect()

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows, roots = [], np.array(batch["root"], np.int64)
            for width in {len(v) for v in batch["vector"]}:
                ours = [r for r in sample if len(r["vector"]) == width]
                theirs = [i for i, v in enumerate(batch["vector"]) if len(v) == width]
                if ours:
                    linked = units([r["vector"] for r in ours]) @ units([batch["vector"][i] for i in theirs]).T >= LIKE
                    linked &= np.array([r["id"] for r in ours])[:, None] != np.array(batch["id"], np.int64)[theirs]
                    within = linked & (np.array([r["root"] for r in ours])[:, None] == roots[theirs])
                    rows += zip([r["id"] for r in ours], linked.sum(axis=1).tolist(), within.sum(axis=1).tolist())
            yield columns_of(rows, ["id", "links", "within"])

    audited = (map_batches(vectors, compare, "id long, links long, within long").groupBy("id")
               .agg(F.sum("links").alias("links"), F.sum("within").alias("within")).filter("links > 0"))
    shares = audited.groupBy(F.col("links") < NEIGHBOURS).agg(F.avg(F.col("within") / F.col("links")).alias("share")).collect()
    return min((r["share"] for r in shares), default=1.0)


def count_links(members: DataFrame) -> DataFrame:
    """(id, links): how many vectors of its component each vector is linked with, itself and copies included."""
    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for ours, theirs in zip(batch["ours"], batch["theirs"]):
                linked = units([m["vector"] for m in ours]) @ units([m["vector"] for m in theirs]).T >= LIKE
                found.append((np.array([m["id"] for m in ours]), linked @ np.array([m["copies"] for m in theirs])))
            yield dict(zip(("id", "links"), map(np.concatenate, zip(*found))))

    sizes = members.groupBy("root").count()
    tile = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / BLOCK))
    tiles = saved(members.join(sizes, "root").groupBy("root", tile.alias("tile"))
                  .agg(F.collect_list(F.struct("id", "copies", "vector")).alias("ours")), "vector-tiles")
    pairs = tiles.select("root", "ours").join(tiles.select("root", F.col("ours").alias("theirs")), "root")
    return map_batches(pairs.drop("root"), compare, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_vector_groups(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    Links have a cosine of LIKE or more. Vectors that are null, zero or hold null or
    non-finite components, and those of another length, link with nothing. A row without a vec_id is kept, without links or component_id.
    Fails if the audit still misses links after SEARCHES searches.
    """
    usable = saved(usable_vectors(embeddings.filter("vec_id is not null")), "vectors")
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    vectors = saved(distinct, "distinct-vectors")
    plain = vectors.select("id", "vector")
    bits = max(1, int(np.log2(max(2, vectors.count() / BLOCK * 2))))
    lists = links = None
    for search in range(SEARCHES):
        members, links_listed = side_codes(plain, bits, search), -1
        while True:
            found = nearest_in_blocks(members, plain)
            found = saved(found.union(lists) if lists else found, "neighbours")
            near = found.filter(F.col("cosine") >= LIKE).select("a", "b")
            links = links.union(near) if links else near
            lists = saved(best_lists(found), "neighbour-lists")
            before, links_listed = links_listed, lists.filter(F.col("cosine") >= LIKE).count()
            if links_listed == before:
                break
            members = (lists.select(F.col("a").alias("key"), F.col("b").alias("id")).union(lists.select("b", "a"))
                       .union(lists.select("a", "a")).distinct())
        roots = components(links).withColumnRenamed("node", "id")
        grouped = saved(vectors.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "grouped-vectors")
        recall = audited_recall(grouped.select("id", "vector", "root"))
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"{SEARCHES} searches found {recall:.1%} of the audited links, not {RECALL:.0%}")
    linked = grouped.join(grouped.groupBy("root").count().filter("count > 1").select("root"), "root")
    counted = grouped.join(count_links(linked), "id", "left").select("vector", "root", F.coalesce("links", "copies").alias("links"))
    named = usable.join(counted, "vector").select(F.col("vec_id").alias("_id"), "root", "links").dropDuplicates(["_id"])
    component = F.coalesce("root", "vec_id")
    return (embeddings.select("vec_id").join(named, F.col("vec_id") == F.col("_id"), "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))
