"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words; target / size is the number of copies
expected of each of its documents. The expected copies are summed along the
source, one random offset is added, and a document is emitted once for every
integer that its stretch of the sum crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import number_within, saved, spread

WORD = r"[^\x20\x09-\x0D]+"
#: Random offsets drawn for each source; the one whose sample comes closest to the target is used.
DRAWS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeat: float) -> DataFrame:
    """Words to take from each source, from rows (source, source_size, weight).

    The total stays what it is. A source gets its share by weight, but at most
    ``max_repeat`` times its size; the excess is shared out again by weight.
    Going through the sources from the soonest full, each gives a level (words
    left / weight left); the highest level is the one at which all words are placed.
    """
    full = F.lit(float(max_repeat)) * F.col("source_size")
    soonest = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.withColumn("_level", left / weight_left)
            .withColumn("_level", F.max("_level").over(everyone))
            .withColumn("target", F.least(full, F.col("_level") * F.col("weight")))
            .drop("_level"))


def cyclic_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(weights))) + 1
    return sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))


def mix_sources(df: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeat: float = 3.0,
                seed: int = 42) -> DataFrame:
    """How often the mix takes each document: (doc_id, size, source_size, target, copies).

    A null text has size 0; a source without words keeps each document once. Along a
    source the documents lie in order of size, which holds the taken words close to the
    target. The result depends on the rows and ``seed`` only, not on partitioning.
    """
    sized = saved(df.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = saved(source_targets(cyclic_weights(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), max_repeat), "mix-targets")
    magnitude = F.floor(F.log(F.col("size") + 1.0) * 32)
    salt = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(1, spread(sized.count()) // 4)))
    placed = saved(number_within(sized, "source", F.struct(magnitude, salt), ["size", "doc_id"], "place"), "mix-places")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = placed.join(sources.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("rate")),
                        F.col("source").eqNullSafe(F.col("_source")))

    def copies(offset: Column) -> Column:
        """Integers crossed by the document's stretch of the running sum."""
        return F.floor((F.col("place") + 1) * F.col("rate") + offset) - F.floor(F.col("place") * F.col("rate") + offset)

    draws = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(i), F.col("source")), 11) / F.lit(float(2**53))
             for i in range(DRAWS)]
    missed = [F.struct(F.abs(F.sum(F.col("size") * copies(u)) - F.first("target")).alias("by"), F.first(u).alias("offset"))
              for u in draws]
    offsets = rated.groupBy("source").agg(F.array_min(F.array(*missed))["offset"].alias("offset"))
    return (rated.drop("source").join(offsets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("offset")).cast("int").alias("copies")))


def emit_mix(df: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each row of ``df`` as often as the mix takes it.

    Of rows with the same doc_id the one with the smallest text hash stands for all; rows with a null id are left out.
    """
    named = df.filter("doc_id is not null")
    if not named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        named = saved(named.withColumn("_order", F.xxhash64("text")).groupBy("doc_id")
                      .agg(F.min_by(F.struct(*df.columns), F.struct("_order", "source")).alias("_row")).select("_row.*"), "one-row-each")
    copies = mix_sources(named, **options).filter("copies > 0")
    row = F.struct(*[named[c] for c in df.columns]).alias("row")  # its columns may have any names
    return (named.join(copies, named["doc_id"] == copies["doc_id"])
            .select(row, F.explode(F.sequence(F.lit(1), copies["copies"]))).select("row.*"))
