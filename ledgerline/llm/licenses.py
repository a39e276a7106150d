"""Finding license statements by an exact set-similarity join of text blocks and templates.

A block is any run of as many words as the template has. It matches if it holds at least
THRESHOLD of the template's distinct words. Words are ordered by their frequency in all
documents; a matching block must then hold one of the template's few rarest words (the
prefix), so only blocks around those words are compared, and only if enough words fit in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.tables import literal_frame

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THRESHOLD = 0.9
#: Phrases whose exact places are counted, with the license each stands for.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Opening statements of further well-known licenses, and the grant that the MIT license begins with.
STATEMENTS = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
}


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its number of words, the places of PHRASES, the
    licenses found and the best share of a template's words that a block holds.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score. Texts
    without a match get zeros, nulls and empty labels.
    """
    templates = [(phrase.split(), label, phrase in PHRASES) for phrase, label in (PHRASES | STATEMENTS).items()]
    vocabulary = sorted({w for words, _, _ in templates for w in words})
    words = docs.select(F.explode(F.filter(words_of(F.col("text")), lambda w: w.isin(vocabulary))).alias("word"))
    frequency = dict(words.groupBy("word").count().collect())  # of the templates' words only
    prefixes = []
    for number, (phrase, label, is_base) in enumerate(templates):
        rarest = sorted(set(phrase), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(THRESHOLD * len(rarest))
        prefixes += [(w, number, label, is_base, phrase, rarest, needed) for w in rarest[:len(rarest) - needed + 1]]
    longest = max(len(phrase) for phrase, _, _ in templates)
    marked = sorted({p[0] for p in prefixes})

    # every place of a prefix word, with the words around it that a block could take in
    found = F.filter(F.transform("words", lambda w, i: F.when(w.isin(marked), i)), lambda i: i.isNotNull())
    around = F.transform("places", lambda i: F.struct(
        i.alias("place"), F.greatest(i - (longest - 1), F.lit(0)).alias("from"),
        F.slice("words", F.greatest(i - (longest - 1), F.lit(0)) + 1, F.lit(2 * longest - 1)).alias("near")))
    scanned = saved(docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("places", found)
                    .select("doc_id", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
                            around.alias("hits")), "license-words")

    known = literal_frame(docs.sparkSession, prefixes, "word string, template int, label string, is_base boolean, "
                                                         "phrase array<string>, tokens array<string>, needed int")
    hits = (scanned.select("row", F.inline("hits")).withColumn("word", F.element_at("near", (F.col("place") - F.col("from") + 1).cast("int")))
            .join(F.broadcast(known), "word"))  # as long as the list of templates
    length = F.size("phrase")
    blocks = (hits.withColumn("start", F.explode(F.sequence(F.greatest(F.col("place") - length + 1, F.lit(0)), F.col("place"))))
              .withColumn("block", F.slice("near", F.col("start") - F.col("from") + 1, length))
              .filter(F.size("block") >= F.col("needed"))
              .withColumn("held", F.size(F.array_intersect("tokens", "block")))
              .filter("held >= needed")
              .select("row", "template", "label", "start", (F.col("is_base") & (F.col("block") == F.col("phrase"))).alias("exact"),
                      (F.col("held") / F.size("tokens")).alias("share")).distinct())
    place = F.when(F.col("exact"), F.col("start").cast("long"))
    names = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    matched = blocks.groupBy(F.col("row").alias("_row")).agg(
        F.count(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        names(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), names(F.col("label")).alias("labels"),
        F.max("share").alias("score"))
    return (scanned.select("doc_id", "row", "n_words").join(matched, F.col("row") == F.col("_row"), "left").drop("row", "_row")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
