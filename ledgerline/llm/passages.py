"""Passages of LEAST_WORDS words or more that repeat across documents, found by sparse suffix arrays.

In each window of LEAST_WORDS words the run of GRAM words with the smallest hash marks a place. Equal
windows mark the same place, so only the suffixes that begin at marked places are retained. They are
sorted by the words that follow, and once more by the words before them, and each is compared
with its neighbours: no other suffix matches it further than they do. Where both matches together are long
enough, they are extended to windows on either side, which are confirmed by their content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hashing import gram_hashes, word_hashes, words_of
from ledgerline.llm.tables import Intermediates, map_batches

LEAST_WORDS = 50
GRAM = 16
#: Words compared on either side of a marked run, half a byte each: equal words agree, and others rarely do.
BESIDE = LEAST_WORDS - GRAM
#: Texts that a task holds as Python values at a time.
TEXTS = 500


def marked_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the smallest run of GRAM words in each window of LEAST_WORDS words, the first of equal ones."""
    least, width, runs = gram_hashes(words, GRAM), 1, LEAST_WORDS - GRAM + 1
    if len(least) < runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.arange(len(least))
    while width < runs:  # the minima of two overlapping stretches give that of a longer one
        step = min(width, runs - width)
        later = least[step:] < least[:-step]
        least, place, width = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step]), width + step
    return least.view(np.int64), place


def packed(halves: np.ndarray) -> np.ndarray:
    """Two values below 16 in each byte; rows keep their order."""
    return halves[:, ::2] << np.uint8(4) | halves[:, 1::2]


def unpacked(rows: np.ndarray) -> np.ndarray:
    return np.stack([rows >> np.uint8(4), rows & np.uint8(15)], axis=2).reshape(len(rows), -1)


def retained_suffixes(docs: DataFrame) -> DataFrame:
    """(key, doc_id, place, after, before): the suffixes at marked places with the words on either side; the key is the marked run."""
    def retain(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = {name: [] for name in ("key", "place", "after", "before")}
            counts = []
            for text in batch["text"]:
                words = word_hashes(text)
                keys, places = marked_places(words)
                new = np.append(True, places[1:] != places[:-1]) if len(places) else np.zeros(0, bool)
                keys, places = keys[new], places[new]
                beside = np.concatenate([np.zeros(BESIDE, np.uint8), (words >> np.uint64(60)).astype(np.uint8), np.zeros(BESIDE, np.uint8)])
                step = np.arange(BESIDE)
                found["key"].append(keys)
                found["place"].append(places)
                found["after"] += [row.tobytes() for row in packed(beside[places[:, None] + BESIDE + GRAM + step])]
                found["before"] += [row.tobytes() for row in packed(beside[places[:, None] + BESIDE - 1 - step])]
                counts.append(len(keys))
            yield {"key": np.concatenate([np.zeros(0, np.int64), *found["key"]]), "place": np.concatenate([np.zeros(0, np.int64), *found["place"]]),
                   "after": found["after"], "before": found["before"], "doc_id": np.repeat(np.array(batch["doc_id"], np.int64), counts)}

    return map_batches(docs, retain, "key long, doc_id long, place int, after binary, before binary", TEXTS)


def compared_with_neighbours(suffixes: DataFrame, side: str, result: str) -> DataFrame:
    """Sort ``suffixes`` by key and the words in ``side``; replace these by the number of words that a neighbour shares.

    The first and last suffix of a partition have neighbours elsewhere and count as matching in full, which
    costs a comparison later but loses nothing. Suffixes whose neighbours have other keys are dropped.
    """
    kept = [c for c in suffixes.columns if c != side]

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        held, reach = None, BESIDE
        for batch in batches:
            if held:
                batch = {c: [*held[c], *batch[c]] for c in batch}
            if not batch["key"]:
                continue
            keys, words = np.array(batch["key"], np.int64), unpacked(np.frombuffer(b"".join(batch[side]), np.uint8).reshape(-1, BESIDE // 2))
            shared = np.minimum.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
            shared[keys[1:] != keys[:-1]] = -1
            best = np.maximum(np.append(reach, shared[:-1]), shared) if len(shared) else shared
            good = np.flatnonzero(best >= 0)
            yield {c: [batch[c][i] for i in good] for c in kept} | {result: best[good]}
            held, reach = {c: batch[c][-1:] for c in batch}, shared[-1] if len(shared) else reach
        if held:
            yield {c: held[c] for c in kept} | {result: [BESIDE]}

    types = dict(suffixes.dtypes)
    ordered = suffixes.repartitionByRange("key", side, "doc_id", "place").sortWithinPartitions("key", side)
    return map_batches(ordered, compare, ", ".join(f"{c} {types[c]}" for c in kept) + f", {result} int")


def matched_windows(docs: DataFrame) -> DataFrame:
    """(window, doc_id, start): hash and first word of each window that the ``matches`` of ``docs`` (doc_id, text, matches) can hold."""
    def extend(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            windows, starts = [np.zeros(0, np.uint64)], []
            for text, matches in zip(batch["text"], batch["matches"]):
                hashes = gram_hashes(word_hashes(text), LEAST_WORDS)
                place, left, right = np.array([[m["place"], m["left"], m["right"]] for m in matches]).T
                change = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(change, np.clip(place - left, 0, len(hashes)), 1)
                np.add.at(change, np.clip(place + GRAM + right - LEAST_WORDS + 1, 0, len(hashes)), -1)
                starts.append(np.flatnonzero(np.cumsum(change[:-1]) > 0))
                windows.append(hashes[starts[-1]])
            yield {"window": np.concatenate(windows).view(np.int64), "start": np.concatenate([np.zeros(0, np.int64), *starts]),
                   "doc_id": np.repeat(np.array(batch["doc_id"], np.int64), [len(s) for s in starts])}

    return map_batches(docs, extend, "window long, doc_id long, start int", TEXTS)


def repeated_windows(docs: DataFrame, steps: Intermediates | None = None) -> DataFrame:
    """(doc_id, start, other): the LEAST_WORDS words from ``start`` on also stand in the document ``other``.

    ``other`` is the smallest doc_id that holds them; for that document itself, the largest. Words are counted from 0.
    Rows without a doc_id, those whose doc_id has several texts, and texts that are null or shorter have none.
    The result is read from a table in ``steps``.
    """
    steps = steps or Intermediates()
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    digest = F.xxhash64("text")
    several_texts = texts.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).filter("low < high")
    repeated_ids = steps.saved(several_texts.select("doc_id"), "repeated-ids")
    texts = texts.join(repeated_ids, "doc_id", "left_anti")
    suffixes = steps.saved(retained_suffixes(texts), "suffixes")
    after = compared_with_neighbours(suffixes, "after", "right")
    both = compared_with_neighbours(after, "before", "left").filter(f"left + right >= {BESIDE}")
    matches = steps.saved(both.groupBy("doc_id").agg(F.collect_list(F.struct("place", "left", "right")).alias("matches")), "matches")
    steps.keep_only(repeated_ids, matches)
    windows = steps.saved(matched_windows(texts.join(matches, "doc_id").select("doc_id", "text", "matches")), "windows")
    steps.keep_only(windows)
    equal = Window.partitionBy("window")
    held = windows.withColumns({"low": F.min("doc_id").over(equal), "high": F.max("doc_id").over(equal)}).filter("low < high")
    other = F.when(F.col("doc_id") > F.col("low"), F.col("low")).otherwise(F.col("high"))
    shared = steps.saved(held.select("doc_id", "start", other.alias("other")), "shared-windows")
    steps.keep_only(shared)
    return shared


def merged_spans(windows: DataFrame) -> DataFrame:
    """Overlapping or touching windows of each document as one: (doc_id, start, end, other), the smallest other document.

    A document's windows are walked in order, never gathered, so that long texts and many of them take no more memory.
    """
    in_order = Window.partitionBy("doc_id").orderBy("start")
    begins = F.coalesce(F.col("start") > F.lag("start").over(in_order) + LEAST_WORDS, F.lit(True))
    numbered = windows.withColumn("begins", begins).withColumn("span", F.count_if("begins").over(in_order))
    return numbered.groupBy("doc_id", "span").agg(
        F.min("start").cast("long").alias("start"), (F.max("start") + LEAST_WORDS).cast("long").alias("end"), F.min("other").alias("other")).drop("span")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each repeated passage of each document: doc_id, first_word, n_words, other_doc_id."""
    return merged_spans(repeated_windows(docs)).select(
        "doc_id", F.col("start").alias("first_word"), (F.col("end") - F.col("start")).alias("n_words"), F.col("other").alias("other_doc_id"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only in the document of smallest doc_id.

    Other columns stay as they are; documents that lose all their words go. Rows without a doc_id, and those
    whose doc_id has several texts, stay whole.
    """
    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, begin, _ = words_of(text)
                begin, keep = np.append(begin, len(data)), np.ones(len(data), bool)
                for span in spans:
                    keep[begin[span["start"]]:begin[span["end"]]] = False
                texts.append(data[keep].tobytes().decode("utf-8", "surrogatepass"))
            yield {"_id": batch["_id"], "_text": texts}

    steps, shortened = Intermediates(), Intermediates()
    later = merged_spans(repeated_windows(docs, steps).filter("other < doc_id")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = docs.select("doc_id", "text").join(later, "doc_id").dropDuplicates(["doc_id"])
    changed = shortened.saved(map_batches(found.withColumnsRenamed({"doc_id": "_id"}), cut, "_id long, _text string", TEXTS), "shortened-texts")
    steps.keep_only()
    text = F.when(changed["_id"].isNull(), docs["text"]).otherwise(changed["_text"])
    row = F.struct(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns]).alias("row")  # its columns may have any names
    return (docs.join(changed, docs["doc_id"] == changed["_id"], "left").filter(changed["_id"].isNull() | (F.trim(changed["_text"]) != ""))
            .select(row).select("row.*"))
