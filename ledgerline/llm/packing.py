"""Packing tokenised documents into fixed-length training sequences with best-two-fit.

Documents are tokenised once, where they lie. Their lengths alone are then dealt
into blocks of a few thousand pieces, which are packed independently; a block
leaves at most a few sequences underfull, so the loss stays below a tenth of a percent.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import columns_of, map_batches, saved
from ledgerline.workers import ship_package

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_PIECES = 4096


def cut(n_ids: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = n_ids % length or length
    return [(0, min(first, n_ids)), *((s, length) for s in range(first, n_ids, length))] if n_ids else []


def tokenized_pieces(df: DataFrame, vocabulary: str, length: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.

    ``vocabulary`` is the path of a vocabulary without its ending: as .json in the form of the tokenizers
    library, whose ids are given, and as .tiktoken in rank form, which gives the same ids faster. The driver reads both and
    sends them along. A null text is empty and gives the end id alone. Text that spells a special token becomes that token.
    """
    with open(f"{vocabulary}.tiktoken", "rb") as ranks, open(f"{vocabulary}.json", encoding="utf-8") as full:
        shared = df.sparkSession.sparkContext.broadcast((ranks.read(), full.read()))

    def tokenize(batches: Iterator[dict]) -> Iterator[dict]:
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value[0].splitlines())}
        special = {token["content"]: token["id"] for token in json.loads(shared.value[1])["added_tokens"]}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # too much white space in a row for its pattern
                from tokenizers import Tokenizer

                return np.array(Tokenizer.from_str(shared.value[1]).encode(text, add_special_tokens=False).ids, np.uint32)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                for piece, (start, size) in enumerate(cut(len(ids), length)):
                    part = ids[start:start + size]
                    rows.append((doc_id, piece, start, size, zlib.crc32(part), part.astype("i4") if with_ids else None))
            yield columns_of(rows, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_batches(df.select("doc_id", "text"), tokenize, schema)


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item. Every length must lie in 1..room.

    A bin is filled greedily with the largest items that still fit. Its smallest
    item is then exchanged for the two unpacked items that fill the widened gap
    best, if they fill it better.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(room + 2))
    first, left = ends[:-1], np.diff(ends)  # by length: where its items begin in order, and how many are unpacked
    below = np.maximum.accumulate(np.where(left > 0, np.arange(room + 1), 0))  # the largest unpacked length up to each
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(size: int) -> None:
        left[size] -= 1
        if not left[size]:
            until = size + 1
            while until <= room and below[until] == size:
                until += 1
            below[size:until] = below[size - 1]

    number, remaining = 0, len(lengths)
    while remaining:
        chosen, gap = [], room
        while size := int(below[gap]):
            chosen.append(size)
            take(size)
            gap -= size
        if gap and len(chosen) > 1 and below[room]:
            wide = gap + chosen[-1]
            larger = np.arange(1, wide)
            larger = larger[left[1:wide] > 0]
            smaller = below[np.minimum(wide - larger, larger)]
            alone = (smaller == larger) & (left[larger] < 2)
            smaller = np.where(alone, below[larger - 1], smaller)
            total = np.where(smaller > 0, larger + smaller, 0)
            if len(total) and total.max() > chosen[-1]:
                best = int(total.argmax())
                back = chosen.pop()
                for size in (int(larger[best]), int(smaller[best])):
                    chosen.append(size)
                    take(size)
                if not left[back]:
                    until = back
                    while until <= room and below[until] < back:
                        below[until] = back
                        until += 1
                left[back] += 1
        offset = 0
        for size in chosen:
            taken = order[first[size]]
            first[size] += 1
            bins[taken], offsets[taken] = number, offset
            offset += size
        number += 1
        remaining -= len(chosen)
    return bins, offsets


def pack_documents(df: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2,
                   with_ids: bool = True) -> DataFrame:
    """Pack (doc_id, text) rows into sequences of at most ``length`` tokens.

    Adds to each piece its ``sequence_id`` and its ``offset`` there. Only documents
    longer than a sequence are cut. Repeated rows are packed as often as they occur.
    """
    pieces = saved(tokenized_pieces(df, vocabulary, length, end_id, with_ids), "token-pieces")
    blocks = -(-pieces.count() // BLOCK_PIECES) or 1

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "piece"], kind="stable")
        bins, offsets = best_two_fit(block["length"].to_numpy(), length)
        return block.assign(sequence_id=(block["block"].to_numpy() << 32) + bins, offset=offsets).drop(columns="block")

    ship_package()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
            .groupBy("block").applyInPandas(pack, f"{schema}, sequence_id long, offset long"))
