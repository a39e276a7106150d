"""Encoding texts with a SentencePiece model of the merge type, exactly, and decoding them.

Merging starts from single characters and always joins the best-scored neighbours. The same
pieces are found without a queue: try the longest piece that begins at a place, and step back to
shorter ones where it does not fit. Two neighbours fit if merging their joined characters gives
those two again; a place from which no piece fits is marked and never tried again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.tables import map_batches

SPACE, NEVER = "▁", float("-inf")
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Where texts are cut into words: (a crossing that no piece of the model may hold, the words that are then safe), best first.
WORDS = [(f"[{LATIN}][^{LATIN}]|[^{SPACE}]{SPACE}", f"{SPACE}*[^{SPACE}{LATIN}]*[{LATIN}]*"), (f"[^{SPACE}]{SPACE}", f"{SPACE}*[^{SPACE}]*"), ("$^", "(?s).*")]
#: How many answers a worker remembers of each kind (and as many older ones), and the longest text it remembers one for.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 64
#: Texts that a task holds as Python values at a time.
TEXTS = 500


class Remembered(dict):
    """Answers of ``function``, each worked out once. When there are too many, those not asked for since the last time go."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.older = function, {}

    def __missing__(self, asked):
        answer = self.older[asked] if asked in self.older else self.function(asked)
        if len(asked) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[asked] = answer
        return answer


class MergeEncoder:
    """Splits normalised text into the pieces that merging by ``scores`` gives."""

    def __init__(self, scores: dict[str, float]):
        import ahocorasick

        self.scores = scores
        self.fits, self.shorter = Remembered(self.fit), Remembered(self.beginning)
        self.reach = max(map(len, scores), default=1)
        self.starts = {piece[0] for piece in scores}
        self.pieces = ahocorasick.Automaton()
        for piece in scores:
            self.pieces.add_word(piece, piece)
        if scores:
            self.pieces.make_automaton()
        self.word = re.compile(next(word for crossed, word in WORDS if not any(re.search(crossed, piece) for piece in scores)))

    def merge(self, text: str) -> list[str]:
        """Plain merging, for two pieces."""
        parts, score = list(text), self.scores.get
        joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) > NEVER:
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def fit(self, pair: tuple[str, str]) -> bool:
        """Whether the two pieces can stand next to each other."""
        return self.merge("".join(pair)) == [*pair]

    def beginning(self, piece: str) -> str | None:
        """The next shorter piece that ``piece`` begins with; a single character always is one."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.scores), None)

    def longest(self, start: str) -> str:
        """The longest piece that ``start`` begins with."""
        end, piece = next(self.pieces.iter_long(start), (0, "")) if start[0] in self.starts else (0, "")
        return piece if end + 1 == len(piece) else start[0]

    def split(self, word: str) -> list[str]:
        """The pieces of a word."""
        fits, shorter, longest, reach = self.fits, self.shorter, self.longest, self.reach
        failed, chosen, at, end, last = bytearray(len(word) + 1), [], 0, len(word), None
        piece = longest(word[:reach]) if word else None
        while at < end:
            while piece:
                if not failed[at + len(piece)] and (last is None or fits[last, piece]):
                    break
                piece = shorter[piece]
            if piece:
                chosen.append(piece)
                at += len(piece)
                last, piece = piece, longest(word[at:at + reach]) if at < end else None
            else:
                failed[at] = 1
                piece = chosen.pop()
                at -= len(piece)
                last = chosen[-1] if chosen else None
        return chosen


class PieceCodec:
    """The ids of a SentencePiece model. Characters without a piece become the ids of their bytes, or the unknown one."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_unused, self.model.is_byte)
        self.ids = {self.model.id_to_piece(i): i for i in range(self.model.get_piece_size()) if not any(f(i) for f in special)}
        self.encoder = MergeEncoder({piece: self.model.get_score(i) for piece, i in self.ids.items()})
        first = self.model.piece_to_id("<0x00>")
        self.bytes = first if self.model.is_byte(first) else None
        self.words = Remembered(self.encode_word)

    def ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.model.unk_id()] if self.bytes is None else [self.bytes + b for b in piece.encode("utf-8", "surrogatepass")]

    def encode_word(self, word: str) -> bytes:
        pieces = self.encoder.split(word)
        try:
            return array("i", [self.ids[piece] for piece in pieces]).tobytes()
        except KeyError:
            return array("i", [i for piece in pieces for i in self.ids_of(piece)]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        words = self.encoder.word.findall(self.model.normalize(text or ""))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)


def encode_texts(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), without begin or end ids. A null text has no ids.

    With ``decoded`` the ids are turned back at once, which saves sending them out again for ``decode_ids``.

    ``model_path`` names a model of the merge type without symbols of its user's own; the driver reads it and sends it along.
    """
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def encode(batches: Iterator[dict]) -> Iterator[dict]:
        kept = shared.value  # a worker keeps it, and so what the codec remembers, for its next tasks
        if "codec" not in kept:
            kept["codec"] = PieceCodec(kept["model"])
        codec = kept["codec"]
        for batch in batches:
            ids = [codec.encode(text) for text in batch["text"]]
            back = {"decoded": [codec.model.decode(i.tolist()) for i in ids]} if decoded else {}
            yield {"doc_id": batch["doc_id"], "ids": ids} | back

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>" + ", decoded string" * decoded, TEXTS)


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for. Null ids give an empty text."""
    with open(model_path, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[dict]) -> Iterator[dict]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield batch | {"text": [processor.decode(ids or []) for ids in batch["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, ids array<int>, text string", TEXTS)
