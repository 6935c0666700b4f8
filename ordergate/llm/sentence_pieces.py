"""Encoding and decoding texts with SentencePiece vocabularies of the merge type.

Such a vocabulary gives every piece a score, and a text is encoded by joining neighbouring
symbols into pieces, best score first.  ``PieceEncoder`` keeps the joinable pairs in an agenda
ordered by score.  No piece continues behind a word's end, so words are encoded on their own
and remembered.  Every Arrow batch is checked against the sentencepiece library, and each row
says whether the library gives the same ids.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
LATIN = "a-zA-ZÀ-ÖØ-öø-ɏ"
#: Ways to cut a text, finest first: into Latin letters and other signs, into words, or not at all.
CUTS = [
    re.compile(f"{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}]+|{SPACE}+"),
    re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"),
    re.compile(".+", re.DOTALL),
]
MEMO_PARTS = 500_000
MEMO_CHARS = 100


def _code(i: int) -> bytes:
    return i.to_bytes(4, "little", signed=True)


class PieceEncoder:
    """Encodes texts to little-endian 32-bit piece ids, with begin and end ids around them.

    For merge-type (BPE) vocabularies without user-defined or unused pieces.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = {i: self.library.id_to_piece(i) for i in range(self.library.get_piece_size())}
        named = [i for i in pieces if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.codes = {pieces[i]: _code(i) for i in named}
        self.bytes = {int(p[1:-1], 16): _code(i) for i, p in pieces.items() if self.library.is_byte(i)}
        self.begin, self.unknown, self.end = map(_code, (self.library.bos_id(), self.library.unk_id(), self.library.eos_id()))
        places = {score: place for place, score in enumerate(sorted({-self.library.get_score(i) for i in named}))}
        self.places = {pieces[i]: places[-self.library.get_score(i)] << 32 for i in named}
        # No piece may lie across a cut.
        self.cut = next(cut for cut in CUTS if all(cut.fullmatch(piece) for piece in self.codes))
        self.memo: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Join neighbouring symbols while they form a piece: best score first, then leftmost."""
        places, size = self.places, len(text)
        symbols = list(text)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # One number per pair: the place of the joined piece's score, then that of its left symbol.
        agenda = [places[pair] + i for i, pair in enumerate(map(add, text, text[1:])) if pair in places]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right == size or not symbols[left]:
                continue
            joined = symbols[left] + symbols[right]
            # A pair is out of date once either of its symbols has been joined to another.
            if places.get(joined, -1) != entry - left:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                place = places.get(joined + symbols[following])
                if place is not None:
                    heappush(agenda, place + left)
            previous = before[left]
            if previous >= 0:
                place = places.get(symbols[previous] + joined)
                if place is not None:
                    heappush(agenda, place + previous)
        return [s for s in symbols if s]

    def _part(self, part: str) -> bytes:
        """The ids of a part; symbols outside the vocabulary become bytes, or one unknown id."""
        found: list[bytes] = []
        for piece in self.pieces(part):
            if piece in self.codes:
                found.append(self.codes[piece])
            elif self.bytes:
                found += [self.bytes[b] for b in piece.encode("utf-8")]
            else:
                found.append(self.unknown)
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text is empty."""
        if len(self.memo) > MEMO_PARTS:
            self.memo.clear()
        memo, found = self.memo, [self.begin]
        for part in self.cut.findall(self.library.normalize(text)) if text else ():
            ids = memo.get(part)
            if ids is None:
                ids = self._part(part)
                if len(part) <= MEMO_CHARS:
                    memo[part] = ids
            found.append(ids)
        found.append(self.end)
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<i4").tolist())

    def agrees(self, text: str | None, ids: bytes) -> bool:
        """Whether the library encodes the text to the same ids."""
        return self.library.encode_as_numpy(text or "", add_bos=True, add_eos=True).astype("<i4").tobytes() == ids


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that a task starts with the parts that earlier ones met."""
    return PieceEncoder(model)


def encoded(df: DataFrame, text: str, model_path: str) -> Column:
    """Encode a text column of ``df``: a struct of ids, decoded and same_as_library.

    ids are little-endian 32-bit integers between the begin and the end id; decoded is the
    library's text for them; same_as_library tells whether it encodes the text alike.  A null
    or empty text has the two ends alone.  Texts of any length are encoded whole, and rows
    with equal texts or ids don't affect each other.  The model file is read on the driver
    and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("ids binary, decoded string, same_as_library boolean")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(shared.value)
        ids = [encoder.encode(t.as_py()) for t in texts]
        same = [encoder.agrees(t.as_py(), i) for t, i in zip(texts, ids, strict=True)]
        columns = [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string()), pa.array(same, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded", "same_as_library"])

    return encode(F.col(text))
