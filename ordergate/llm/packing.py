"""Best-fit packing of tokenized documents into sequences of a fixed length.

Pieces are dealt evenly over partitions, and each partition packs its own by best-fit
decreasing.  Dual-feasible functions give a lower bound on the sequences that a partition
needs: where the packing meets the bound it is certified, and only its emptiest sequence
stays open.  A partition above its bound stays open as a whole.  The pieces of all open
sequences are dealt anew among fewer partitions and packed again, until that saves nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ordergate.llm.storage import stored

#: Runs that a word-level BPE with word ends always encodes alone, wherever they stand.
PART = re.compile(r"[a-zß-öø-ɏ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")
MEMO_WORDS = 500_000
CHUNK_CHARS = 2_000_000
PIECE_SCHEMA = "doc_id {id_type}, piece int, start long, length int, token_ids binary"


class WordTokenizer:
    """Encodes texts word by word, with the same ids as the tokenizer gives the whole text.

    It fits tokenizers that drop white space, ignore case and mark word ends with ``</w>``:
    no token of theirs crosses white space.  Words and their parts are remembered, since
    texts repeat them far more often than they bring new ones.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode many parts in one call and cut the ids after each word end."""
        for at in range(0, len(parts), 2000):
            some = parts[at : at + 2000]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(some):
                data, last = ids.tobytes(), 0
                for part, cut in zip(some, cuts.tolist(), strict=True):
                    self.parts[part] = data[4 * last : 4 * cut]
                    last = cut
            else:
                self.parts.update((p, self._ids(p)) for p in some)

    def _learn(self, words: set[bytes]) -> None:
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        if len(self.parts) > MEMO_WORDS:
            self.parts.clear()
        new = [w for w in words if w not in self.words]
        cut = {}
        for word in new:
            text = word.decode("utf-8")
            parts = PART.findall(text)
            if sum(map(len, parts)) == len(text):
                cut[word] = parts
            else:
                self.words[word] = self._ids(text)
        self._learn_parts(sorted({p for parts in cut.values() for p in parts if p not in self.parts}))
        for word, parts in cut.items():
            self.words[word] = b"".join([self.parts[p] for p in parts])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit token ids of each text; a null text has none."""
        # A special token's name counts only in its own case, so such texts are encoded whole.
        special = [bool(t) and "<|" in t for t in texts]
        split = [t.encode("utf-8").lower().split() if t and not s else [] for t, s in zip(texts, special, strict=True)]
        self._learn(set().union(*split))
        joined = [b"".join([self.words[w] for w in words]) for words in split]
        return [self._ids(t) if s else ids for t, s, ids in zip(texts, special, joined, strict=True)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that a task starts with the words that earlier ones met."""
    return WordTokenizer(definition)


def _chunks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of a batch with about CHUNK_CHARS characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document (doc_id, text), closed by ``end_id`` and cut to ``capacity``.

    Columns: doc_id, piece (from 0), start (ids of the document before the piece), length and
    token_ids (little-endian 32-bit integers).  Only documents above the capacity have more
    than one piece; a null or empty text is the end id alone.  The tokenizer file is read on
    the driver and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def tokenize(batches):
        tokenizer = word_tokenizer(shared.value)
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for part in _chunks(texts):
                rows = []
                for doc_id, data in zip(ids[part], tokenizer.encode(texts[part]), strict=True):
                    data += end
                    rows += [(doc_id, at // step, at // 4, min(step, len(data) - at) // 4, data[at : at + step]) for at in range(0, len(data), step)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"])

    schema = PIECE_SCHEMA.format(id_type=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInPandas(tokenize, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each length, longest first, into the fullest bin that has room: (bin, offset)."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # rooms: bit r is set if some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for these lengths, the best of two dual-feasible families.

    The first counts lengths above ``capacity - k`` as full and drops those below ``k``, for
    every k up to half the capacity.  The second rounds ``x * (k + 1) / capacity`` down.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - k]
    between = total[capacity - k] - np.where(k > 0, total[k - 1], 0)
    best = int((full + -(-between // capacity)).max())
    sizes = np.arange(capacity + 1)
    for k in range(1, 20):
        scaled = sizes * (k + 1)
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)  # times k * capacity
        best = max(best, int(-(-(counts * value).sum() // (k * capacity))))
    return best


def _filler(turn: int, capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one partition and marks what stays open for the next turn."""

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths)
        certified = len(filled) == bins_needed(lengths, capacity)
        still_open = bins == filled.argmin() if certified else np.ones(len(bins), bool)
        name = (((turn << 31) | int(key[0])) << 24) | bins
        return group.assign(offset=offsets, sequence_id=name, _open=still_open)

    return fill


def pack(pieces: DataFrame, capacity: int = 4096, partition_rows: int = 50_000) -> DataFrame:
    """Add sequence_id and offset to pieces with a column ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  Partitions hold about
    ``partition_rows`` pieces, so no task's memory grows with the corpus.  Columns named offset or
    sequence_id are replaced; all others stay.
    """
    columns = [c for c in pieces.columns if c not in ("offset", "sequence_id")]
    # Stored first: row numbers must not change between the runs of a task.
    waiting = stored(pieces.select(columns), "pieces").withColumn("_row", F.monotonically_increasing_id())
    schema = T.StructType([*waiting.schema.fields, *T._parse_datatype_string("offset long, sequence_id long, _open boolean").fields])
    finished: list[DataFrame] = []
    before = None
    # Every turn but the last saves sequences, so this ends.
    for turn in count():
        rows = waiting.count()
        partitions = max(1, -(-rows // partition_rows))

        dealt = F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(partitions))
        packed = stored(waiting.groupBy(dealt.alias("_part")).applyInPandas(_filler(turn, capacity), schema), "packed")
        sequences = packed.select("sequence_id").distinct().count()
        if before is not None and sequences >= before[1]:
            break
        finished.append(packed.where("not _open"))
        still = packed.where("_open")
        before = (still, still.select("sequence_id").distinct().count())
        waiting = still.select(waiting.columns)
        if partitions == 1:
            break
    result = before[0]
    for part in finished:
        result = result.unionAll(part)
    return result.select(*columns, "sequence_id", "offset")


def pack_with_tokens(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pack pieces as ``pack`` does, and keep their token ids beside their places.

    Only numbers and lengths take part in the packing.  The places then join the pieces by
    number, so null and repeated document ids do no harm, and no task holds many token ids.
    """
    # Stored with their numbers, which later reads could otherwise give differently.
    numbered = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "numbered-pieces")
    places = pack(numbered.select("number", "length"), capacity).select("number", "sequence_id", "offset")
    return numbered.join(places, "number").drop("number")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and token_ids, the pieces' ids in order of offset."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda done, x: F.concat(done, x["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))
