"""Find benchmark passages in a corpus by a prefix-filtered set join.

An item is cut into windows of a few consecutive words.  A document that contains a window
contains all its shingles, so it is enough to look for one: the window's rarest shingle in
the corpus.  Where that shingle occurs, its position in the window fixes where the window
would start and end; candidates that don't fit into the document are dropped by that bound
and the others are compared word by word.

The items, not the documents, travel, in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.llm.storage import stored

#: Maps A-Z to lower case and every ASCII character that isn't a letter or digit to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
SHINGLE = 3
ID_BITS = 21


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []


def shingle_codes(ids: np.ndarray, size: int) -> np.ndarray:
    """One integer per run of ``size`` word numbers; 0 where a word isn't known."""
    count = len(ids) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    codes, known = np.zeros(count, np.int64), np.ones(count, bool)
    for i in range(size):
        codes = (codes << ID_BITS) | ids[i : i + count]
        known &= ids[i : i + count] > 0
    return np.where(known, codes, 0)


@dataclass
class Block:
    """The windows of some items, and their shingles.

    windows holds word numbers, filled up with 0; sizes the windows' words; items the ids of
    the items with each window; shingles the sorted codes of all shingles in windows.
    """

    numbers: dict[bytes, int]
    windows: np.ndarray
    sizes: np.ndarray
    items: list[list[str]]
    shingles: np.ndarray
    #: Per shingle (by place in ``shingles``) the windows it is the rarest of, and its offsets there.
    prefixes: dict[int, tuple[np.ndarray, np.ndarray]]

    @cached_property
    def shingle_sizes(self) -> list[int]:
        return sorted({min(SHINGLE, int(n)) for n in self.sizes})


def make_block(items: list[tuple[str | None, str | None]], window: int) -> Block:
    """Number the words of (item_id, text) rows and cut windows; an item without words has none."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
    for item_id, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for i in range(max(1, len(ids) - window + 1) if ids else 0):
            owners[tuple(ids[i : i + window])].add(item_id)
    if len(numbers) >= 1 << ID_BITS:
        raise ValueError("a block holds too many different words; lower block_bytes")
    sizes = np.array([len(w) for w in owners], int)
    windows = np.zeros((len(owners), window), np.int64)
    for row, ids in zip(windows, owners, strict=True):
        row[: len(ids)] = ids
    codes = [shingle_codes(w[:n], min(SHINGLE, n)) for w, n in zip(windows, sizes, strict=True)]
    named = [sorted(i for i in ids if i is not None) for ids in owners.values()]
    return Block(numbers, windows, sizes, named, np.unique(np.concatenate([*codes, np.zeros(0, np.int64)])), {})


def order_by_rarity(block: Block, frequency: np.ndarray) -> None:
    """Choose each window's prefix: full containment leaves one necessary shingle, the rarest."""
    chosen: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for row, size in enumerate(block.sizes):
        places = np.searchsorted(block.shingles, shingle_codes(block.windows[row, :size], min(SHINGLE, size)))
        offset = int(np.lexsort((places, frequency[places]))[0])
        chosen[int(places[offset])].append((row, offset))
    block.prefixes = {place: tuple(np.array(pairs).T) for place, pairs in chosen.items()}


def known_shingles(ids: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where the document holds shingles of the block: (position, place of the shingle)."""
    found = []
    for size in block.shingle_sizes:
        codes = shingle_codes(ids, size)
        at = np.flatnonzero(codes)
        place = np.searchsorted(block.shingles, codes[at])
        same = block.shingles[np.minimum(place, len(block.shingles) - 1)] == codes[at]
        found.append((at[same], place[same]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def word_numbers(text: str | None, block: Block) -> np.ndarray:
    """The block's number of each word; 0 for words that no item has."""
    words = words_of(text)
    return np.fromiter(map(block.numbers.get, words, repeat(0)), np.int64, len(words))


def occurrences(ids: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a window occurs: (first word, window)."""
    starts, rows = [], []
    at, places = known_shingles(ids, block)
    order = np.argsort(places, kind="stable")
    different, first = np.unique(places[order], return_index=True)
    for place, here in zip(different.tolist(), np.split(at[order], first[1:]), strict=False):
        if place in block.prefixes:
            windows, offsets = block.prefixes[place]
            starts.append((here[:, None] - offsets).ravel())
            rows.append(np.tile(windows, len(here)))
    if not starts:
        return np.zeros(0, int), np.zeros(0, int)
    start, row = np.concatenate(starts), np.concatenate(rows)
    fits = (start >= 0) & (start + block.sizes[row] <= len(ids))
    start, row = start[fits], row[fits]
    equal = np.ones(len(start), bool)
    for i in range(block.windows.shape[1]):
        here = np.minimum(start + i, len(ids) - 1)
        equal &= (ids[here] == block.windows[row, i]) | (i >= block.sizes[row])
    return start[equal], row[equal]


def hit_runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge half-open word ranges into disjoint ones, as start, end, start, end, ..."""
    if not len(starts):
        return np.zeros(0, np.int64)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    last = np.concatenate([first[1:], [True]])
    return np.stack([starts[first], reach[last]], axis=1).ravel()


def _count_shingles(texts: DataFrame, block: Block) -> None:
    """Count the block's shingles over all documents and choose the windows' prefixes."""
    shared = texts.sparkSession.sparkContext.broadcast(block)

    def count(batches):
        block = shared.value
        total = np.zeros(len(block.shingles), np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, known_shingles(word_numbers(text, block), block)[1], 1)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"place": seen, "n": total[seen]})

    counts = texts.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(len(block.shingles), np.int64)
    frequency[counts["place"].to_numpy(int)] = counts["n"]
    order_by_rarity(block, frequency)


def _found(docs: DataFrame, text: str, items: list[tuple[str | None, str | None]], window: int) -> Column:
    """A struct column (n_words, runs, items) for the items of one block."""
    block = make_block(items, window)
    _count_shingles(docs.select(F.col(text).alias("text")), block)
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf("n_words long, runs array<long>, items array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        block, rows = shared.value, []
        for ids in (word_numbers(t, block) for t in texts):
            start, row = occurrences(ids, block)
            items = {i for r in np.unique(row) for i in block.items[r]}
            rows.append((len(ids), hit_runs(start, start + block.sizes[row]), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "runs", "items"])

    return find(F.col(text))


def _merged(runs: str) -> Column:
    """Disjoint runs from a column of runs that may overlap."""

    @F.pandas_udf("array<long>")
    def merge(column: pd.Series) -> pd.Series:
        return pd.Series([hit_runs(np.asarray(r, int)[::2], np.asarray(r, int)[1::2]) for r in column])

    return merge(F.col(runs))


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "contamination", window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Add a struct column to every document: n_words, runs and items.

    ``runs`` are the word ranges (start, end, start, end, ...) inside any occurrence of a
    window, ``items`` the ids of the items with occurring windows, sorted as strings.  An item
    of fewer words than a window is one window.  A null text has no words; an item without
    words never occurs; one with a null id marks words but isn't listed.

    Items are sent to the tasks in blocks of about ``block_bytes`` of text.  One block needs no
    shuffle.  For more, the documents are stored under row keys and searched once per block.
    """
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // block_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    blocks = ([tuple(r) for r in known.where(part == i).collect()] for i in range(count))
    if count == 1:
        return docs.withColumn(into, _found(docs, text, next(blocks), window))
    keyed = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "documents")
    texts = keyed.select("row", F.col("doc").getField(text).alias("text"))
    found = [texts.select("row", _found(texts, "text", items, window).alias("found")) for items in blocks]
    merged = (
        reduce(DataFrame.unionAll, found)
        .groupBy("row")
        .agg(
            F.max("found.n_words").alias("n_words"),
            _merged_input("found.runs").alias("runs"),
            F.array_sort(F.array_distinct(_merged_input("found.items"))).alias("items"),
        )
        .select("row", F.struct("n_words", _merged("runs").alias("runs"), "items").alias("found"))
    )
    return keyed.join(merged, "row").select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c != into], F.col("found").alias(into))


def _merged_input(column: str) -> Column:
    """One list from a document's lists, of which there is one per block of items."""
    return F.flatten(F.collect_list(column))


def hit_words(runs: Column) -> Column:
    """The number of words in a column of runs."""
    signed = F.transform(runs, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)
