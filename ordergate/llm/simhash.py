"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are compared exactly, in tiles: numpy takes the exclusive or of two tiles and
counts its bits, and tile pairs whose population counts differ by more than the radius are
skipped unseen.  Comparing every fingerprint with every other would grow with the square of
the corpus, so tiles are cut from rows that can be close at all: two fingerprints within
``radius`` bits agree on at least one of ``radius + 1`` disjoint blocks of bits.  No link is
lost by that.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.llm.components import connected_components
from ordergate.llm.storage import stored

SHINGLES_AT_ONCE = 1 << 16
TILE = 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of fewer
    words than a shingle is one shingle; one without words (or null) gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), SHINGLES_AT_ONCE):
        part = zip(first[at : at + SHINGLES_AT_ONCE], last[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in part], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(set_bits * 2 > len(first), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprint_of(text: str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).astype(np.int64))

    return fingerprints(F.col(text))


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; parent points from every member to its set's least member."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (up := parent[parent])).any():
            parent[:] = up


def close_sets(values: np.ndarray, radius: int, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Link distinct fingerprints within the radius: each member of a set with its first member."""
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order].astype(int)
    parent = np.arange(len(values))
    for i in range(0, len(values), tile):
        most = counts[min(i + tile, len(values)) - 1]
        for j in range(i, len(values), tile):
            if counts[j] - most > radius:
                break
            near = np.bitwise_count(values[i : i + tile, None] ^ values[None, j : j + tile]) <= radius
            a, b = np.nonzero(near)
            _merge(parent, a + i, b + j)
    linked = parent != np.arange(len(values))
    return values[linked], values[parent[linked]]


def fingerprint_links(fingerprints: DataFrame, radius: int = 3, tile_rows: int = 2048, most_rows: int = 16_384) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column fp) within ``radius`` bits.

    Rows that agree on one of ``radius + 1`` blocks meet in a group of about ``tile_rows``.
    A group above ``most_rows`` is cut into chunks, and every pair of chunks is its own group.
    """
    width = 64 // (radius + 1)
    rows = fingerprints.count()
    bits = min(width, max(0, math.ceil(math.log2(max(1, rows / tile_rows)))))
    blocks = F.array(*[F.shiftrightunsigned("fp", width * i).bitwiseAND((1 << bits) - 1) for i in range(radius + 1)])
    keyed = fingerprints.select("fp", F.posexplode(blocks).alias("block", "key"))
    # At most (radius + 1) * 2^bits rows, and bits is at most 64 / (radius + 1).
    large = keyed.groupBy("block", "key").count().where(F.col("count") > most_rows)
    chunks = F.ceil(F.coalesce("count", F.lit(0)) * 2 / most_rows)
    own = F.pmod(F.xxhash64("fp"), "chunks")
    cut = (
        keyed.join(large, ["block", "key"], "left")
        .withColumn("chunks", F.greatest(chunks, F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("if(chunks = 1, array(0L), filter(sequence(0L, chunks - 1), x -> x != own))")))
        .select("fp", "block", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        a, b = close_sets(group["fp"].to_numpy(np.int64).view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cut.groupBy("block", "key", "low", "high").applyInPandas(links, "a long, b long")


def _grouped(docs: DataFrame, text: str, doc_id: str, shingle_words: int, radius: int) -> DataFrame:
    """One row per document: doc_id, text_hash, fp, root (names its group) and component_id."""
    prints = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprint_of(text, shingle_words).alias("fp")),
        "fingerprints",
    )
    groups = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups.select("fp"), radius))
    rooted = stored(
        groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("root")),
        "fingerprint-roots",
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    names = stored(rooted.join(named, "root").select("fp", "root", "component_id"), "fingerprint-components")
    return prints.join(names, "fp")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, fp (signed fingerprint) and component_id.

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer;
    component_id is the smallest doc_id that links reach.  Rows with equal texts, ids or
    both are kept apart in the result; null ids never name a component that has other ids.
    """
    return _grouped(docs, text, doc_id, shingle_words, radius).select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Keep one document of every near-duplicate group, whole: that with the smallest doc_id.

    Groups are told apart by their texts, so different texts under one repeated id all stay.
    A document without an id stays only if its group has none with an id.
    """
    rows = _grouped(docs, "text", "doc_id", shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = rows.groupBy("root").agg(F.min(order).alias("first")).select(F.struct("first.doc_id", "first.text_hash").alias("name"))
    # A struct with null fields equals itself, so rows without an id are matched too.
    named = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("name"), F.struct(*docs.columns).alias("doc"))
    # Repeated rows are merged before the shuffle, so one row's many copies never meet in a task.
    return named.dropDuplicates(["name"]).join(kept, "name", "left_semi").select("doc.*")
