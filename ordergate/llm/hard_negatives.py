"""Mining hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every vector is kept with a one-bit code: the signs of its components after a random rotation,
and how well the code aligns with the vector.  Counting common bits of a code and an anchor's
bit planes estimates their inner product.  The part of the vector that the code misses is
bounded by the Cauchy-Schwarz inequality, so every true product lies within a known interval.
Only rows whose interval can matter are scored, exactly and in integers.

Anchors meet all rows block by block, so no task holds more than two blocks at a time and
each pair of blocks returns a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordergate.llm.storage import stored

BLOCK_ROWS = 4096
SLICE_ANCHORS = 128
SLACK = 1e-9
CODED = "vec_id long, label long, vector array<long>, code binary, alignment double, norm double"
SCORED = "anchor_id long, vec_id long, score long"


@lru_cache(maxsize=8)
def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, always the same one for a dimension."""
    return np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))[0]


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors rotated and scaled to length 1, and their lengths."""
    norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    return vectors @ rotation(vectors.shape[1]) / np.where(norms > 0, norms, 1)[:, None], norms


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits in 64-bit words, each code's cosine to its vector, and the vectors' lengths."""
    turned, norms = directions(vectors)
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return _words(turned > 0), np.where(norms > 0, alignment, 1), norms


def _words(bits: np.ndarray) -> np.ndarray:
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def intervals(anchors: np.ndarray, words: np.ndarray, alignment: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds (anchor x row) that hold every true inner product of anchors and coded rows.

    An anchor's rotated direction is rounded to 8-bit steps.  Its product with a code then
    needs only the common bits of the code and each of the eight bit planes.
    """
    turned, anchor_norms = directions(anchors)
    size = turned.shape[1]
    lowest = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - lowest) / 255, 1e-300)
    steps = np.rint((turned - lowest) / step).astype(np.int64)
    rounded = lowest + step * steps
    missed = np.sqrt(((turned - rounded) ** 2).sum(axis=1, keepdims=True))
    common = sum(
        np.bitwise_count(_words((steps >> bit & 1).astype(bool))[:, None] & words[None]).sum(axis=2, dtype=np.int64) << bit for bit in range(8)
    )
    ones = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
    toward = (2 * (lowest * ones + step * common) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(size)
    least = np.maximum(np.abs(toward) - missed, 0)
    beside = np.sqrt(np.maximum(1 - alignment**2, 0)) * np.sqrt(np.maximum(1 - least**2, 0))
    width, scale = beside + alignment * missed + SLACK, anchor_norms[:, None] * norms
    return scale * (alignment * toward - width), scale * (alignment * toward + width)


def integer_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; an error if they might not fit 64 bits."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    if largest >= 2**63:
        raise OverflowError("inner products of these vectors don't fit 64-bit integers")
    return anchors @ rows.T


def _exact(anchors: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Integer scores of the wanted pairs; all others get the lowest integer."""
    scores = np.full(wanted.shape, np.iinfo(np.int64).min)
    some, few = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
    scores[np.ix_(some, few)] = np.where(wanted[np.ix_(some, few)], integer_scores(anchors[some], rows[few]), np.iinfo(np.int64).min)
    return scores


def _highest(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, row) places of the ``count`` highest allowed scores per anchor, ties to the first rows."""
    anchors, rows = np.nonzero(allowed)
    order = np.lexsort((rows, -scores[anchors, rows], anchors))
    anchors, rows = anchors[order], rows[order]
    place = np.arange(len(anchors)) - np.searchsorted(anchors, anchors)
    return anchors[place < count], rows[place < count]


class _Tile:
    """A slice of anchors against a block of rows, which are in order of vec_id."""

    def __init__(self, anchors: pa.RecordBatch, rows: pa.RecordBatch):
        self.anchors, self.rows = anchors, rows
        self.anchor_ids, self.ids = (b["vec_id"].to_numpy() for b in (anchors, rows))
        self.vectors, self.held = matrix(anchors["vector"]), matrix(rows["vector"])
        self.same = anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()
        words = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        self.low, self.high = intervals(self.vectors, words, rows["alignment"].to_numpy(), rows["norm"].to_numpy())

    def positives(self, count: int) -> pa.RecordBatch:
        """The best rows of each anchor's own label, itself left out."""
        allowed = self.same & (self.anchor_ids[:, None] != self.ids)
        if len(self.ids) > count:
            # Rows that can't reach the lower bounds of ``count`` others aren't among the best.
            sure = np.where(allowed, self.low, -np.inf)
            allowed &= self.high >= np.partition(sure, -count, axis=1)[:, [-count]]
        scores = _exact(self.vectors, self.held, allowed)
        anchors, rows = _highest(scores, allowed, count)
        return pa.record_batch([self.anchor_ids[anchors], self.ids[rows], scores[anchors, rows]], ["anchor_id", "vec_id", "score"])

    def negatives(self, count: int, least_percent: int) -> pa.RecordBatch:
        """For each positive, the best rows of other labels within its range of scores."""
        held = self.anchors["positives"]
        owner = np.repeat(np.arange(len(held)), held.value_lengths().fill_null(0).to_numpy())
        positive_ids, reached = (held.flatten().field(name).to_numpy() for name in ("vec_id", "score"))
        least = -(-reached * least_percent // 100)
        floor, cap = np.full(len(held), np.inf), np.full(len(held), -np.inf)
        np.minimum.at(floor, owner, least)
        np.maximum.at(cap, owner, reached)
        allowed = ~self.same & (self.high >= floor[:, None]) & (self.low <= cap[:, None])
        scores = _exact(self.vectors, self.held, allowed)[owner]
        within = allowed[owner] & (scores >= least[:, None]) & (scores <= reached[:, None])
        pairs, rows = _highest(scores, within, count)
        columns = [self.anchor_ids[owner[pairs]], positive_ids[pairs], reached[pairs], self.ids[rows], scores[pairs, rows]]
        return pa.record_batch(columns, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
    for batch in batches:
        for asking, held in zip(batch["anchors"], batch["rows"], strict=True):
            anchors, rows = (pa.RecordBatch.from_struct_array(block.values) for block in (asking, held))
            if len(anchors["vector"][0]) == len(rows["vector"][0]):
                for at in range(0, len(anchors), SLICE_ANCHORS):
                    yield _Tile(anchors.slice(at, SLICE_ANCHORS), rows)


def coded_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with their components scaled, rounded down and coded, one row per vec_id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    single = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))

    def code(batches):
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                words, alignment, norms = codes(matrix(part["vector"]))
                columns = [*part.columns, pa.array([w.tobytes() for w in words], pa.binary()), alignment, norms]
                yield pa.record_batch(columns, ["vec_id", "label", "vector", "code", "alignment", "norm"])

    return single.select("vec_id", "row.*").mapInArrow(code, CODED)


def in_blocks(rows: DataFrame, name: str) -> DataFrame:
    """The rows gathered into blocks: one array column ``name`` of at most BLOCK_ROWS rows each.

    Rows of one block have vectors of one length, and are in order of vec_id.
    """

    def gather(batches):
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size)).sort_by("vec_id")
                for at in range(0, len(part), BLOCK_ROWS):
                    block = part.slice(at, BLOCK_ROWS).to_struct_array()
                    yield pa.record_batch([pa.ListArray.from_arrays([0, len(block)], block)], [name])

    return stored(rows.mapInArrow(gather, f"{name} array<{rows.schema.simpleString()}>"), f"{name}-blocks")


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    Both inputs have vec_id, embedding and label, and anchors are rows of ``vectors``.  A score
    is the inner product of the components, each multiplied by ``scale`` and rounded down.
    Higher scores come first, ties by smaller vec_id.  An anchor's positives are the first
    ``positives`` other rows of its label.  For each, the result holds the first ``negatives``
    rows of other labels that score at most as high, but at least ``least_percent`` of it.

    Rows without an id, label or vector and those with null or non-finite components take no
    part.  Of rows under one id, that with the smallest label, then vector, takes part.
    Vectors of different lengths don't meet.  Scores beyond 64 bits are an error.
    """
    rows = in_blocks(coded_rows(vectors, scale), "rows")
    asking = stored(coded_rows(anchors, scale), "anchors")

    def best(batches):
        for tile in _tiles(batches):
            yield tile.positives(positives)

    # A pair of blocks is one row here, so this join has few rows and needs no shuffle.
    found = in_blocks(asking, "anchors").crossJoin(rows).mapInArrow(best, SCORED)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    listed = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    paired = asking.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id")

    def within(batches):
        for tile in _tiles(batches):
            yield tile.negatives(negatives, least_percent)

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    near = in_blocks(paired, "anchors").crossJoin(rows).mapInArrow(within, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
