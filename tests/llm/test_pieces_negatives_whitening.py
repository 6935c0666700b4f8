"""Piece encoding, hard negatives and whitening against the sentencepiece library and brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordergate.llm import hard_negatives, queries, sentence_pieces, whitening

ODD_TEXTS = [None, "", " ", "   a  b\n\t c ", "<s>the</s> <0x41>", "▁▁ ▁x", "漢字かな 한글 👩‍👩‍👧 é", "\u0000  ", "a" * 3000, "the " * 3000, "²_.x_1", "the end", "the end"]


@pytest.fixture(scope="module")
def encoder():
    with open(queries.tokenizer_path(queries.PIECE_MODEL), "rb") as file:
        return sentence_pieces.PieceEncoder(file.read())


def test_pieces_equal_the_librarys(encoder):
    draw = random.Random(4)
    signs = [*"abcdehinst   \n▁éßñ漢字かな😀 <>&;#123", "the", " the", "ing ", "aaaa", "    "]
    texts = ODD_TEXTS + ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3000)]
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<i4").tolist() == encoder.library.encode(text or "", add_bos=True, add_eos=True)
        assert encoder.agrees(text, ids)
    assert not encoder.agrees("a", encoder.encode("b"))


def test_coarser_cuts_give_the_same_pieces(encoder, monkeypatch):
    for cut in sentence_pieces.CUTS:
        monkeypatch.setattr(encoder, "cut", cut)
        monkeypatch.setattr(encoder, "memo", {})
        assert all(encoder.agrees(text, encoder.encode(text)) for text in ODD_TEXTS)


def test_encoded_column_decodes_back(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "ids long, text string")
    model = queries.tokenizer_path(queries.PIECE_MODEL)
    found = {r.ids: r.found for r in df.select("ids", sentence_pieces.encoded(df, "text", model).alias("found")).collect()}
    assert len(found) == len(ODD_TEXTS) and all(f.same_as_library for f in found.values())
    assert found[0].ids == found[1].ids == bytes([1, 0, 0, 0, 2, 0, 0, 0]) and found[0].decoded == ""
    assert all(found[i].decoded == text for i, text in enumerate(ODD_TEXTS) if text and "▁" not in text)


def test_intervals_hold_every_inner_product():
    rng = np.random.default_rng(5)
    for size in (1, 3, 64, 100):
        rows = rng.integers(-50, 50, (300, size)) * rng.integers(0, 2, (300, 1))
        anchors = np.concatenate([rows[:20], rng.integers(-9, 9, (20, size))])
        low, high = hard_negatives.intervals(anchors, *hard_negatives.codes(rows))
        true = anchors @ rows.T
        assert (low <= true + 1e-6).all() and (true <= high + 1e-6).all()
        assert size == 1 or (high - low).max() < 2 * np.abs(anchors).max() * np.abs(rows).max() * size


def brute_negatives(rows: list, is_anchor, count: int, least_percent: int, scale: int) -> set:
    held = [(i, label, [int(np.floor(x * scale)) for x in v]) for i, v, label in rows]
    found = set()
    for anchor_id, anchor_label, anchor in (r for r in held if is_anchor(r[0])):
        scored = sorted((-sum(map(int.__mul__, anchor, v)), i, label) for i, label, v in held if i != anchor_id and len(v) == len(anchor))
        for reached, positive, _ in [s for s in scored if s[2] == anchor_label][:count]:
            near = [s for s in scored if s[2] != anchor_label and least_percent * -reached <= 100 * -s[0] <= 100 * -reached]
            found |= {(anchor_id, positive, rank, s[1], -reached, -s[0]) for rank, s in enumerate(near[:count], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "SLICE_ANCHORS", 4)
    rng = np.random.default_rng(6)
    around = rng.standard_normal((4, 6))
    # Few different vectors, so many scores tie; some rows are much alike, some have another length.
    rows = [(i, [float(x) for x in np.round(around[i % 4] + rng.standard_normal(6) / 4, 1)], int(rng.integers(0, 3))) for i in range(200)]
    rows += [(i, [1.0, 0.5], i % 2) for i in range(200, 215)] + [(i, [0.0] * 6, 1) for i in range(215, 220)]
    odd = [(300, None, 1), (310, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (320, [float("nan")] * 6, 1), (330, [1.0] * 6, None), (None, [1.0] * 6, 1), (340, [], 1)]
    df = spark.createDataFrame(rows + rows[:40] + odd, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("x"))
    found = [tuple(r) for r in hard_negatives.hard_negatives(df, df.where("vec_id % 10 = 0"), 3, 3, 80, 16).collect()]
    as_floats = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert len(found) == len(set(found)) > 50
    assert set(found) == brute_negatives(as_floats, lambda i: i % 10 == 0, 3, 80, 16)
    assert hard_negatives.hard_negatives(df.limit(0), df.limit(0)).collect() == []


def test_scores_beyond_64_bits_are_an_error():
    with pytest.raises(OverflowError):
        hard_negatives.integer_scores(np.array([[2**40]]), np.array([[2**40]]))
    assert hard_negatives.integer_scores(np.array([[2**30 + 1]]), np.array([[2**30 + 1]])).item() == (2**30 + 1) ** 2


def test_clustered_eigenvalues_are_separated():
    rng = np.random.default_rng(7)
    turn = np.linalg.qr(rng.standard_normal((30, 30)))[0].astype(np.longdouble)
    known = np.array([9, 9, 4, 4 - 1e-9, 4 - 2e-9, 1, 1e-4] + [0.5 + i * 1e-10 for i in range(13)] + [0] * 10, np.longdouble)
    matrix = (turn * known) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.eigenvectors(matrix)
    assert np.abs(values - np.sort(known)[::-1]).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-15


def test_whitening_far_from_zero_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    offset = 10**9
    vectors = [[int(x) + offset for x in v] for v in rng.standard_normal((300, 4)) @ rng.standard_normal((4, 5)) * 50]
    rows = [(i, v) for i, v in enumerate(vectors + vectors[:1] * 500)]
    odd = [(900, None), (901, []), (902, [1, None, 1, 1, 1]), (903, [5, 5]), (904, [7, 5]), (905, [3])]
    df = spark.createDataFrame(rows + odd, "vec_id long, values array<long>")
    model = whitening.train(df, "values", components=3)
    found = whitening.by_component(df, "vec_id", "values", model).toPandas()

    different = np.array(sorted(set(map(tuple, vectors))), np.int64)
    away = (different - offset) - (different - offset).mean(axis=0)
    values, directions = np.linalg.eigh(away.T @ away / len(different))
    five = found[found.vec_id < 900]
    assert len(five) == 3 * len(rows) and (five.n == len(different)).all() and (five.identity_error < 1e-10).all()
    total = different.astype(object).sum(axis=0)
    deviations = {i: ((len(different) * np.array(v, object) - total) ** 2).sum() for i, v in rows}
    assert all(deviations[r.vec_id] == r.deviation for r in five.itertuples())
    for component, part in five.groupby("component"):
        expected = [(np.array(rows[i][1]) - offset - (different - offset).mean(axis=0)) @ directions[:, -component] for i in part.vec_id]
        expected = np.array(expected) / np.sqrt(values[-component])
        assert min(np.abs(part.whitened - sign * expected).max() for sign in (1, -1)) < 1e-9
        assert np.allclose(part.explained, values[-component] / values.sum())
    # Two vectors vary in one direction only; a single one in none.
    assert found[found.vec_id > 900].vec_id.tolist() == [903, 904]
    assert whitening.train(df.limit(0), "values") == {}


def test_large_deviations_stay_exact():
    whitener = whitening.Whitener(10**9, np.array([0, 0]), np.array([1, 0]), np.eye(2), np.ones(2))
    found = whitener.deviations(np.array([[30, 40]])).to_pylist()
    assert [int(x) for x in found] == [(30 * 10**9 - 1) ** 2 + (40 * 10**9) ** 2]
