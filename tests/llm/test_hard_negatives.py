import numpy as np
import pytest
from pyspark.sql import functions as F

from fluwatch.llm import hard_negatives
from fluwatch.llm.hard_negatives import Anchors, Rows, encode, mine_hard_negatives, rotations

SCHEMA = "vec_id long, vector array<float>, label int, rank string"


def plain_negatives(rows, scale=256):
    """The same result from scoring everything."""
    usable = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    table = np.zeros((len(usable), max(len(r[1]) for r in usable)), np.int64)
    for line, r in zip(table, usable):
        line[: len(r[1])] = np.floor(scale * np.array(r[1], np.float32).astype(float))
    out = []
    for anchor, (anchor_id, _, label, _) in zip(table, usable):
        if anchor_id % 10:
            continue
        ranked = sorted((-int(anchor @ v), r[0], r[2]) for v, r in zip(table, usable))
        for top, positive, _ in [x for x in ranked if x[2] == label and x[1] != anchor_id][:5]:
            fits = [x for x in ranked if x[2] != label and 80 * -top <= 100 * -x[0] <= 100 * -top][:5]
            out += [(anchor_id, positive, k, negative, -top, -score) for k, (score, negative, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((6, 70))
    vectors = centers[rng.integers(0, 6, 400)] + 0.4 * rng.standard_normal((400, 70))
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "own column") for i, v in enumerate(vectors)]
    ties = [(1_000 + i, rows[0][1], i % 3, None) for i in range(30)]
    odd = [(2_000, None, 1, None), (2_010, [1.0, None], 1, None), (2_020, [float("nan")], 1, None), (2_030, [float("-inf")], 1, None),
           (2_040, [0.5] * 3, None, None), (None, [0.5] * 3, 1, None), (2_050, [2.0] * 3, 1, None), (2_060, [0.0] * 70, 2, None), (2_070, [], 0, None)]
    return rows + ties + odd


@pytest.mark.parametrize("block", [4_096, 20])
def test_equals_scoring_everything(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)


def test_intervals_hold_the_product_and_are_narrow():
    vectors = np.random.default_rng(2).integers(-300, 300, (500, 128))
    turns, ids = rotations(128), np.arange(500)
    low, high = Anchors(ids[:40], ids[:40], vectors[:40], turns).intervals(slice(0, 40), Rows(ids, ids, vectors, *encode(vectors, turns)))
    products = vectors[:40] @ vectors.T
    assert ((low <= products) & (products <= high)).all()
    # Each of six codes leaves about 0.6 of the length, so 0.05 of it remains to either side, and some rounding.
    lengths = np.linalg.norm(vectors, axis=1)
    assert np.median((high - low) / np.outer(lengths[:40], lengths)) < 0.15


def test_no_rows_and_no_anchors(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame(rows[:9], SCHEMA), F.lit(False)).count() == 0
