"""Hard negatives for contrastive training: near vectors that carry another label.

Every vector is stored with one-bit codes.  The vector is rotated and only the signs are
kept, together with their alignment: how far the vector reaches along the code vector.
What is left over is rotated and coded again, ``LEVELS`` times.  An anchor's product with
a vector is then estimated from counts of common bits.  By the Cauchy-Schwarz inequality the
estimate is off by no more than the length of the last residual times that of the anchor,
plus the anchor's own rounding.  So a vector whose interval lies outside the wanted range
is skipped for certain, and the others are scored exactly, in integers.

Anchors are taken in blocks of ``BLOCK_ANCHORS``, which is all that tasks are sent.  Each
task keeps the best few vectors for every anchor, whatever label holds most of the rows.

Vectors without an id, label or components, or with a null or infinite component, take no
part.  Shorter vectors count as filled up with zeros.  Rows that share an id are all
candidates, but none is its own positive, and one of them serves as anchor.  Extra columns
are ignored.  An empty table, or one without anchors, gives no rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fluwatch.session import freeze, new_run_dir

LEVELS = 6
ANCHOR_BITS = 8
BLOCK_ANCHORS = 4_096
ROWS_AT_ONCE = 2_048
ANCHORS_AT_ONCE = 64
INDEX = "vec_id long, label long, vector binary, codes binary, alignment binary"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def rotations(dimensions: int) -> np.ndarray:
    """One orthogonal matrix for each level."""
    random = np.random.default_rng(0)
    return np.stack([np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0] for _ in range(LEVELS)])


def encode(vectors: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits (rows, levels, 64-bit words), and alignments followed by the last residual's length."""
    rest, side = vectors.astype(np.float64), np.sqrt(vectors.shape[1])
    codes, lengths = [], []
    for turn in turns:
        rotated = rest @ turn
        signs = rotated >= 0
        lengths.append(np.abs(rotated).sum(axis=1) / side)
        rest = rest - (lengths[-1][:, None] * np.where(signs, 1, -1) / side) @ turn.T
        codes.append(np.packbits(signs, axis=1, bitorder="little").view(np.uint64))
    return np.stack(codes, axis=1), np.stack([*lengths, np.linalg.norm(rest, axis=1)], axis=1)


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    alignment: np.ndarray


def _rows(batch: pd.DataFrame, dimensions: int) -> Rows:
    def table(name: str, dtype: type, *shape: int) -> np.ndarray:
        return np.frombuffer(b"".join(batch[name]), dtype).reshape(len(batch), *shape)

    return Rows(
        batch["vec_id"].to_numpy(), batch["label"].to_numpy(), table("vector", np.int64, dimensions),
        table("codes", np.uint64, LEVELS, dimensions // 64), table("alignment", np.float64, LEVELS + 1))


class Anchors:
    """A block of anchors, prepared for estimates against coded vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, turns: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        rotated = np.einsum("ad,lde->lae", vectors.astype(np.float64), turns)
        half = (1 << ANCHOR_BITS - 1) - 1
        self.step = np.maximum(np.abs(rotated).max(axis=2), 1e-300) / half
        steps = np.rint(rotated / self.step[:, :, None])
        self.error = np.linalg.norm(rotated - steps * self.step[:, :, None], axis=2)
        self.length = np.linalg.norm(vectors, axis=1)
        raised = (steps + half + 1).astype(np.uint8)
        self.total, self.half = raised.sum(axis=2, dtype=np.int64), half + 1
        # Bit b of every component, packed like the codes.
        self.planes = np.stack([np.packbits(raised >> b & 1, axis=2, bitorder="little").view(np.uint64) for b in range(ANCHOR_BITS)])

    def intervals(self, part: slice, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the products of some anchors with ``rows``."""
        dimensions = rows.vectors.shape[1]
        estimate = np.zeros((len(self.ids[part]), len(rows.ids)))
        error = self.length[part, None] * rows.alignment[:, -1]
        for level in range(LEVELS):
            common = np.zeros(estimate.shape, np.int32)
            for bit, plane in enumerate(self.planes[:, level, part]):
                for word in range(dimensions // 64):
                    common += np.bitwise_count(plane[:, None, word] & rows.codes[:, level, word]).astype(np.int32) << bit
            positive = np.bitwise_count(rows.codes[:, level]).sum(axis=1, dtype=np.int64)
            signed = 2 * common - self.total[level, part, None] - self.half * (2 * positive - dimensions)
            estimate += signed * (self.step[level, part, None] / np.sqrt(dimensions)) * rows.alignment[:, level]
            error += self.error[level, part, None] * rows.alignment[:, level]
        error = error * (1 + 1e-6) + 1e-6 * self.length[part, None] * np.linalg.norm(rows.vectors, axis=1) + 1e-6
        return estimate - error, estimate + error


class Best:
    """The ``count`` best (score, id) of each of several lists; equal scores go to the smaller id."""

    def __init__(self, lists: int, count: int):
        self.found = [np.zeros((0, 2), np.int64)] * lists
        self.least = np.full(lists, -np.inf)  # no worse score is of use
        self.count = count

    def add(self, which: int, scores: np.ndarray, ids: np.ndarray) -> None:
        both = np.concatenate([self.found[which], np.stack([scores, ids], axis=1)])
        both = both[np.lexsort((both[:, 1], -both[:, 0]))[: self.count]]
        self.found[which] = both
        if len(both) == self.count:
            self.least[which] = both[-1, 0]

    def frame(self) -> pd.DataFrame:
        rows = np.concatenate(self.found)
        return pd.DataFrame({"list": np.repeat(np.arange(len(self.found)), [len(f) for f in self.found]), "score": rows[:, 0], "vec_id": rows[:, 1]})


def _blocks(batches: Iterator[pd.DataFrame], dimensions: int) -> Iterator[Rows]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield _rows(batch.iloc[at : at + ROWS_AT_ONCE], dimensions)


def _best(index: DataFrame, search, count: int) -> DataFrame:
    """The best of each list over all tasks, ranked from 1."""
    order = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    found = index.mapInPandas(search, "list long, score long, vec_id long")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def build_index(vectors: DataFrame, scale: int) -> tuple[DataFrame, np.ndarray]:
    """Whole-numbered vectors floor(scale * x) with their codes, and the rotations."""
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(
        F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    dimensions = -(-longest // 64) * 64
    turns = rotations(dimensions)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.zeros((len(batch), dimensions), np.int64)
            for row, vector in zip(table, batch["vector"]):
                row[: len(vector)] = vector
            codes, alignment = encode(table, turns)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "label": batch["label"],
                **{name: [r.tobytes() for r in t] for name, t in (("vector", table), ("codes", codes), ("alignment", alignment))}})

    whole_rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    return freeze(whole_rows.mapInPandas(code, INDEX)), turns


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """RESULT: the best negatives for each of an anchor's best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``; ``anchors`` tells which rows are
    anchors.  Scores are products of the vectors times ``scale``, rounded down, whose
    components stay below 2**28.  A negative has another label than the anchor and scores
    between ``percent`` percent of the positive and the positive itself.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard_negatives")
    index, turns = build_index(vectors, scale)
    dimensions = turns.shape[1]
    chosen = index.filter(anchors)
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    spark.createDataFrame([], RESULT).write.parquet(path)
    for block in range(blocks):
        own = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        own = own.sort_values(["vec_id", "vector"]).drop_duplicates("vec_id")
        if not len(own):
            continue
        rows = _rows(own, dimensions)
        shared = spark.sparkContext.broadcast(cloudpickle.dumps(Anchors(rows.ids, rows.labels, rows.vectors, turns)))

        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block = pickle.loads(shared.value)
            best = Best(len(block.ids), positives)
            for rows in _blocks(batches, dimensions):
                for at in range(0, len(block.ids), ANCHORS_AT_ONCE):
                    part = slice(at, at + ANCHORS_AT_ONCE)
                    _, high = block.intervals(part, rows)
                    near = (high >= best.least[part, None]) & (block.labels[part, None] == rows.labels) & (block.ids[part, None] != rows.ids)
                    for i in np.flatnonzero(near.any(axis=1)):
                        hits = np.flatnonzero(near[i])
                        best.add(at + i, rows.vectors[hits] @ block.vectors[at + i], rows.ids[hits])
            yield best.frame()

        found = _best(index, nearest, positives).toPandas().sort_values(["list", "rank"])
        pairs = spark.sparkContext.broadcast((found["list"].to_numpy(), found["score"].to_numpy()))

        def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block, (anchor, top) = pickle.loads(shared.value), pairs.value
            best = Best(len(anchor), negatives)
            first = np.searchsorted(anchor, np.arange(len(block.ids) + 1))
            most = np.full(len(block.ids), -np.inf)
            most[anchor[::-1]] = top[::-1]  # positives are sorted, so each anchor keeps its best one
            for rows in _blocks(batches, dimensions):
                least = np.full(len(block.ids), np.inf)
                np.minimum.at(least, anchor, np.maximum(best.least, top * (percent / 100) - 1))
                for at in range(0, len(block.ids), ANCHORS_AT_ONCE):
                    part = slice(at, at + ANCHORS_AT_ONCE)
                    low, high = block.intervals(part, rows)
                    near = (high >= least[part, None]) & (low <= most[part, None]) & (block.labels[part, None] != rows.labels)
                    for i in np.flatnonzero(near.any(axis=1)):
                        hits = np.flatnonzero(near[i])
                        scores = rows.vectors[hits] @ block.vectors[at + i]
                        for pair in range(first[at + i], first[at + i + 1]):
                            fits = (100 * scores >= percent * top[pair]) & (scores <= top[pair]) & (scores >= best.least[pair])
                            if fits.any():
                                best.add(pair, scores[fits], rows.ids[hits[fits]])
            yield best.frame()

        listed = pd.DataFrame({
            "list": np.arange(len(found)), "anchor_id": rows.ids[found["list"]], "positive_id": found["vec_id"].to_numpy(), "positive_score": found["score"].to_numpy()})
        if len(listed):
            _best(index, between, negatives).join(spark.createDataFrame(listed), "list").select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
