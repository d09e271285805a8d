"""Benchmark items that leak into training texts, reworded ones included.

1. Words of all texts are counted into a fixed number of hashed features, which
   gives their inverse document frequencies.
2. A randomised singular value decomposition of TF-IDF passages, over the words of
   the benchmark, gives a latent space.  It is an index, so it is fitted on a bounded
   sample of texts (``fit_documents``) besides the benchmark itself.
3. Items whose words a text mostly lacks cannot be in it.  If any are left, the text is
   cut into overlapping passages.  Those with enough weight in words of the benchmark are
   projected and compared by cosine with passages of these items.
4. For each near item the longest common subsequence of words decides, over the item
   and over its answer (a column, or else its last sentence).

The benchmark is taken in blocks of ``block_items``, so what is sent to the tasks stays
bounded.  Items under ``MIN_WORDS`` words say too little and are not searched.  Null
texts have no words; repeated items are reported each, repeated texts get equal results.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluwatch.llm.rolling import SPACE, span_hashes, word_bounds

FEATURE_BITS = 18
PASSAGE, STEP = 16, 4
MIN_WORDS = 8
# Words are runs of ASCII letters, digits and any bytes beyond ASCII, in lower case.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
LEAKS = "array<struct<item_id:long,overlap:double,answer_overlap:double>>"


class Limits(NamedTuple):
    weight: float = 0.2  # least share of a passage's weight in words of the benchmark
    cosine: float = 0.55
    overlap: float = 0.7
    answer: float = 0.5


def normalise(text: str | None) -> bytes:
    return (text or "").encode().translate(LOWER)


def hash_words(text: bytes) -> np.ndarray:
    """Feature of each word of a normalised text."""
    chars = np.frombuffer(text, np.uint8)
    return (span_hashes(chars, *word_bounds(chars != SPACE)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _starts(n: int) -> np.ndarray:
    """Passages cover all words; the last one may be shorter."""
    return np.arange(0, max(n - PASSAGE, 0) + STEP, STEP)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each feature, over all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[np.unique(hash_words(normalise(text)))] += 1
                texts += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": np.r_[-1, found], "n": np.r_[texts, seen[found]]})

    counts = docs.select("text").mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    of = dict(zip(counts["feature"], counts["n"]))
    seen = np.zeros(1 << FEATURE_BITS)
    known = counts[counts["feature"] >= 0]
    seen[known["feature"]] = known["n"]
    return np.log((of.get(-1, 0) + 1) / (seen + 1)).astype(np.float32) + np.float32(0.01)


class Item(NamedTuple):
    item_id: int
    words: list[bytes]
    answer: list[bytes]


def _item(item_id: int, text: str | None, answer: str | None) -> Item:
    words = normalise(text).split()
    last = normalise(answer).split() or normalise(re.split(r"[.!?](?:\s+|$)", (text or "").strip().rstrip(".!?"))[-1]).split()
    return Item(item_id, words, last if 3 <= len(last) < len(words) else words[-max(3, len(words) // 3) :])


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        both = row & places.get(word, 0)
        row = (row + both | row - both) & full
    return len(a) - row.bit_count()


class LatentIndex:
    """Items of one benchmark block, their passages in latent space, and the checks."""

    def __init__(self, items: list[Item], idf: np.ndarray, limits: Limits):
        self.items, self.idf, self.limits = items, idf, limits
        features = [hash_words(b" ".join(i.words)) for i in items]
        vocabulary = np.unique(np.concatenate(features))
        self.column = np.full(len(idf), len(vocabulary), np.int32)  # the last column is for all other words
        self.column[vocabulary] = np.arange(len(vocabulary))
        self.probes = [(k, f[s : s + PASSAGE]) for k, f in enumerate(features) for s in _starts(len(f)) if len(f[s : s + PASSAGE]) >= MIN_WORDS]
        self.owner = np.array([k for k, _ in self.probes])
        # How often each word (row) stands in each item (column).
        self.counts = np.zeros((len(vocabulary), len(items)), np.uint8)
        for k, f in enumerate(features):
            found, n = np.unique(self.column[f], return_counts=True)
            self.counts[found, k] = np.minimum(n, 255)
        self.needed = np.array([min(limits.overlap * len(i.words), 255 * limits.overlap) for i in items])
        self.basis = np.zeros((len(vocabulary) + 1, 0), np.float32)

    def project(self, features: np.ndarray, starts: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Passages that begin at ``starts``, as rows over the columns of ``basis``."""
        padded = np.r_[features, np.zeros(PASSAGE, np.int64)]
        places = starts[:, None] + np.arange(PASSAGE)
        weights = self.idf[padded[places]] * (places < len(features))
        return np.einsum("pw,pwk->pk", weights, basis[self.column[padded[places]]], optimize=False)

    def near_starts(self, features: np.ndarray) -> np.ndarray:
        """Starts of passages with enough weight in words of the benchmark."""
        weight = self.idf[features].astype(np.float64) ** 2
        total = np.r_[0, np.cumsum(weight)]
        own = np.r_[0, np.cumsum(weight * (self.column[features] < len(self.basis) - 1))]
        starts = _starts(len(features))
        starts = starts[starts < len(features)]
        ends = np.minimum(starts + PASSAGE, len(features))
        return starts[own[ends] - own[starts] >= self.limits.weight * (total[ends] - total[starts])]

    def sketch(self, features: np.ndarray, starts: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Sum over passages a of a (a . basis), the product of the decomposition's range finder."""
        out = np.zeros_like(basis)
        for at in range(0, len(starts), 256):
            part = starts[at : at + 256]
            rows = self.project(features, part, basis)
            for s, row in zip(part, rows):
                words = features[s : s + PASSAGE]
                np.add.at(out, self.column[words], self.idf[words][:, None] * row)
        out[-1] = 0
        return out

    def fit(self, sample: DataFrame, rank: int, tasks: int = 8) -> None:
        """Randomised decomposition: two passes over the sample with a random, then a better basis."""
        size = min(rank + 8, len(self.basis) - 1)
        basis = np.random.default_rng(0).standard_normal((len(self.basis), size)).astype(np.float32)
        basis[-1] = 0
        texts = sample.select("text").repartition(tasks)
        for _ in range(2):
            def partial(batches: Iterator[pd.DataFrame], basis: np.ndarray = basis) -> Iterator[pd.DataFrame]:
                total = np.zeros_like(basis)
                for batch in batches:
                    for text in batch["text"]:
                        features = hash_words(normalise(text))
                        total += self.sketch(features, self.near_starts(features), basis)
                yield pd.DataFrame({"part": [total.tobytes()]})

            parts = texts.mapInPandas(partial, "part binary").toPandas()["part"]
            total = sum((np.frombuffer(p, np.float32).reshape(basis.shape) for p in parts), np.zeros_like(basis))
            for _, features in self.probes:
                total = total + self.sketch(features, np.zeros(1, np.int64), basis)
            u, _, _ = np.linalg.svd(total, full_matrices=False)
            basis = np.ascontiguousarray(u, np.float32)
        self.basis = basis[:, :rank]
        rows = np.concatenate([self.project(f, np.zeros(1, np.int64), self.basis) for _, f in self.probes])
        self.latent = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def find(self, text: str | None) -> list[tuple[int, float, float]]:
        """(item_id, overlap, answer overlap) of each item that ``text`` contains."""
        normal = normalise(text)
        features = hash_words(normal)
        present = np.unique(self.column[features])
        possible = self.counts[present[present < len(self.counts)]].sum(axis=0, dtype=np.int32) >= self.needed
        if not possible.any():
            return []
        starts = self.near_starts(features)
        probes_left = np.flatnonzero(possible[self.owner])
        latent, owner = self.latent[probes_left], self.owner[probes_left]
        near: set[tuple[int, int]] = set()
        for at in range(0, len(starts), 256):
            part = starts[at : at + 256]
            rows = self.project(features, part, self.basis)
            rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
            places, probes = np.nonzero(rows @ latent.T >= self.limits.cosine)
            near.update(zip(owner[probes].tolist(), part[places].tolist()))
        if not near:
            return []
        words, best = normal.split(), {}
        around: dict[tuple[int, int], set[bytes]] = {}
        for k, start in sorted(near):
            item = self.items[k]
            n = len(item.words)
            reach = -(-n // 16) * 16
            if (start, reach) not in around:
                around[start, reach] = set(words[max(0, start - reach) : start + PASSAGE + 2 * reach])
            # No subsequence is longer than the item's words that occur here at all.
            if sum(map(around[start, reach].__contains__, item.words)) < self.limits.overlap * n:
                continue
            for at in range(max(0, start - n), start + PASSAGE, max(1, n // 4)):
                if best.get(k, (0.0,))[0] == 1:
                    break
                part = words[at : at + n + n // 2]
                overlap = common_subsequence(item.words, part) / n
                if overlap >= self.limits.overlap and overlap > best.get(k, (0.0,))[0]:
                    answer = common_subsequence(item.answer, part) / len(item.answer)
                    if answer >= self.limits.answer:
                        best[k] = (overlap, answer)
        return [(self.items[k].item_id, *found) for k, found in best.items()]


def _leaks(pickled: Broadcast) -> Column:
    @F.pandas_udf(LEAKS)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = pickle.loads(pickled.value)
        for texts in batches:
            yield pd.Series([index.find(t) for t in texts], dtype=object)

    return leaks("text")


def add_leaks(
    docs: DataFrame, benchmark: DataFrame, limits: Limits = Limits(), rank: int = 96, fit_documents: int = 2_000, block_items: int = 2_000
) -> DataFrame:
    """Add ``leaks`` (LEAKS): the items of ``benchmark`` (item_id, text, perhaps answer) in each text of ``docs``."""
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer"))
    blocks = -(-items.count() // block_items)
    idf = inverse_frequencies(docs)
    share = min(1.0, fit_documents / max(1, docs.count()))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        listed = [i for i in (_item(*r) for r in sorted(own, key=str)) if len(i.words) >= MIN_WORDS]
        if not listed:
            continue
        index = LatentIndex(listed, idf, limits)
        index.fit(sample, rank)
        found.append(_leaks(spark.sparkContext.broadcast(cloudpickle.dumps(index))))
    none = F.array().cast(LEAKS)
    return docs.withColumn("leaks", reduce(F.concat, found) if found else none)
