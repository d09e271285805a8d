import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from fluwatch.llm import collocations
from fluwatch.llm.collocations import find_collocations
from fluwatch.llm.rolling import span_hashes

SCHEMA = "text string, lang string, phrase string"


def plain_collocations(rows, top=2_000, least=10):
    """The same result from plain counting."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and " " in p}
        scored = []
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 2 * b >= a for longer, b in often.items()):
                continue
            words = phrase.split(" ")
            parts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            scored.append((-score, -a, phrase.encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vocabulary = np.array(["a", "The", "the", "or", "été", "Été", "x\x01", "long" * 9, "b c", "日本"])
    texts = []
    for i in range(120):
        words = rng.choice(vocabulary, int(rng.integers(1, 60)), p=np.array([5, 4, 4, 3, 1, 1, 1, 1, 1, 1]) / 22)
        gaps = rng.choice([" ", "  ", "\t", ". ", "\n", "!"], len(words), p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])
        texts.append(("".join(w + g for w, g in zip(words, gaps)), [None, "en", "fr"][i % 3], "kept out"))
    return texts + [texts[0]] * 12 + [(None, "en", None), ("", "de", None), (" . ", None, None)]


def test_equals_plain_counting(spark, rows):
    got = find_collocations(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows)


def test_small_chunks_and_shared_fingerprints_change_nothing(spark, rows, monkeypatch):
    """Texts are cut into chunks, and only 256 different hashes are left."""
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 2_000)
    monkeypatch.setattr(collocations, "span_hashes", lambda *a: span_hashes(*a) & np.uint64(0xF00000000000000F))
    got = find_collocations(spark.createDataFrame(rows, SCHEMA), top=5)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, top=5)


def test_counts_beyond_64_bits(spark):
    got = find_collocations(spark.createDataFrame([("new york " * 300_000, "en", None)] * 12, SCHEMA), max_words=2).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.score) for r in got] == [
        ("new york", 3_600_000, 3_600_000, 3_600_000, 1_000_000), ("york new", 3_599_988, 3_600_000, 3_600_000, 999_993)]


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_adding_up_takes_little_memory():
    """Under 45 bytes for each sequence of a bucket, which itself has 24."""
    rng, size = np.random.default_rng(1), 50_000
    tables = [np.stack([np.sort(rng.integers(0, 100_000, size, np.uint64)), np.ones(size, np.uint64), np.arange(size, dtype=np.uint64)]) for _ in range(20)]
    rows = pd.DataFrame({"bucket": 0, "chunk": range(20), "words": 1, "n": size, "blob": [collocations._pack(t) for t in tables]})
    tracemalloc.start()
    spots = next(collocations.frequent_spots(iter([rows]), 12))["spots"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found = np.bincount(np.concatenate([t[0] for t in tables]).astype(int))
    assert sum(map(len, spots)) // collocations.SPOT.itemsize == found[found >= 12].sum()
    assert peak < 45 * 20 * size, peak / 20 / size


def peak_bytes(work):
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_counting_a_chunk_takes_little_memory():
    """Under 80 bytes for each word."""
    rng = np.random.default_rng(2)
    text = " ".join(f"w{w}" for w in rng.zipf(1.3, 1_000_000) % 50_000).encode()
    data, langs = np.frombuffer(text, np.uint8), np.array([7], np.uint64)
    n_words = Counter()

    def count():
        for n, table in collocations.count_sequences(data, [len(data)], langs, 3):
            n_words[n] += int(table[1].sum())

    peak = peak_bytes(count)
    assert n_words == {0: 1_000_000, 1: 1_000_000, 2: 999_999, 3: 999_998}
    assert peak < 80 * n_words[0], peak / n_words[0]


def test_lengths_of_a_bucket_are_added_up_one_at_a_time():
    """Sequences of one, two and three words take no more memory together than those of one word."""
    size = 300_000
    blob = collocations._pack(np.stack([np.arange(size, dtype=np.uint64), np.ones(size, np.uint64), np.arange(size, dtype=np.uint64)]))
    rows = pd.DataFrame({"bucket": 0, "chunk": 0, "words": [1, 2, 3], "n": size, "blob": blob})

    def add_up(part):
        for found in collocations.frequent_spots(iter([part]), 2):
            assert not any(map(len, found["spots"]))

    assert peak_bytes(lambda: add_up(rows)) < 1.5 * peak_bytes(lambda: add_up(rows[:1]))
