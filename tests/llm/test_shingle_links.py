import re
from pathlib import Path

import numpy as np
import pytest

from fluwatch.llm.shingle_links import link_sets, shingle_components
from fluwatch.session import OUTPUT_DIR_CONF, session_setting

SCHEMA = "doc_id long, text string, component_id string"


def plain_components(rows, words=5, percent=80):
    """The same result from comparing all pairs."""
    sets = []
    for _, text, _ in rows:
        found = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for g, (doc_id, *_) in zip(group, rows):
        if doc_id is not None:
            ids[g] = min(doc_id, ids.get(g, doc_id))
    return sorted(((r[0], len(s), ids.get(g)) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{i}" for i in range(400)])
    common = list(rng.choice(vocabulary, 150))
    texts = []
    for i in range(260):
        if i % 4 == 0:
            words = list(rng.choice(vocabulary, int(rng.integers(1, 40))))
        elif i % 4 == 1 and texts:
            words = texts[int(rng.integers(len(texts)))].split()
        else:  # edited copies of one text, of which some are linked only through others
            words = list(common)
        for _ in range(int(rng.integers(0, 5))):
            words[int(rng.integers(len(words)))] = str(rng.choice(vocabulary))
        texts.append(" ".join(words))
    rows = [(1_000 - i, t, "own column") for i, t in enumerate(texts)]
    odd = [(1, None, None), (2, "", None), (3, " \n\t", None), (4, "One\x0btwo", None), (5, "one  TWO", None), (None, "one two", None),
           (None, "nobody else", None), (1_000, texts[1], None), rows[7], rows[7], (6, "Été été", None), (7, "été été", None)]
    return rows + odd


@pytest.mark.parametrize("cell_shingles", [4_000_000, 1_500])
def test_equals_all_pairs(spark, rows, cell_shingles):
    got = shingle_components(spark.createDataFrame(rows, SCHEMA), cell_shingles=cell_shingles)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_components(rows)


def test_long_texts_and_the_exact_limit(spark):
    """A text of 80,000 words, and two sets that share 4 shingles of 5."""
    long = " ".join(f"t{i * i % 99_991}" for i in range(80_000))
    rows = [(1, long, None), (2, long + " end", None), (3, "a b c d e f g h", None), (4, "a b c d e f g h i", None), (5, "b c d e f g h i", None)]
    got = shingle_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3}


def test_texts_are_stored_once(spark, rows, scratch_dir):
    with session_setting(spark, OUTPUT_DIR_CONF, scratch_dir):
        shingle_components(spark.createDataFrame(rows, SCHEMA)).collect()
    stored = [spark.read.parquet(str(run)).columns for run in Path(scratch_dir).glob("*/run-*")]
    assert sum("text" in columns for columns in stored) == 1


def test_links_connect_what_is_connected():
    chain = [np.arange(i, i + 20) for i in range(0, 40, 2)]
    links = link_sets([*chain, np.arange(100, 120)], 80)
    assert len(links) == len(chain) - 1 and {x for link in links for x in link} == set(range(len(chain)))


def test_empty_table(spark):
    assert shingle_components(spark.createDataFrame([], SCHEMA)).count() == 0
