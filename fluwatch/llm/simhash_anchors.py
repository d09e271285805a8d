"""SimHash near-duplicates through the codewords of a covering code.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most one
bit of some window, if the 64 bits are cut into ``max_bits // 2 + 1`` windows.
The anchors of a window are the codewords of its Hamming code.  That code is
perfect with covering radius 1: every value has an anchor at distance 0 or 1.  So
each fingerprint goes to every anchor within 2 (the radius plus one bit), and two
linked fingerprints always meet.  For three bits these are 2 windows of 31 bits,
each with 2**26 anchors, of which a fingerprint visits at most 16.

Equal fingerprints are merged first, so exact copies cost nothing more, and an
anchor reports the links of a spanning forest, never all pairs of a group.

A null or empty text has no shingles and fingerprint 0, which is linked like any
other.  Rows with a null id get a component only through others (null if all ids
are null).  Repeated rows are equal members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluwatch.llm.columns import set_aside
from fluwatch.llm.components import connected_components
from fluwatch.session import freeze, new_run_dir

SMALL_GROUP = 16
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int, seed: int = 42) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    rows = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(row), seed) for row in rows), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints("text"))


def _anchors(window: int, width: int) -> Column:
    """Anchors of one window of ``fingerprint`` within distance 2, marked with the window's number."""
    checks = (width + 1).bit_length() - 1
    length = (1 << checks) - 1
    x = F.shiftrightunsigned("fingerprint", window * width).bitwiseAND(F.lit((1 << length) - 1))
    # Bit p - 1 is place p of the code; the syndrome is the place to flip to reach a codeword.
    syndrome = sum(
        (F.bit_count(x.bitwiseAND(F.lit(sum(1 << (p - 1) for p in range(1, length + 1) if p >> c & 1)))) % 2) * (1 << c)
        for c in range(checks)
    )
    flips = [[0]] + [
        [1 << (s - 1)] + [1 << (p - 1) | 1 << ((p ^ s) - 1) for p in range(1, length + 1) if p < p ^ s]
        for s in range(1, length + 1)
    ]
    table = F.array(*[F.array(*[F.lit(v).cast("long") for v in row]) for row in flips])
    return F.transform(F.get(table, syndrome), lambda flip: F.struct(F.lit(window).alias("window"), x.bitwiseXOR(flip).alias("anchor")))


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``prints``, one fewer than its members."""
    links, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
    return links


def _compare(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each anchor; rows come sorted by anchor, and a group may span batches."""
    held: list[pd.DataFrame] = []

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        window, anchor, prints = (rows[c].to_numpy() for c in ("window", "anchor", "fingerprint"))
        starts = np.flatnonzero(np.r_[True, (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])])
        sizes = np.diff(np.r_[starts, len(rows)])
        group, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
        found = []
        small = np.flatnonzero((size > 1) & (size <= SMALL_GROUP))
        for k in range(1, SMALL_GROUP):
            a, b = small[:-k], small[k:]
            near = (group[a] == group[b]) & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)
            found.append(np.stack([prints[a[near]], prints[b[near]]], axis=1))
        for at, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
            found.append(np.array(_forest(prints[at : at + n], max_bits), np.int64).reshape(-1, 2))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()

    for batch in batches:
        if not len(batch):
            continue
        last = (batch["window"] == batch["window"].iloc[-1]) & (batch["anchor"] == batch["anchor"].iloc[-1])
        if last.all() and held and (held[0][["window", "anchor"]].iloc[0] == batch[["window", "anchor"]].iloc[0]).all():
            held.append(batch)
            continue
        ready = pd.concat([*held, batch[~last]])
        held = [batch[last]]
        if len(ready):
            yield links(ready)
    if held:
        yield links(pd.concat(held))


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""
    windows = max_bits // 2 + 1
    width = 64 // windows
    places = F.concat(*[_anchors(w, width) for w in range(windows)])
    visits = prints.select("fingerprint", F.explode(places).alias("at")).select("at.window", "at.anchor", "fingerprint")
    grouped = visits.repartition("window", "anchor").sortWithinPartitions("window", "anchor")
    return grouped.mapInPandas(lambda batches: _compare(batches, max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row; component_id is the least id reachable over links."""
    prints = freeze(add_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    return prints.join(component_ids(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def component_ids(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(fingerprint, root, component_id) per distinct fingerprint of ``prints``.

    ``root`` is a fingerprint of the component and tells components apart.  Their ids
    may not: they are equal if several components have the same least id or none.
    """
    firsts = freeze(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = freeze(connected_components(link_fingerprints(firsts, max_bits)).withColumnRenamed("node", "fingerprint"))
    members = firsts.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return members.join(least, "root").select("fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the least id stays.

    Groups stay apart even if their least ids are equal or null.

    Of rows that share both id and fingerprint one stays, whichever comes first.
    """
    path = new_run_dir(docs.sparkSession, "fingerprints")  # written, so that each is computed once
    add_fingerprint(set_aside(docs), shingle, "_print").drop("text").write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    prints = freeze(marked.select("doc_id", F.col("_print").alias("fingerprint")))
    first = prints.join(component_ids(prints, max_bits), "fingerprint").filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = first.groupBy("root").agg(F.min("component_id").alias("_first"), F.min("fingerprint").alias("_chosen"))
    return (marked.join(chosen, F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("_print") == F.col("_chosen")))
            .dropDuplicates(["doc_id", "_print"]).select("_row.*"))
