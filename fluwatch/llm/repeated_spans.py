"""Exact removal of byte strings that an earlier document already has.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id.  Texts are never compared pairwise:

1. Each string of that length has a least 16-byte gram (by hash).  Neighbouring strings
   with the same least gram form a run, about 18 strings long.  Equal strings lie in
   runs with equal grams, so runs are dealt out by gram.
2. If a whole run also occurs in an earlier document, all its strings are repeats.  This
   settles nearly all of every long repeat.  In each batch of texts only the first of equal
   runs is sent on, so that a passage that many documents share stays small.
3. Where one gram has different runs (the edges of repeats), their bytes are fetched, and
   a suffix array finds strings with a common prefix of ``length`` bytes.
4. A common gram may have more different runs than fit in a task's memory.  Their strings are
   dealt out one by one, by hash, and the least id of each string decides.  Again each
   batch sends on only the first of equal strings.  Where a text repeats a string so closely
   that nothing is left between, as in a line said over and over, all of it is one row.

Texts count as UTF-8 bytes, null as empty.  Null ids come after all others.  Rows that share
an id do not remove each other's text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fluwatch.llm.rolling import span_hashes
from fluwatch.llm.suffixes import suffix_array
from fluwatch.session import new_run_dir

GRAM = 16
BLOCK_BYTES = 2_000_000
CROWD_BYTES = 500_000  # from here on, the runs of one gram are compared string by string
RUN_CHARS, FETCH_CHARS = 32_000_000, 4_000_000  # text taken at once
LAST_ID = (1 << 63) - 1
PLACE_BITS = 40  # a place in a text; the bits above tell texts with one id apart
FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUN = "gram long, run long, doc long, place long, n int, known boolean"
MARK = "doc long, place long, n int"
EDGE = "gram long, doc long, place long, n int, data binary"  # n is negative for strings that are known to repeat


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_tag(data: bytes) -> int:
    return (int(_mix(np.array([hash_bytes(data)], np.uint64))[0]) >> PLACE_BITS + 1) << PLACE_BITS


def hash_bytes(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data)


def find_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(gram, hash of all the run's bytes, first place, strings) of each run."""
    if len(data) < length:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    grams = _mix(words[: len(data) - GRAM + 1] * FACTOR + _mix(words[GRAM - 8 :]))
    width = length - GRAM + 1
    least, size = grams, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    sizes = np.diff(np.r_[starts, len(least)])
    # Hash of a run: its grams times powers of an odd number, from prefix sums modulo 2**64.
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(grams), FACTOR)])
    sums = np.r_[np.uint64(0), np.cumsum(grams * powers[:-1])]
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(grams), np.uint64(pow(int(FACTOR), -1, 1 << 64)))])
    runs = _mix((sums[starts + sizes + width - 1] - sums[starts]) * back[starts])
    return least[starts].view(np.int64), runs.view(np.int64), starts, sizes


def _pieces(batches: Iterator[pd.DataFrame], chars: int) -> Iterator[pd.DataFrame]:
    """Rows in pieces of about ``chars`` characters of text, so that long texts need no more memory."""
    for batch in batches:
        piece = batch["text"].str.len().fillna(0).cumsum().to_numpy() // chars
        cuts = np.flatnonzero(np.diff(piece)) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(batch)]):
            yield batch.iloc[a:b]


def _repeats(doc: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which rows have the keys of a row with a smaller id."""
    order = np.lexsort((doc, *keys))
    new = np.ones(len(doc), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    known = np.zeros(len(doc), bool)
    known[order] = doc[order] > doc[order][new][np.cumsum(new) - 1]
    return known


def _join(at: np.ndarray, doc: np.ndarray, place: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``at``, joined where they touch: the first of each, and its strings."""
    if not len(at):
        return at, n[at]
    heads = np.flatnonzero(np.r_[True, (doc[at][1:] != doc[at][:-1]) | (place[at][1:] != (place + n)[at][:-1])])
    return at[heads], np.add.reduceat(n[at], heads)


def _single_strings(gram: np.ndarray, doc: np.ndarray, place: np.ndarray, n: np.ndarray, length: int) -> pd.DataFrame:
    """EDGE rows of strings with the hash ``gram``."""
    known = _repeats(doc, gram)
    head, merged = _join(np.flatnonzero(known), doc, place, n)
    order = np.flatnonzero(~known)
    order = order[np.lexsort((place[order], doc[order], gram[order]))]
    key, own, at, end = gram[order], doc[order], place[order], (place + n)[order]
    # Equal strings that overlap or touch cover the same bytes as all strings between them.
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]) | (at[1:] >= end[:-1] + length)])
    ends = end[np.r_[starts[1:], len(order)] - 1]
    return pd.DataFrame({
        "gram": np.r_[doc[head], key[starts]],  # the key of known repeats only spreads them
        "doc": np.r_[doc[head], own[starts]], "place": np.r_[place[head], at[starts]],
        "n": np.r_[-merged, ends - at[starts]].astype("int32"), "data": None})


def _runs(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in _pieces(batches, RUN_CHARS):
        parts = []
        for doc, text in zip(batch["doc"], batch["text"]):
            data = (text or "").encode()
            gram, run, start, n = find_runs(data, length)
            if len(gram):
                parts.append(np.stack([gram, run, np.full(len(gram), doc), start + text_tag(data), n]))
        if not parts:
            continue
        gram, run, doc, place, n = np.concatenate(parts, axis=1)
        known = _repeats(doc, run, gram)
        # The key of known repeats only spreads them.
        head, merged = _join(np.flatnonzero(known), doc, place, n)
        rest = ~known
        yield pd.DataFrame({
            "gram": np.r_[gram[rest], gram[head]], "run": np.r_[run[rest], run[head]], "doc": np.r_[doc[rest], doc[head]],
            "place": np.r_[place[rest], place[head]], "n": np.r_[n[rest], merged].astype("int32"),
            "known": np.r_[np.zeros(rest.sum(), bool), np.ones(len(head), bool)],
        })


def _fetch(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Bytes of the runs that are asked for in ``wanted``; of crowded ones, the hash of each string instead."""
    for batch in _pieces(batches, FETCH_CHARS):
        out, strings = [], []
        for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"]):
            data = (text or "").encode()
            tag, hashes = text_tag(data), None
            for w in wanted:
                at, n = w["place"] - tag, w["n"]
                if not 0 <= at < 1 << PLACE_BITS:
                    continue
                if not w["crowded"]:
                    out.append((w["gram"], doc, w["place"], n, data[at : at + n + length - 1]))
                    continue
                if hashes is None:
                    places = np.arange(len(data) - length + 1)
                    hashes = span_hashes(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), places, places + length).view(np.int64)
                own = hashes[at : at + n]
                new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                strings.append(np.stack([own[new], np.full(len(new), doc), w["place"] + new, np.diff(np.r_[new, n])]))
        yield pd.DataFrame(out, columns=["gram", "doc", "place", "n", "data"])
        if strings:
            yield _single_strings(*np.concatenate(strings, axis=1), length)


def _mark_block(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Strings of ``rows`` that also start in one of them with a smaller id."""
    sizes = rows["data"].str.len().to_numpy()
    data = np.frombuffer(b"".join(rows["data"]), np.uint8)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(rows)), sizes)
    order = suffix_array(data, -(-length // 8) * 8)
    order = order[order + length <= ends[owner[order]]]
    # Common prefixes of neighbours: equal in whole words, then in the last one that ends with the string.
    same = np.ones(max(0, len(order) - 1), bool)
    words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    for k in (*range(0, length - 8, 8), length - 8):
        word = words[order + k]
        same &= word[1:] == word[:-1]
    doc = rows["doc"].to_numpy()[owner[order]]
    heads = np.flatnonzero(np.r_[True, ~same])
    least = np.repeat(np.minimum.reduceat(doc, heads), np.diff(np.r_[heads, len(order)]))
    found = np.sort(order[doc > least])
    new = np.flatnonzero(np.r_[True, (found[1:] != found[:-1] + 1) | (owner[found[1:]] != owner[found[:-1]])][: len(found)])
    first = found[new]
    place = rows["place"].to_numpy()[owner[first]] + first - (ends - sizes)[owner[first]]
    return pd.DataFrame({"doc": rows["doc"].to_numpy()[owner[first]], "place": place, "n": np.diff(np.r_[new, len(found)]).astype("int32")})


def _compare(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Suffix arrays over blocks of whole grams, then single strings; both come sorted by gram and id."""
    held: list[pd.DataFrame] = []
    size = 0
    string, least = None, 0  # the last single string, and the least id that has it
    for batch in batches:
        known = batch["n"].to_numpy() < 0
        if known.any():
            yield batch.loc[known, ["doc", "place", "n"]].assign(n=-batch["n"][known])
            batch = batch[~known]
        single = batch["data"].isna().to_numpy()
        if single.any():
            gram, doc = (batch[c].to_numpy()[single] for c in ("gram", "doc"))
            new = np.r_[gram[0] != string, gram[1:] != gram[:-1]]
            first = np.r_[least, doc[new]][np.cumsum(new)]
            string, least = gram[-1], first[-1]
            yield batch.loc[single, ["doc", "place", "n"]][doc > first]
            batch = batch[~single]
        if not len(batch):
            continue
        last = (batch["gram"] == batch["gram"].iloc[-1]).to_numpy()
        size += int(batch["data"].str.len().sum())
        if size >= BLOCK_BYTES and not last.all():
            yield _mark_block(pd.concat([*held, batch[~last]]), length)
            held, size = [batch[last]], int(batch["data"][last].str.len().sum())
        else:
            held.append(batch)
    if held:
        yield _mark_block(pd.concat(held), length)


def _judge(docs: DataFrame, length: int) -> DataFrame:
    """(doc, place, n) of the runs that repeat, and of those still to compare with their ``gram``; ``crowded`` if it has many."""
    # Dealt out once, for both windows.
    runs = docs.mapInPandas(lambda b: _runs(b, length), RUN).repartition("gram", "known")
    by_gram, by_run = Window.partitionBy("gram", "known"), Window.partitionBy("gram", "known", "run")
    repeated = F.col("known") | (F.col("doc") > F.col("first"))
    judged = runs.withColumn("first", F.min("doc").over(by_run)).withColumns({
        "varied": (F.min("run").over(by_gram) != F.max("run").over(by_gram)) & (F.min("doc").over(by_gram) != F.max("doc").over(by_gram)),
        "crowded": F.sum(F.when(~repeated, F.col("n") + (length - 1.0))).over(by_gram) > CROWD_BYTES,
    })
    return judged.filter(repeated | F.col("varied")).select("doc", "place", "n", F.when(~repeated, F.col("gram")).alias("gram"), "crowded")


def _edges(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """What is to be compared (EDGE): runs by gram with their bytes, and single strings by hash without."""
    wanted = marks.filter("gram IS NOT NULL").groupBy("doc").agg(F.collect_list(F.struct("gram", "place", "n", "crowded")).alias("wanted"))
    return docs.join(wanted, "doc").mapInPandas(lambda b: _fetch(b, length), EDGE)


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """(doc, place, n) of strings that cover all repeated bytes; ``docs`` has ``doc`` and ``text``."""
    path = new_run_dir(docs.sparkSession, "repeats")
    _judge(docs, length).write.parquet(path)
    marks = docs.sparkSession.read.parquet(path)
    edges = _edges(docs, marks, length).repartition("gram").sortWithinPartitions(F.col("data").isNull(), "gram", "doc")
    return marks.filter("gram IS NULL").select("doc", "place", "n").unionByName(edges.mapInPandas(lambda b: _compare(b, length), MARK))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) per row of ``docs``: the bytes left, those removed and their runs."""
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), "text")
    marks = find_repeats(keyed.select("doc", "text"), length).groupBy("doc").agg(F.collect_list(F.struct("place", "n")).alias("marks"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, marks):
            data = (text or "").encode()
            if found is None or not len(found):
                out.append((data, 0, 0))
                continue
            tag, change = text_tag(data), np.zeros(len(data) + 1, np.int64)
            for m in found:
                at = m["place"] - tag
                if 0 <= at < 1 << PLACE_BITS:
                    change[at] += 1
                    change[at + m["n"] + length - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((kept, int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return keyed.join(marks, "doc", "left").select("doc_id", F.inline(F.array(cut("text", "marks"))))
