"""Collocations: phrases whose words occur together more often than apart.

1. Texts are joined to large chunks.  Rolling hashes give every sequence of up to
   ``max_words`` words of a chunk a fingerprint.  Equal ones are added up in the chunk, after
   comparing their words, and sent with a pointer to one occurrence.
2. Fingerprints are dealt out by range and added up.  Few reach ``min_count``; only for
   those are the pointers followed, and each chunk's count goes to the phrase that stands
   there.  So two phrases with one fingerprint are told apart.
3. A phrase is scored at its weakest cut, from the counts of both parts, and dropped if
   a longer phrase accounts for most of its occurrences.

Everything is counted per language (null: ``und``).  A null text is empty.  Repeated rows
count each time.  Other columns are ignored.  Texts longer than a chunk are cut where no
phrase can cross.  An empty table, or one without frequent phrases, gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fluwatch.llm.rolling import SPACE, sorted_groups, span_hashes, word_bounds
from fluwatch.session import new_run_dir, session_setting

CHUNK_BYTES = 6_000_000
AT_ONCE = 1 << 17  # bytes, words or phrases that are worked on in one go, which keeps temporary arrays small
PART_BITS = 3  # upper bits of the hashes that are sorted together, for the same reason
BUCKET_BYTES = 8_000_000  # text for each range of fingerprints
BATCH_BYTES = 4_000_000  # of packed texts and counts that a task's Python holds besides what it works on
PLACE_BITS = 21  # places that are sorted at once, beside fingerprints of the other bits
BREAK = 10
# Lower case for A-Z, one byte for everything that ends a piece, spaces for tabs.
TABLE = bytes(BREAK if b in b".,;:!?\n\x0b\x0c\r" else SPACE if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK = "chunk long, langs array<string>, sizes array<long>, data binary"
COUNTED = "bucket long, chunk long, words int, n int, blob binary"
COLUMNS = 3  # of a blob: fingerprints, counts and places of the first word
SPOT = np.dtype([("place", "<u4"), ("words", "<u4"), ("n", "<u4")])


def _cut(data: bytes) -> Iterator[bytes]:
    """Parts of a text, of a chunk's size where its pieces allow it."""
    at = 0
    while len(data) - at > CHUNK_BYTES:
        end = data.rfind(b"\n", at, at + CHUNK_BYTES)
        end = end if end >= 0 else data.find(b"\n", at + CHUNK_BYTES)
        if end < 0:
            break
        yield data[at:end]
        at = end + 1
    yield data[at:]


def join_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of normalised text, languages side by side."""
    texts: dict[str, list[bytes]] = defaultdict(list)
    held, chunk = 0, TaskContext.get().partitionId() << 32

    def send() -> pd.DataFrame:
        parts = [b"\n".join([*t, b""]) for t in texts.values()]
        data = pa.compress(b"".join(parts), "zstd", asbytes=True)
        return pd.DataFrame({"chunk": [chunk], "langs": [list(texts)], "sizes": [[len(p) for p in parts]], "data": [data]})

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for data in _cut(text.encode().translate(TABLE)):
                texts[lang].append(data)
                held += len(data) + 1
                if held >= CHUNK_BYTES:
                    yield send()
                    texts.clear()
                    held, chunk = 0, chunk + 1
    if texts:
        yield send()


def _find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a chunk."""
    starts, ends = word_bounds((data != SPACE) & (data != BREAK))
    return starts.astype(np.int32), ends.astype(np.int32)


def _sorted_parts(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted upper bits of ``keys`` and where they stood, part by part; faster than sorting indirectly."""
    places = np.uint64(PLACE_BITS)
    part = (keys >> np.uint64(64 - PART_BITS)).astype(np.uint8)
    for p in range(1 << PART_BITS):
        every = np.flatnonzero(part == p).astype(np.int32)
        for at in range(0, len(every), 1 << PLACE_BITS):
            chosen = every[at : at + (1 << PLACE_BITS)]
            both = keys[chosen] >> places << places | np.arange(len(chosen), dtype=np.uint64)
            both.sort()
            yield both >> places, chosen[both & np.uint64((1 << PLACE_BITS) - 1)]


def _equal_to_previous(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Which of the ``equal`` spans have the bytes of the span before them, compared eight at a time."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = ends - starts
    equal = equal & np.r_[False, size[1:] == size[:-1]]
    every = np.flatnonzero(equal)
    for at in range(0, len(every), AT_ONCE):
        left, done = every[at : at + AT_ONCE], 0
        while len(left):
            rest = np.minimum(size[left] - done, 8).astype(np.uint64)
            mask = ~np.uint64(0) >> (np.uint64(64) - rest * np.uint64(8))
            same = (eight[starts[left] + done] ^ eight[starts[left - 1] + done]) & mask == 0
            equal[left[~same]] = False
            done += 8
            left = left[same & (size[left] > done)]
    return equal


def _number_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A number for each word, so that equal numbers mean equal words."""
    numbers, given = np.empty(len(hashes), np.int32), 0
    for key, place in _sorted_parts(hashes):
        known = _equal_to_previous(data, starts[place], ends[place], np.r_[False, key[1:] == key[:-1]])
        numbers[place] = np.cumsum(~known) + given
        given += np.count_nonzero(~known)
    return numbers


def _hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes or of word hashes, from ascending starts and ends."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(values) + AT_ONCE, AT_ONCE))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            at = starts[a]
            out[a:b] = span_hashes(values[at : ends[b - 1]].astype(np.uint64) + np.uint64(1), starts[a:b] - at, ends[a:b] - at)
    return out


def count_sequences(data: np.ndarray, sizes: list[int], langs: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, table) of the distinct word sequences of a chunk, with a row for each of COLUMNS.

    ``sizes`` and ``langs`` are the bytes and the hash of each language.  Tables are sorted by
    fingerprint.  A sequence of no words stands for all words of a language.  Sequences that
    share a fingerprint but not their words are listed apart.
    """
    starts, ends = _find_words(data)
    if not len(starts):
        return
    lang = np.searchsorted(np.cumsum(sizes), starts, "right").astype(np.int32)
    piece = np.searchsorted(np.flatnonzero(data == BREAK), starts).astype(np.int32)
    hashes = _hash_spans(data, starts, ends)
    word = _number_words(data, starts, ends, hashes)
    del starts, ends

    found, first, n_words = np.unique(lang, return_index=True, return_counts=True)
    order = np.argsort(langs[found])
    yield 0, np.stack([langs[found] >> np.uint64(PLACE_BITS), n_words.astype(np.uint64), first.astype(np.uint64)])[:, order]
    for n in range(1, max_words + 1):
        every = np.flatnonzero(piece[: len(piece) - n + 1] == piece[n - 1 :]).astype(np.int32)
        keys = _hash_spans(hashes, every, every + n)
        keys += langs[lang[every]]
        for key, order in _sorted_parts(keys):
            place = every[order]
            same = (key[1:] == key[:-1]) & (lang[place[1:]] == lang[place[:-1]])
            for k in range(n):
                same &= word[place[1:] + k] == word[place[:-1] + k]
            heads = np.flatnonzero(np.r_[True, ~same])
            yield n, np.stack([key[heads], np.diff(np.r_[heads, len(place)]).astype(np.uint64), place[heads].astype(np.uint64)])


def _pack(table: np.ndarray) -> bytes:
    """Differences of fingerprints, then bytes of equal weight side by side, which compresses well."""
    table = np.concatenate([np.diff(table[:1], prepend=np.uint64(0)), table[1:]])
    return pa.compress(np.ascontiguousarray(table).view(np.uint8).reshape(COLUMNS, -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpack(blob: bytes, n: int) -> np.ndarray:
    data = np.frombuffer(pa.decompress(blob, 8 * COLUMNS * n, "zstd", asbytes=True), np.uint8)
    table = np.ascontiguousarray(data.reshape(COLUMNS, 8, n).transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
    return np.concatenate([np.cumsum(table[:1], axis=1, dtype=np.uint64), table[1:]])


def frequent_spots(batches: Iterator[pd.DataFrame], min_count: int) -> Iterator[pd.DataFrame]:
    """Pointers (SPOT) to the sequences of each chunk whose fingerprints reach ``min_count``, from rows sorted by bucket and words."""
    for group in sorted_groups(batches, ["bucket", "words"]):
        ends, out = np.cumsum(group["n"].to_numpy()), []
        starts = ends - group["n"].to_numpy()
        key = np.empty(ends[-1], np.uint64)
        n, place = np.empty((2, ends[-1]), np.uint32)
        for a, b, blob in zip(starts, ends, group["blob"]):
            key[a:b], n[a:b], place[a:b] = _unpack(blob, b - a)
        order = np.argsort(key)
        key = key[order]
        heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        often = np.zeros(len(key), bool)
        often[order] = np.repeat(np.add.reduceat(n[order], heads, dtype=np.int64) >= min_count, np.diff(np.r_[heads, len(key)]))
        del key, order, heads
        for a, b, words in zip(starts, ends, group["words"]):
            spots = np.zeros(np.count_nonzero(often[a:b]), SPOT)
            spots["place"], spots["words"], spots["n"] = place[a:b][often[a:b]], words, n[a:b][often[a:b]]
            out.append(spots.tobytes())
        yield pd.DataFrame({"chunk": group["chunk"].to_numpy(), "spots": out})


def frequent_sequences(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """(lang, phrase, words, n) of word sequences that occur ``min_count`` times or more.

    The empty phrase counts all words.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "collocation_texts")  # written, so that chunks stay the same
    texts = docs.filter("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    texts.mapInPandas(join_texts, CHUNK).write.parquet(path)
    chunks = spark.read.parquet(path)
    size = chunks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = (size // BUCKET_BYTES).bit_length()
    # Short fingerprints take less room; these still tell a thousand times the data's sequences apart.
    spare = max(0, 64 - PLACE_BITS - size.bit_length() - 10)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, langs, sizes, data in zip(*(batch[c] for c in ("chunk", "langs", "sizes", "data"))):
                hashes = np.array([int.from_bytes(hashlib.blake2b(t.encode(), digest_size=8).digest(), "little") for t in langs], np.uint64)
                text = np.frombuffer(pa.decompress(data, int(sum(sizes)), "zstd", asbytes=True), np.uint8)
                for n, table in count_sequences(text, sizes, hashes, max_words):
                    table[0] >>= np.uint64(spare)
                    bucket = table[0] >> np.uint64(64 - PLACE_BITS - spare - bits)
                    cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1), len(bucket)]
                    rows = [(int(bucket[a]), chunk, n, b - a, _pack(table[:, a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
                    yield pd.DataFrame(rows, columns=["bucket", "chunk", "words", "n", "blob"])

    def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                spots = np.frombuffer(b"".join(row["spots"]), SPOT)
                text = pa.decompress(row["data"], sum(row["sizes"]), "zstd", asbytes=True)
                starts, ends = _find_words(np.frombuffer(text, np.uint8))
                for at in range(0, len(spots), AT_ONCE):
                    place, words, n = (spots[c][at : at + AT_ONCE].astype(np.int64) for c in SPOT.names)
                    first = starts[place]
                    last = np.where(words > 0, ends[place + np.maximum(words, 1) - 1], first)
                    lang = np.searchsorted(np.cumsum(row["sizes"]), first, "right")
                    phrases = [b" ".join(text[a:b].split()) for a, b in zip(first.tolist(), last.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["langs"], pa.string()).take(pa.array(lang)), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(words.astype(np.int32)), pa.array(n)],
                        ["lang", "phrase", "words", "n"])

    counted = chunks.mapInPandas(count, COUNTED)
    spots = counted.repartition("bucket", "words").sortWithinPartitions("bucket", "words").mapInPandas(lambda b: frequent_spots(b, min_count), "chunk long, spots binary")
    found = chunks.join(spots.groupBy("chunk").agg(F.collect_list("spots").alias("spots")), "chunk")
    phrases = found.mapInArrow(read_phrases, "lang string, phrase string, words int, n long")
    return phrases.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _span(first: str, size: str) -> Column:
    return F.expr(f"array_join(slice(parts, {first}, {size}), ' ')")


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2_000, share: float = 0.5) -> DataFrame:
    """The best phrases of two to ``max_words`` words of each language, from ``text`` and ``lang``.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of
    the two parts at its weakest cut, all words ``n`` of the language, and
    ``score`` = floor(1,000,000 * a * a / (l * r)).  A phrase is dropped if a longer one that
    contains it occurs at least ``share`` times as often.
    """
    path = new_run_dir(docs.sparkSession, "collocation_counts")
    with session_setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        frequent_sequences(docs, max_words, min_count).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    words = F.col("words")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    inner = phrases.filter("words > 2").select("lang", "parts", "a", F.explode(F.sequence(F.lit(2), words - 1)).alias("size"), "words")
    inner = inner.select("lang", "parts", "a", "size", F.explode(F.sequence(F.lit(1), words - F.col("size") + 1)).alias("first"))
    inner = inner.select("lang", _span("first", "size").alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") < share * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "parts", "words", F.explode(F.sequence(F.lit(1), words - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _span("1", "k").alias("left"), _span("k + 1", "words - k").alias("right"))
    part = counts.filter("words > 0")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals, since the products pass 64 bits.
    score = F.expr("(1000000 * CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("words = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
