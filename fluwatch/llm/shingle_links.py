"""Near-duplicates by Jaccard similarity of word shingles, from combinations of frequent shingles.

1. Texts with equal shingle sets form a class, which is compared once.
2. Hashed counters of a fixed size order all shingles from rare to frequent.  A set's
   prefix is so long that two linked sets must share either a rare shingle of it or two
   frequent ones that lie in the same slot.  Rare shingles are indexed singly and frequent
   ones in pairs, which are rarer than either.  Slots grow with the set, so the number of
   pairs stays in proportion to it.
3. Classes with an index entry in common and no gap between their sizes meet at the
   smallest of them, their centre, so a group of copies ships each text once and not for
   every entry.
4. Texts that meet are compared exactly.  A comparison reports links that connect whatever
   is connected, never all pairs.  Large groups are cut into cells: first every cell links
   its own texts, then only texts outside the group's main component visit all cells.

A null or empty text has no shingles and is linked with nothing.  Rows with a null id get a
component only through others.  Repeated rows are equal members.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fluwatch.llm.components import connected_components
from fluwatch.llm.rolling import SPACE, sorted_groups, span_hashes, word_bounds
from fluwatch.session import freeze, new_run_dir

TABLE = bytes(SPACE if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
COUNTER_BITS = 20
COUNTER_PARTS = 64
SLOT_SHINGLES = 8
CELL_SHINGLES = 4_000_000
CLASSES_AT_ONCE = 500_000
LINKS = "a long, b long"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``text``; a shorter text is one shingle."""
    data = np.frombuffer((text or "").encode().translate(TABLE), np.uint8)
    starts, ends = word_bounds(data != SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64)
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    at = np.arange(max(1, len(starts) - words + 1))
    return np.unique(span_hashes(hashes, at, np.minimum(at + words, len(starts))))


def _may_miss(size: int, percent: int) -> int:
    """How many of its shingles a set may not share with a linked one."""
    return size - -(-size * percent // 100)


def _slots(size: int, percent: int) -> set[int]:
    """Numbers of slots for a set and for any larger set that it may be linked with."""
    return {1 << max(0, (n // SLOT_SHINGLES).bit_length() - 1) for n in (size, size * 100 // percent)}


def index_entries(shingles: np.ndarray, counts: np.ndarray, frequent: int, percent: int) -> np.ndarray:
    """Hashes of single rare shingles and of pairs of frequent ones that linked sets must share."""
    seen = counts[shingles >> np.uint64(64 - COUNTER_BITS)]
    order = np.lexsort((shingles, seen))
    shingles, rare = shingles[order], int(np.count_nonzero(seen <= frequent))
    need = _may_miss(len(shingles), percent) + 1
    if rare >= need:
        return shingles[:need]
    common, entries = shingles[rare:], [shingles[:rare]]
    for slots in _slots(len(shingles), percent):
        slot = common % np.uint64(slots)
        # The first shingle of a slot makes no pair, so it does not count.
        counted = np.ones(len(common), np.int64)
        counted[np.unique(slot, return_index=True)[1]] = 0
        length = np.searchsorted(rare + np.cumsum(counted), need) + 1
        by_slot = np.argsort(slot[:length], kind="stable")
        chosen, slot = common[:length][by_slot], slot[:length][by_slot]
        for k in range(1, length):
            same = slot[k:] == slot[:-k]
            if not same.any():
                break
            entries.append(span_hashes(np.stack([chosen[:-k][same], chosen[k:][same]], 1).ravel(), *_twos(np.count_nonzero(same))))
    return np.unique(np.concatenate(entries))


def _twos(n: int) -> tuple[np.ndarray, np.ndarray]:
    starts = 2 * np.arange(n)
    return starts, starts + 2


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect whatever is connected, one fewer than its members."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes])
    own = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(own.max(initial=0) + 1, bool)
    links, queue = [], []
    left, rest = np.arange(len(sets)), own
    while len(left):
        if not queue:
            queue, rest, left = [left[0]], rest[sizes[left[0]] :], left[1:]
            continue
        at = queue.pop()
        mine = own[starts[at] : starts[at + 1]]
        marked[mine] = True
        shared = np.add.reduceat(marked[rest], np.cumsum([0, *sizes[left[:-1]]]), dtype=np.int64)
        marked[mine] = False
        near = 100 * shared >= percent * (sizes[at] + sizes[left] - shared)
        if near.any():
            links += [(int(at), int(x)) for x in left[near]]
            queue += list(left[near])
            rest, left = rest[np.repeat(~near, sizes[left])], left[~near]
    return links


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """Number of texts by hashed shingle, in counters of a fixed size."""
    size = (1 << COUNTER_BITS) // COUNTER_PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(seen, shingle_set(text, words) >> np.uint64(64 - COUNTER_BITS), 1)
        yield pd.DataFrame({"part": range(COUNTER_PARTS), "counts": [pa.compress(c.tobytes(), "zstd", asbytes=True) for c in seen.reshape(-1, size)]})

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(pa.decompress(c, 8 * size, "zstd", asbytes=True), np.int64) for c in group["counts"])
        return pd.DataFrame({"part": group["part"][:1], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    parts = texts.select("text").mapInPandas(count, schema).groupBy("part").applyInPandas(add_up, schema).toPandas()
    return np.frombuffer(b"".join(parts.sort_values("part")["counts"]), np.int64)


def _meetings(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(center, class): classes of linkable sizes that share an index entry, at the smallest of them."""
    counts = _frequencies(texts, words)
    frequent = 2 * int(counts.mean()) + 32
    shared = texts.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 31) - 1).astype(np.int32))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()
        for batch in batches:
            entries, owners, sizes = [np.zeros(0, np.uint64)], [], []
            for text, owner in zip(batch["text"], batch["class"]):
                if owner in done:
                    continue
                if len(done) >= CLASSES_AT_ONCE:
                    done.clear()
                done.add(owner)
                shingles = shingle_set(text, words)
                entries.append(index_entries(shingles, shared.value, frequent, percent))
                owners.append(owner)
                sizes.append(len(shingles))
            repeats = [len(e) for e in entries[1:]]
            yield pd.DataFrame({
                "entry": np.concatenate(entries).view(np.int64),
                "size": np.repeat(np.array(sizes, np.int64), repeats),
                "class": np.repeat(np.array(owners, np.int64), repeats),
            })

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entry, size, center = 0, 0, 0  # of the row before; no set has size 0
        for batch in batches:
            if not len(batch):
                continue
            owner = batch["class"].to_numpy()
            entries, sizes = np.r_[entry, batch["entry"]], np.r_[size, batch["size"]]
            new = (entries[1:] != entries[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
            centers = np.r_[center, owner[new]][np.cumsum(new)]
            entry, size, center = entries[-1], sizes[-1], centers[-1]
            apart = centers != owner
            yield pd.DataFrame({"center": centers[apart], "class": owner[apart]}).drop_duplicates()

    entries = texts.select("text", "class").mapInPandas(index, "entry long, size long, class long")
    pairs = entries.repartition("entry").sortWithinPartitions("entry", "size", "class").mapInPandas(meet, "center long, class long")
    pairs = freeze(pairs.distinct())
    return pairs.unionByName(pairs.select("center", F.col("center").alias("class")).distinct())


def _compare(cells: DataFrame, keys: list[str], words: int, percent: int) -> DataFrame:
    """Links within each cell of ``cells`` (keys, class, text)."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, keys):
            owners = group["class"].to_numpy()
            found = np.array(link_sets([shingle_set(t, words) for t in group["text"]], percent), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"a": owners[found[:, 0]], "b": owners[found[:, 1]]})

    return cells.select(*keys, "class", "text").repartition(*keys).sortWithinPartitions(*keys, "class").mapInPandas(links, LINKS)


def link_classes(texts: DataFrame, words: int, percent: int, cell_shingles: int) -> DataFrame:
    """Links (a, b) that connect all linked classes of ``texts`` (row, class, n_shingles, text)."""
    meetings = freeze(_meetings(texts, words, percent))
    met = meetings.select("class").distinct()
    chosen = texts.select("class", "row", "n_shingles").join(met, "class", "left_semi").groupBy("class").agg(F.min(F.struct("row", "n_shingles")).alias("r"))
    chosen = chosen.select("class", "r.row", "r.n_shingles")
    members = meetings.join(chosen, "class")
    cells = members.groupBy("center").agg(F.ceil(F.sum("n_shingles") / cell_shingles).cast("int").alias("cells"))
    placed = freeze(members.join(cells, "center").withColumn("cell", F.pmod(F.xxhash64("class"), F.col("cells")).cast("int")))
    text_of = texts.select("row", "text")

    # The centre visits every cell of its group, which ties their components together.
    everywhere = F.when(F.col("class") == F.col("center"), F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(F.array("cell"))
    first = placed.select("center", "class", "row", F.explode(everywhere).alias("cell")).join(text_of, "row")
    links = freeze(_compare(first, ["center", "cell"], words, percent))

    large = placed.filter("cells > 1")
    if large.isEmpty():
        return links
    roots = connected_components(links).withColumnRenamed("node", "class")
    rooted = large.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    main = rooted.groupBy("center", "root").count().groupBy("center").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    rooted = freeze(rooted.join(main, "center"))
    outside = rooted.filter("root <> main")
    shares = outside.groupBy("center").agg(F.ceil(F.sum("n_shingles") / cell_shingles).cast("int").alias("shares"))
    every_cell = outside.join(shares, "center").select(
        "center", "class", "row", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), F.pmod(F.xxhash64("class", F.lit(1)), "shares").cast("int").alias("share"))
    every_share = rooted.join(shares, "center").select(
        "center", "class", "row", "cell", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    second = every_cell.unionByName(every_share).distinct().join(text_of, "row")
    return links.unionByName(_compare(second, ["center", "cell", "share"], words, percent))


def shingle_components(docs: DataFrame, words: int = 5, percent: int = 80, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    Texts are linked if their shingle sets have a Jaccard similarity of ``percent`` or
    more; component_id is the least id reachable over links.
    """
    @F.pandas_udf("struct<n_shingles:long,class:long>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in texts]
        return pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            "class": np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64),
        })

    path = new_run_dir(docs.sparkSession, "shingle_classes")
    docs.select("doc_id", "text", measure("text").alias("m"), F.monotonically_increasing_id().alias("row")).select(
        "doc_id", "text", "row", "m.*").write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    links = link_classes(rows.filter("n_shingles > 0"), words, percent, cell_shingles)
    roots = connected_components(links).withColumnRenamed("node", "class")
    classes = rows.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least")).join(roots, "class", "left")
    least = F.min("least").over(Window.partitionBy(F.coalesce("root", "class")))
    found = rows.select("doc_id", "n_shingles", "class").join(classes.select("class", least.alias("component_id")), "class", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
