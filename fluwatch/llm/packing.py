"""Packing of token streams into fixed windows with bounded memory.

Each task keeps a fixed number of open windows.  A document's piece goes to the
window that it fills best.  If none has room, the fullest is topped up with the
head of the piece and emitted, and the rest goes on.  At the end of a partition the
open windows are merged, which leaves at most one that is not full; it is cut into
sequences whose lengths are powers of two, so nothing is padded.

A null text is an empty document, which is its end token alone.  Repeated rows are
packed each for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

ID_BYTES = 4  # ids are unsigned, little-endian
CACHED_WORDS = 600_000  # about 120 MB
SHORT_WORD = 8  # shorter words come back most, so they outlast a full cache
# Tokens never span a letter and the full stop or comma after it.
WORD_END = re.compile("[.,](?=[ \\n])(?<=[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f].)")
TEXTS_AT_ONCE = 256
MARK = "\0"  # between words that are encoded in one call
PIECES_AT_ONCE = 2_000
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, bytes, int]  # document, start, ids, tokens of the document


def split_words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
        text = text.lower()  # as the tokenizer does, for these characters; fewer distinct words
    except UnicodeEncodeError:
        pass
    return WORD_END.sub(lambda m: " " + m[0], text).replace("\n", " ").split(" ")


class WordEncoder:
    """Ids of texts, from the ids of their words.

    Only for tokenizers that lower-case and whose tokens never cross white space, which they drop.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.mark = self._ids([MARK])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one call for all unless a word has the mark itself."""
        ids = self._ids([f" {MARK} ".join(words)])[0]
        marks = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.mark, "<u4")) if len(self.mark) == ID_BYTES else []
        if len(marks) != len(words) - 1:
            return self._ids(words)
        ends = (marks * ID_BYTES).tolist()
        return [ids[a:b] for a, b in zip([0, *(e + ID_BYTES for e in ends)], [*ends, len(ids)])]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [split_words(t) for t in texts[at : at + TEXTS_AT_ONCE]]
            new = set().union(*split).difference(self.known)
            if len(self.known) + len(new) > CACHED_WORDS:
                short = {w: ids for w, ids in self.known.items() if len(w) <= SHORT_WORD}
                self.known = short if 2 * len(short) < CACHED_WORDS else {}
                new = set().union(*split).difference(self.known)
            if new:
                ordered = list(new)
                self.known.update(zip(ordered, self._encode_words(ordered)))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


class Windows:
    """Open windows of one task; ``done`` collects finished sequences as lists of pieces."""

    def __init__(self, size: int, count: int):
        self.size, self.count = size, count
        self.open: list[tuple[int, list[Piece]]] = []  # free places, pieces
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        doc, start, ids, total = piece
        while ids:
            n = len(ids) // ID_BYTES
            if n >= self.size:
                take, target = self.size, None
            else:
                fits = [i for i, (free, _) in enumerate(self.open) if free >= n]
                if not fits and len(self.open) < self.count:
                    self.open.append((self.size, []))
                    fits = [len(self.open) - 1]
                target = min(fits or range(len(self.open)), key=lambda i: self.open[i][0])
                take = min(n, self.open[target][0])
            head, ids = (doc, start, ids[: take * ID_BYTES], total), ids[take * ID_BYTES :]
            start += take
            if target is None:
                self.done.append([head])
                continue
            free, pieces = self.open[target]
            pieces.append(head)
            self.open[target] = (free - take, pieces)
            if free == take:
                self.done.append(self.open.pop(target)[1])

    def close(self) -> None:
        """Merge what is open and cut the rest to powers of two."""
        left = [p for _, pieces in sorted(self.open, key=lambda w: w[0]) for p in pieces]
        self.open = []
        total = sum(len(p[2]) for p in left) // ID_BYTES
        while total:
            room = length = min(self.size, 1 << (total.bit_length() - 1))
            sequence = []
            while room:
                doc, start, ids, tokens = left.pop(0)
                take = min(room, len(ids) // ID_BYTES)
                sequence.append((doc, start, ids[: take * ID_BYTES], tokens))
                room -= take
                if take * ID_BYTES < len(ids):
                    left.insert(0, (doc, start + take, ids[take * ID_BYTES :], tokens))
            self.done.append(sequence)
            total -= length


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096, open_windows: int = 64) -> DataFrame:
    """Pieces of packed sequences: SCHEMA, one row per piece, from ``doc_id`` and ``text``.

    ``ids`` holds the piece's token ids; ``size`` is a power of two.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        # All tasks of a worker process share this value, so they also share the encoder put into it.
        model = docs.sparkSession.sparkContext.broadcast({"tokenizer": f.read()})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = model.value
        if "encoder" not in shared:
            shared["encoder"] = WordEncoder(shared["tokenizer"])
        encoder, windows = shared["encoder"], Windows(size, open_windows)
        sequence = TaskContext.get().partitionId() << 36
        end = end_id.to_bytes(ID_BYTES, "little")

        def flush() -> pd.DataFrame:
            nonlocal sequence
            out = []
            for pieces in windows.done:
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, ids, total, sequence, offset))
                    offset += len(ids) // ID_BYTES
                sequence += 1
            windows.done = []
            frame = pd.DataFrame(out, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].astype("Int64"), encoder.encode([t or "" for t in batch["text"]])):
                ids += end
                windows.add((doc, 0, ids, len(ids) // ID_BYTES))
                if len(windows.done) >= PIECES_AT_ONCE:
                    yield flush()
        windows.close()
        yield flush()

    return docs.select("doc_id", "text").mapInPandas(rows, SCHEMA)
