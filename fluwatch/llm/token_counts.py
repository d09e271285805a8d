"""Token counts under a unigram model, computed once per distinct word prefix.

A word's best segmentation maximises the sum of its pieces' scores.  The best score
of a prefix depends on that prefix alone, so words are put into a trie: in sorted
order, a word takes over the forward scores of the prefix that it shares with the
word before, and only the rest is computed.  The number of pieces is kept at the
word's end, and a text's count is a sum of look-ups.

The vocabulary's order serves as its model: piece probabilities follow Zipf's law
by rank.  A character that no piece covers costs one token per UTF-8 byte.  A null
text counts as an empty one; repeated rows get equal counts; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import inf, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD_START = "▁"
UNKNOWN_SCORE = -30.0  # below that of any piece
CACHED_WORDS = 1_000_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's ordinary pieces, by rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    total = log(sum(1 / (rank + 2) for rank in range(len(pieces))))
    return {piece: -log(rank + 2) - total for rank, piece in enumerate(pieces)}


def piece_tails(scores: dict[str, float]) -> dict[str, float]:
    """Scores of all pieces and, as -inf, of whatever else a piece ends with."""
    tails = {piece[at:]: -inf for piece in scores for at in range(1, len(piece))}
    return tails | scores


def count_word_tokens(words: Iterable[str], tails: dict[str, float]) -> Iterator[tuple[str, int]]:
    """(word, tokens) of distinct ``words``; ties between segmentations go to the one with fewer tokens.

    ``tails`` comes from ``piece_tails``: a piece is looked for backwards, for as long as some piece ends so.
    """
    best, tokens, before = [0.0], [0], ""  # forward values of each prefix of the word before
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count = -inf, 0
            if tails.get(word[end - 1], -inf) == -inf:  # no piece by itself
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + UNKNOWN_SCORE * size, tokens[end - 1] + size
            for start in range(end - 1, -1, -1):
                score = tails.get(word[start:end])
                if score is None:
                    break
                score += best[start]
                if score > top or score == top and tokens[start] < count - 1:
                    top, count = score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        before = word
        yield word, tokens[-1]


def add_token_counts(docs: DataFrame, scores: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to each row."""
    model = docs.sparkSession.sparkContext.broadcast(piece_tails(scores))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            rows = []
            for value in batch[text]:
                words = (value or "").split()
                new = set(words).difference(known)
                if len(known) + len(new) > CACHED_WORDS:
                    known, new = {}, set(words)
                if new:
                    known.update((w[1:], n) for w, n in count_word_tokens([WORD_START + w for w in new], model.value))
                rows.append((len(words), sum(map(known.__getitem__, words))))
            yield batch.drop(columns=["n_words", "n_tokens"], errors="ignore").assign(
                n_words=[r[0] for r in rows], n_tokens=[r[1] for r in rows])

    kept = docs.drop("n_words", "n_tokens")
    return kept.mapInPandas(count, T.StructType([*kept.schema, T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]))
