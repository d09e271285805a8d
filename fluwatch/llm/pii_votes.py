"""Personal data found by weak supervision.

Four kinds are fixed rules: e-mail and IP addresses, card numbers and phone numbers
with a country prefix.  Their matches always count.  Further candidates (secrets,
national phone numbers, disguised e-mail addresses) are uncertain.  Labelers vote on
every candidate, fixed ones included: a pattern labeler on its form, a gazetteer
labeler on known parts, a context labeler on the words before it, and a labeler on
its mix of characters.  Expectation-maximisation estimates how reliable each labeler
is from the counts of vote patterns over all texts.  A logistic classifier is then
trained on the patterns' posteriors and decides on the uncertain candidates.

There are few distinct patterns (kind, votes, length class), so their counts are all
that reaches the driver, however many texts there are.

A null text counts as an empty one and has no spans.  Rows are judged alone, so
repeated rows get equal spans.  Positions are code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIXED = ("email", "ip", "card", "phone")
KINDS = (*FIXED, "secret")
SPANS = "array<struct<start:int,kind:int,end:int,pattern:string,fixed:boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits that fails from its first digit fails from every later one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SECRET = re.compile(r"(?<![0-9A-Za-z_+/-])[0-9A-Za-z_+/-]{20,}+(?![0-9A-Za-z_+/-])")
NATIONAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
DISGUISED_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)+")

PARTS = {  # parts that known values have
    "email": re.compile(r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|info)$", re.I),
    "ip": re.compile(r"^(?:10|127|172|192|[1-9][0-9]?|1[0-9][0-9]|2[0-2][0-9])\."),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"),
    "phone": re.compile(r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"),
    "secret": re.compile(r"^(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk[-_]|pk_|eyJ|AIza)"),
}
CONTEXT = {  # words that come before such values
    "email": re.compile(r"(?:mail|contact|write|from|to|reach)\W*$", re.I),
    "ip": re.compile(r"(?:\bip|address|server|host|client)\W*$", re.I),
    "card": re.compile(r"(?:card|visa|payment|account|paid)\W*$", re.I),
    "phone": re.compile(r"(?:phone|tel|call|mobile|fax|cell)\W*$", re.I),
    "secret": re.compile(r"(?:token|secret|passw(?:or)?d|api[ _-]?key|key|credential)s?\W*$", re.I),
}
CONTEXT_CHARS = 24
LENGTHS = (12, 20, 40)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches; walking back from each @ keeps long words without one cheap."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the four fixed kinds, in order."""
    out = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def _vote(yes: bool, no: bool) -> str:
    return "+" if yes else "-" if no else "0"


def _pattern(text: str, start: int, kind: str, end: int, strict: bool) -> str:
    """Kind, votes and length class of a candidate, as text."""
    value = text[start:end]
    digits, letters = sum(c.isdigit() for c in value), sum(c.isalpha() for c in value)
    mixed = digits >= 4 and (letters >= 4 if kind == "secret" else True)
    plain = kind == "secret" and (digits == 0 or letters == 0 or value.islower() and digits < 4)
    votes = (
        _vote(strict, False),
        _vote(bool(PARTS[kind].search(value)), kind != "secret"),
        _vote(bool(CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS) : start])), kind == "secret"),
        _vote(mixed, plain),
    )
    return f"{kind}|{''.join(votes)}|{sum(len(value) >= n for n in LENGTHS)}"


def find_candidates(text: str | None) -> list[tuple[int, int, int, str, bool]]:
    """(start, kind, end, pattern, fixed) of all fixed spans and of uncertain ones apart from them."""
    text = text or ""
    fixed = fixed_spans(text)
    out = [(a, k, b, _pattern(text, a, KINDS[k], b, True), True) for a, k, b in fixed]
    extra = [(m.start(), 4, m.end()) for m in SECRET.finditer(text) if re.search("[0-9]", m[0])]
    extra += [(m.start(), 3, m.end()) for m in NATIONAL_PHONE.finditer(text)]
    if "at]" in text or "at)" in text:
        extra += [(m.start(), 0, m.end()) for m in DISGUISED_EMAIL.finditer(text)]
    ends, taken = 0, iter([*fixed, (len(text) + 1, 0, len(text) + 1)])
    following = next(taken)
    for a, k, b in sorted(extra):
        while following[2] <= a:
            following = next(taken)
        if a >= ends and following[0] >= b:
            strict = k == 4 and bool(re.fullmatch(r"[0-9a-f]{32,}|[0-9A-F]{32,}", text[a:b]))
            out.append((a, k, b, _pattern(text, a, KINDS[k], b, strict), False))
            ends = b
    return sorted(out)


def _features(patterns: list[str]) -> np.ndarray:
    """One column for each kind, vote of each labeler, and length class."""
    rows = []
    for p in patterns:
        kind, votes, length = p.split("|")
        rows.append([kind == k for k in KINDS] + [v == w for v in votes for w in "+-"] + [int(length) >= n for n in (1, 2, 3)])
    return np.array(rows, float).reshape(len(rows), -1)


def estimate_posteriors(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern is personal data, by expectation-maximisation.

    Labelers vote independently given the truth.  It starts from the majority vote.
    """
    votes = np.array([["0+-".index(v) for v in p.split("|")[1]] for p in patterns])
    truth = np.clip(0.5 + 0.2 * ((votes == 1).sum(1) - (votes == 2).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for side in (truth, 1 - truth):
            weight = side * counts
            log = np.full(len(patterns), np.log(weight.sum() + 1))
            for column in votes.T:
                share = np.bincount(column, weight, minlength=3) + 1.0
                log += np.log(share / share.sum())[column]
            logs.append(log)
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return truth


def train_classifier(patterns: list[str], counts: np.ndarray, truth: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier (last: bias), fitted to the posteriors."""
    x = np.c_[_features(patterns), np.ones(len(patterns))]
    share, w = np.sqrt(counts) / np.sqrt(counts).sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        w -= 2.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ w)) - truth)) + 1e-4 * w)
    return w


def learn_patterns(docs: DataFrame, limit: float = 0.5) -> set[str]:
    """Patterns that the classifier accepts, learned from all texts of ``docs``."""
    def patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.Series([s[3] for t in batch["text"] for s in find_candidates(t)], dtype=object)
            counts = found.value_counts()
            yield pd.DataFrame({"pattern": counts.index.astype(object), "n": counts.to_numpy("int64")})

    counted = docs.select("text").mapInPandas(patterns, "pattern string, n long").groupBy("pattern").agg(F.sum("n")).collect()
    if not counted:
        return set()
    names, counts = [r[0] for r in sorted(counted)], np.array([r[1] for r in sorted(counted)], float)
    w = train_classifier(names, counts, estimate_posteriors(names, counts))
    score = _features(names) @ w[:-1] + w[-1]
    return {p for p, s in zip(names, score) if 1 / (1 + np.exp(-s)) > limit}


def add_spans(docs: DataFrame, accepted: set[str], column: str = "spans") -> DataFrame:
    """Add the spans of each text, in order: all fixed ones and those with an accepted pattern."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s for s in find_candidates(t) if s[4] or s[3] in accepted] for t in texts], dtype=object)

    return docs.withColumn(column, spans("text"))


def redact(docs: DataFrame, accepted: set[str]) -> DataFrame:
    """Replace each span in ``text`` by its kind in angle brackets; overlapping spans become one mark."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, kind, end, pattern, fixed in find_candidates(text):
                if fixed or pattern in accepted:
                    if start >= at:
                        parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
                    at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", clean("text"))
