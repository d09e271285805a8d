"""Quality rules: word statistics of each text and a learned decision list.

The list is learned by sequential covering.  A rule is a conjunction of
thresholds on text statistics.  It is grown one threshold at a time on two
thirds of the labelled texts, cut back on the remaining third, and kept if it
is precise there; the texts it covers then leave the training set.  Every
count comes from a Spark aggregate whose result has one row per statistic,
bin and label.  The finished list is one ``when(...).when(...)`` expression.

A null text counts as an empty one.  Rows keep their other columns; repeated
rows are judged alike.  Without labels, or if no rule is precise enough, the
list is empty and only the base limits reject texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluwatch.llm.columns import add_computed
from fluwatch.session import freeze

WHITE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]+"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATES = ("n_words", "word_length", "symbol_rate", "dup_line_rate", "repeat_rate", "stress_rate")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

Condition = tuple[str, str, float]


def add_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of STATISTICS and RATES, computed over whole texts.

    Repeated three-word windows are found by sorting the window hashes of the
    text, so the work stays close to linear in its length.
    """
    out = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    out = out.withColumns({
        "_words": F.array_remove(F.split("_text", WHITE), ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
    })
    out = out.withColumn("_hashes", F.expr(
        "transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))"
    ))
    # Most texts repeat no window, which a hash set shows without sorting.
    out = out.withColumn("_windows", F.expr(
        "if(size(array_distinct(_hashes)) < size(_hashes), sort_array(transform(_hashes, (h, i) -> struct(h AS h, i AS i))), array())"
    ))
    out = out.withColumn("_repeated", F.expr(
        "sort_array(transform(filter(_windows, (w, k) ->"
        " coalesce(get(_windows, k - 1).h = w.h, false) OR coalesce(get(_windows, k + 1).h = w.h, false)), w -> w.i))"
    ))
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(
            "aggregate(_repeated, struct(0L AS n, 0 AS next),"
            " (s, i) -> struct(s.n + i + 3 - greatest(i, s.next) AS n, i + 3 AS next), s -> s.n)"
        ),
        "_n_lines": F.size("_lines"),
        "_stresses": F.size(F.split("_text", "!")) - 1,
    }
    out = add_computed(out, counts, drop=(*RATES, "_text", "_words", "_lines", "_hashes", "_windows", "_repeated"))
    words = F.greatest("n_words", F.lit(1))
    return out.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbol_rate": F.col("n_symbols") / words,
        "dup_line_rate": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
        "stress_rate": F.col("_stresses") / words,
    }).drop("_n_lines", "_stresses")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def holds(conditions: Iterable[Condition]) -> Column:
    tests = [F.col(c) >= t if op == ">=" else F.col(c) < t for c, op, t in conditions]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def _information(positive: float, negative: float) -> float:
    return log2(positive / (positive + negative)) if positive else 0.0


def _bin(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]], have: list[Condition]) -> Condition | None:
    """The threshold with the largest information gain over ``rows``; none if nothing gains."""
    cells = F.array(*[
        F.struct(F.lit(name).alias("name"), _bin(F.col(name), cuts).alias("bin"))
        for name, cuts in thresholds.items()
    ])
    counts: dict[tuple[str, int, bool], int] = {
        (r["name"], r["bin"], r["bad"]): r["count"]
        for r in rows.select("bad", F.explode(cells).alias("cell")).groupBy("cell.name", "cell.bin", "bad").count().collect()
    }
    best, best_gain = None, 1e-9
    for name, cuts in thresholds.items():
        bad, good = ([counts.get((name, b, side), 0) for b in range(len(cuts) + 1)] for side in (True, False))
        before = _information(sum(bad), sum(good))
        for k, cut in enumerate(cuts, 1):
            for op, part in ((">=", slice(k, None)), ("<", slice(k))):
                p, n = sum(bad[part]), sum(good[part])
                gain = p * (_information(p, n) - before)
                if gain > best_gain and (name, op, cut) not in have:
                    best, best_gain = (name, op, cut), gain
    return best


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.95, min_covered: int = 5, bins: int = 24
) -> list[list[Condition]]:
    """Rules that find rows with ``bad`` true; ``labelled`` has the columns of RATES, ``bad`` and ``prune``."""
    cuts = labelled.select(*[F.percentile_approx(c, [i / bins for i in range(1, bins)]).alias(c) for c in RATES]).first()
    thresholds = {c: sorted(set(cuts[c])) for c in RATES if cuts[c]}
    rules: list[list[Condition]] = []
    left = labelled
    while thresholds and len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions and (found := _best_condition(left.filter(~F.col("prune") & holds(rule)), thresholds, rule)):
            rule.append(found)
        if not rule:
            break
        sums = [F.count_if(holds(rule[:k]) & (F.col("bad") == side)) for k in range(1, len(rule) + 1) for side in (True, False)]
        held = left.filter("prune").select(*[s.alias(str(i)) for i, s in enumerate(sums)]).first()
        worth = [((p - n) / (p + n) if p + n else -1.0, -k, p, n) for k, (p, n) in enumerate(zip(held[::2], held[1::2]), 1)]
        _, k, p, n = max(worth)
        if p < min_covered or p < min_precision * (p + n):
            break
        rules.append(rule[:-k])
        left = left.filter(~holds(rules[-1]))
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Statistics of about ``max_labelled`` labelled texts at most, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``bad`` (0 to 1); labels that disagree count by their mean.
    """
    one = labels.filter("doc_id IS NOT NULL AND bad IS NOT NULL").groupBy("doc_id").agg((F.avg("bad") > 0.5).alias("bad"))
    share = max_labelled / max(1, one.count())
    some = one.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    rows = add_text_statistics(texts).filter(~base_failed())
    return freeze(rows.select(*RATES, "bad", (F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0).alias("prune")))


def decision(rules: list[list[Condition]]) -> Column:
    """Text of the first rule that holds, null if none does."""
    if not rules:
        return F.lit(None).cast("string")
    names = [" and ".join(f"{c} {op} {t:.6g}" for c, op, t in rule) for rule in rules]
    first, *rest = zip(rules, names)
    return reduce(lambda out, r: out.when(holds(r[0]), r[1]), rest, F.when(holds(first[0]), first[1]))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Add text statistics, ``base_failed``, ``failed_rule`` and ``kept`` to each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  Columns of the same names are replaced.
    """
    rules = learn_rules(labelled_statistics(docs, labels, max_labelled))
    out = add_text_statistics(docs).withColumns({"base_failed": base_failed(), "failed_rule": decision(rules)})
    return out.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
