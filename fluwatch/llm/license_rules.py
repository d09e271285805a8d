"""License scan: ordered signature rules over the words of a text.

A text is reduced to its words (runs of ASCII letters, digits and all other
characters beyond ASCII, in lower case), each after one space.  Four fixed
phrases are counted everywhere.  Signatures are regular expressions over the same
words.  Some are sentences of the licenses' own wording, which need not name the
license.  The others are notices by name: each license has its names, and each form
of notice a template and a score.  A signature is tried only if the literals occur
that each of its matches has: for a name, a word of the form and the start of a word
of the name.  Detections are intervals; one that lies inside another of the same or
higher rank is dropped, so ``apache license version 2 0`` hides the bare ``apache
license`` inside it.

A null text counts as an empty one.  Each row is judged alone, so repeated rows
get equal results; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluwatch.llm.columns import add_computed

# Whatever separates words, unless it is one space, which can stay.
SEPARATORS = r"[\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F][\x00-\x2F\x3A-\x60\x7B-\x7F]*| [\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Forms of notice in order of rank, with their scores; {} is the license's name.
# Each match of a form has one of its hints.
FORMS = (
    ((" spdx ",), "spdx license identifier {}", 1.0),
    ((" under ",), "(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{}(?: license)?", 0.95),
    ((" under the terms ",), "under the terms (?:and conditions )?of (?:the )?{}(?: license)?", 0.9),
    ((" subject to ", " governed by ", " covered by "), "(?:subject to|governed by|covered by) (?:the )?{}(?: license)?", 0.85),
    ((" license",), "license[sd]? (?:is |as )?{}", 0.7),
    ((" license ",), "{} license", 0.6),
)

# label, keyword, names as regular expressions over normalised words; each name has a word that starts with the keyword
LICENSES = (
    ("agpl-3.0", "affero", "gnu affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", "agpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-2.1", "lgpl", "lgpl ?v?2 1"),
    ("lgpl-3.0", "lesser", "gnu lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-3.0", "lgpl", "lgpl ?v?3(?: 0)?"),
    ("gpl-2.0", "gnu", "gnu general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-2.0", "gpl", "gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gnu", "gnu general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-3.0", "gpl", "gpl ?v?3(?: 0)?"),
    ("gfdl", "documentation", "gnu free documentation license(?: version 1 [123])?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("0bsd", "0bsd", "0bsd"),
    ("isc", "isc", "isc"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-2.0", "mpl", "mpl ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: version| v)?(?: ?1 2)?"),
    ("cddl-1.0", "cddl", "cddl(?: 1 0)?"),
    ("artistic-2.0", "artistic", "artistic license 2(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("public-domain", "domain", "public domain"),
)


_BSD = "redistribution and use in source and binary forms"
# Words between two places in one license of that kind, so none of its disclaimer or of another grant.
_REST = "(?:(?! this software is provided| redistribution and use in) [^ ]+){0,250}?"
_ENDORSE = "endorse or promote products derived from this software"
_MIT = "permission is hereby granted free of charge to any person obtaining a copy"
_ISC = "permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted"
_FSF = "as published by the free software foundation (?:either )?version"
_CC = "terms and conditions of this creative commons attribution"

# rank, label, keyword, wording over normalised words, score.  Each match has the keyword.
# Where licenses share a sentence, the one that says more ranks higher or covers the others.
WORDINGS = (
    (1, "mit", "to any person obtaining a copy", f"{_MIT}(?! of (?:the font|the unicode|data files) )", 0.95),
    (0, "mit-0", "is furnished to do so the software is provided", f"{_MIT} of this software(?: [^ ]+){{0,60}}? is furnished to do so the software is provided", 0.95),
    (2, "bsd", _BSD, _BSD, 0.8),
    (1, "bsd-2-clause", _BSD, f"{_BSD}(?:(?! endorse or promote| redistribution and use in| this software is provided) [^ ]+){{0,250}} this software is provided", 0.95),
    (1, "bsd-3-clause", _ENDORSE, f"{_BSD}{_REST} {_ENDORSE}", 0.95),
    (0, "bsd-4-clause", "all advertising materials mentioning", f"{_BSD}{_REST} all advertising materials mentioning{_REST} {_ENDORSE}", 0.95),
    (0, "apache-1.1", "the end user documentation included with", f"{_BSD}{_REST} the end user documentation included with{_REST} {_ENDORSE}", 0.95),
    (1, "isc", "with or without fee is hereby granted provided that", f"{_ISC} provided that", 0.95),
    (1, "0bsd", "with or without fee is hereby granted the software is", f"{_ISC} the software is", 0.95),
    (1, "apache-2.0", "unless required by applicable law or agreed to in writing",
     "unless required by applicable law or agreed to in writing (?:software distributed under the license is distributed|licensor provides the work)", 0.9),
    (1, "apache-2.0", "no charge royalty free irrevocable copyright license",
     "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", 0.95),
    (1, "gpl-2.0", "as published by the free software foundation", f"gnu general public license {_FSF} 2(?! 1)", 0.95),
    (1, "gpl-3.0", "as published by the free software foundation", f"gnu general public license {_FSF} 3", 0.95),
    (1, "lgpl-2.1", "as published by the free software foundation", f"gnu lesser general public license {_FSF} 2 1", 0.95),
    (1, "lgpl-3.0", "as published by the free software foundation", f"gnu lesser general public license {_FSF} 3", 0.95),
    (1, "agpl-3.0", "as published by the free software foundation", f"gnu affero general public license {_FSF} 3", 0.95),
    (1, "gpl-2.0", "are designed to take away your freedom to share and change it by contrast",
     "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is", 0.95),
    (1, "gpl-3.0", "is a free copyleft license for software and other kinds of works",
     "gnu general public license is a free copyleft license for software and other kinds of works", 0.95),
    (1, "agpl-3.0", "is a free copyleft license for software and other kinds of works",
     "gnu affero general public license is a free copyleft license for software and other kinds of works", 0.95),
    (1, "lgpl-2.1", "applies to some specially designated software packages",
     "the lesser general public license applies to some specially designated software packages", 0.95),
    (1, "lgpl-3.0", "incorporates the terms and conditions of version 3",
     "this version of the gnu lesser general public license incorporates the terms and conditions of version 3", 0.95),
    (1, "gfdl", "functional and useful document free in the sense of freedom",
     "to make a manual textbook or other functional and useful document free in the sense of freedom", 0.95),
    (1, "mpl-1.1", "the initial developer hereby grants you a world wide",
     "the initial developer hereby grants you a world wide royalty free non exclusive license subject to third party intellectual property claims", 0.95),
    (1, "mpl-2.0", "this source code form is subject to the terms of the mozilla public license",
     "this source code form is subject to the terms of the mozilla public license", 0.95),
    (1, "mpl-2.0", "with respect to any contribution become effective for each contribution",
     "the licenses granted in section 2 1 with respect to any contribution become effective for each contribution", 0.95),
    (1, "epl-1.0", "the initial code and documentation distributed under",
     "provided under the terms of this eclipse public license(?: [^ ]+){0,60}? the initial code and documentation distributed under", 0.95),
    (1, "epl-2.0", "the initial content distributed under",
     "provided under the terms of this eclipse public license(?: [^ ]+){0,60}? the initial content distributed under", 0.95),
    (1, "eupl-1.2", "applies to the work as defined below which is provided under the terms of this licence",
     "this european union public licence(?: [^ ]+){0,3} applies to the work as defined below which is provided under the terms of this licence", 0.95),
    (1, "cddl-1.0", "conditioned upon your compliance with section 3 1 below",
     "conditioned upon your compliance with section 3 1 below and subject to third party intellectual property claims", 0.95),
    (1, "artistic-2.0", "this license establishes the terms under which a given free software package",
     "this license establishes the terms under which a given free software package may be copied", 0.95),
    (1, "unlicense", "this is free and unencumbered software", "this is free and unencumbered software released into the public domain", 0.95),
    (1, "wtfpl", "you just do what the fuck you want to", "you just do what the fuck you want to", 0.95),
    (1, "zlib", "will the authors be held liable for any damages arising from the use of this software",
     "in no event will the authors be held liable for any damages arising from the use of this software", 0.95),
    (1, "bsl-1.0", "to any person or organization obtaining a copy",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", 0.95),
    (1, "ofl-1.1", "obtaining a copy of the font software", f"{_MIT} of the font software", 0.95),
    (1, "odbl-1.0", "is a license agreement intended to allow users to freely share modify and use this database",
     "is a license agreement intended to allow users to freely share modify and use this database", 0.95),
    (1, "cc0-1.0", "irrevocably and unconditionally waives abandons and surrenders",
     "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders", 0.95),
    (1, "cc-by", _CC, f"{_CC} [1-4] [05]", 0.95),
    (1, "cc-by-sa", _CC, f"{_CC} share ?alike [1-4] [05]", 0.95),
    (1, "cc-by-nd", _CC, f"{_CC} no ?deriv(?:ative)?s [1-4] [05]", 0.95),
    (1, "cc-by-nc", _CC, f"{_CC} non ?commercial [1-4] [05]", 0.95),
    (1, "cc-by-nc-sa", _CC, f"{_CC} non ?commercial share ?alike [1-4] [05]", 0.95),
    (1, "cc-by-nc-nd", _CC, f"{_CC} non ?commercial no ?deriv(?:ative)?s [1-4] [05]", 0.95),
    (1, "public-domain", "free of known restrictions under copyright law",
     "identified as being free of known restrictions under copyright law", 0.95),
)


def signatures() -> list[dict]:
    """Every wording, and every license in every form."""
    return [
        {"rank": rank, "label": label, "hints": (f" {keyword} ",), "keyword": "", "pattern": f" {wording}(?= )", "score": score}
        for rank, label, keyword, wording, score in WORDINGS
    ] + [
        {"rank": rank, "label": label, "hints": hints, "keyword": f" {keyword}", "pattern": f" {form.format(name)}(?= )", "score": score}
        for rank, (hints, form, score) in enumerate(FORMS)
        for label, keyword, name in LICENSES
    ]


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def _strings(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values))


def _signature_column(rules: list[dict]) -> Column:
    return F.array(*[F.struct(*[(_strings(v) if k == "hints" else F.lit(v)).alias(k) for k, v in r.items()]) for r in rules])


# Each place of one signature ``r`` in ``_text``: its start is the length of all text before it.
_PLACES = """
flatten(transform(filter(_signatures, r -> array_contains(_keywords, r.keyword) AND arrays_overlap(_hints, r.hints)), r ->
  transform(array(struct(split(_text, r.pattern) AS parts, regexp_extract_all(_text, r.pattern, 0) AS found)), z ->
    aggregate(z.found, struct(0 AS k, 0 AS at, cast(array() AS array<struct<start:int,back:int,rank:int,label:string,score:double>>) AS places),
      (s, m) -> struct(
        s.k + 1 AS k,
        s.at + length(get(z.parts, s.k)) + length(m) AS at,
        array_append(s.places, struct(s.at + length(get(z.parts, s.k)) AS start,
          -(s.at + length(get(z.parts, s.k)) + length(m)) AS back, r.rank AS rank, r.label AS label, r.score AS score)) AS places),
      s -> s.places))[0]))
"""

# In order of start and then of length, a place is inside an earlier one if it ends no later.
_SURVIVORS = """
aggregate(sort_array(_places), struct(0 AS back, 99 AS rank, cast(array() AS array<string>) AS labels, 0D AS score),
  (s, p) -> if(p.back >= s.back AND p.rank >= s.rank, s, struct(
    least(p.back, s.back) AS back, if(p.back <= s.back, p.rank, s.rank) AS rank,
    array_union(s.labels, array(p.label)) AS labels, greatest(s.score, p.score) AS score)))
"""


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score``.

    The first five describe the fixed phrases: their places (words from 0) and
    labels.  ``labels`` also has those of the surviving signatures, and ``score`` is
    the best score among these, 0.5 if only a fixed phrase was found, else 0.
    """
    rules = signatures()
    words = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS, " ")
    out = docs.withColumn("_text", F.concat(F.lit(" "), F.trim(words), F.lit(" ")))
    out = out.withColumn("_words", F.expr(f"if(_text = '  ', 0, {_spaces('_text')} - 1)"))
    found = F.array(*[
        F.when(F.contains("_text", F.lit(f" {phrase} ")), F.struct(
            F.lit(label).alias("label"), F.lit(len(phrase.split())).alias("size"), F.split("_text", f" {phrase}(?= )").alias("parts")))
        for phrase, label in PHRASES.items()
    ])
    out = out.withColumns({"_phrases": F.filter(found, lambda p: p.isNotNull()), "_signatures": _signature_column(rules)})
    hints, keywords = (_strings(sorted(s)) for s in ({h for r in rules for h in r["hints"]}, {r["keyword"] for r in rules}))
    out = out.withColumn("_hints", F.filter(hints, lambda h: F.contains("_text", h)))
    out = out.withColumn("_keywords", F.when(F.size("_hints") > 0, F.filter(keywords, lambda k: F.contains("_text", k))))
    out = out.withColumn("_places", F.expr(f"if(size(_keywords) > 0, {_PLACES}, NULL)"))
    out = out.withColumn("_kept", F.expr(f"if(size(_places) > 0, {_SURVIVORS}, NULL)"))
    base = F.array_sort(F.transform("_phrases", lambda p: p["label"]))
    none = F.array().cast("array<string>")
    return add_computed(out, {
        "n_words": F.col("_words").cast("long"),
        "n_base": F.expr("aggregate(_phrases, 0L, (n, p) -> n + size(p.parts) - 1)"),
        "first_word": F.expr(f"array_min(transform(_phrases, p -> {_spaces('get(p.parts, 0)')}))").cast("long"),
        "last_word": F.expr(
            f"array_max(transform(_phrases, p -> _words - ({_spaces('get(p.parts, size(p.parts) - 1)')} - 1) - p.size))"
        ).cast("long"),
        "base_labels": F.array_join(base, ","),
        "labels": F.array_join(F.array_sort(F.array_union(base, F.coalesce("_kept.labels", none))), ","),
        "score": F.coalesce("_kept.score", F.when(F.size("_phrases") > 0, 0.5).otherwise(0.0)),
    }, drop=("_text", "_words", "_phrases", "_signatures", "_hints", "_keywords", "_places", "_kept"))
