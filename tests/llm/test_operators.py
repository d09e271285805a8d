"""Text operators against brute force, on small tables made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluwatch.llm import (
    host_reputation, latent_leaks, license_rules, packing, pii_votes, quality_rules, repeated_spans, simhash_anchors, suffixes,
    token_counts, warc_revisits,
)

ODD = [(1, None), (2, ""), (3, " \x0b\n"), (4, "a a a a a"), (4, "a a a a a"), (None, "x y"), (6, "é " * 3000), (7, "one two three\none two three\nü|")]
TOKENIZERS = os.environ.get("TOKENIZER_DIR")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "kept as it is") for r in ODD], "doc_id long, text string, note string")


def test_text_statistics(odd):
    def brute(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    for r in quality_rules.add_text_statistics(odd).select("text", *quality_rules.STATISTICS).collect():
        assert tuple(r)[1:] == brute(r.text)


def test_learned_rule_separates_held_out_texts(spark):
    rng = random.Random(1)

    def text(bad):
        return " ".join(rng.choice("abcdefgh") * rng.randint(2, 6) + ("##" if bad else "") + str(i) for i in range(60))

    docs = spark.createDataFrame([(i, text(i % 3 == 0)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, bad int")
    got = quality_rules.apply_quality_rules(docs, labels).filter("doc_id >= 200").collect()
    assert all(r.kept == (r.doc_id % 3 != 0) for r in got) and len(got) == 100
    none = quality_rules.apply_quality_rules(docs, labels.limit(0))
    assert none.filter("kept").count() == 300


def test_license_places_and_labels(spark, odd):
    docs = spark.createDataFrame([(1, "See: Apache License, cc by CC-BY (c)"), (2, "Licensed under the MIT License.")], "doc_id long, text string")
    a, b = license_rules.scan_licenses(docs).orderBy("doc_id").collect()
    assert (a.n_words, a.n_base, a.first_word, a.last_word, a.base_labels) == (8, 3, 1, 5, "apache,cc-by")
    assert b.labels == "mit" and b.score == 0.95
    assert {r.n_base for r in license_rules.scan_licenses(odd).collect()} == {0}


def test_license_gates_lose_no_notice(spark, monkeypatch):
    notices = {
        "Released under the Apache 2.0": "apache-2.0", "available under MPL 2.0": "mpl-2.0", "released under the MIT.": "mit",
        "licensed under GPLv3": "gpl-3.0", "licensed under AGPLv3": "agpl-3.0", "licensed under LGPLv3": "lgpl-3.0",
        "distributed under MPLv2": "mpl-2.0", "the FreeBSD license": "bsd-2-clause", "SPDX-License-Identifier: 0BSD": "0bsd",
        "subject to the Expat": "mit", "governed by CC0": "cc0-1.0", "covered by the zlib/libpng": "zlib", "all under one roof, says MIT": "",
    }
    docs = spark.createDataFrame([(t,) for t in notices], "text string")
    gated = {r.text: (r.labels, r.score) for r in license_rules.scan_licenses(docs).collect()}
    assert {t: labels for t, (labels, _) in gated.items()} == notices
    open_gates = [r | {"hints": (" ",), "keyword": " "} for r in license_rules.signatures()]
    monkeypatch.setattr(license_rules, "signatures", lambda: open_gates)
    assert {r.text: (r.labels, r.score) for r in license_rules.scan_licenses(docs).collect()} == gated


def test_license_wording_without_a_name(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so"""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution."""
    advertising = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: x."
    endorse = "Neither the name of x nor the names of its contributors may be used to endorse or promote products derived from this software."
    end = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS"'
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    gnu = "redistribute it and/or modify it under the terms of the GNU %s Public License as published by the Free Software Foundation, either version %s of the License"
    notices = [
        (f"{mit}, subject to the following conditions:", "mit"), (f'{mit}. THE SOFTWARE IS PROVIDED "AS IS"', "mit-0"),
        (mit[:79], "mit"), (bsd[:60], "bsd"), (f"{bsd} {end}", "bsd-2-clause"), (f"{bsd} {endorse} {end}", "bsd-3-clause"),
        (f"{bsd} {advertising} {endorse} {end}", "bsd-4-clause"), (f"{bsd} {end} {bsd} {endorse} {end}", "bsd-2-clause,bsd-3-clause"),
        (f"{isc}, provided that the above copyright notice appears", "isc"), (f"{isc}. THE SOFTWARE IS PROVIDED", "0bsd"),
        (gnu % ("General", "2"), "gpl-2.0"), (gnu % ("Lesser General", "2.1"), "lgpl-2.1"), (gnu % ("Affero General", "3"), "agpl-3.0"),
        ("Permission is hereby granted to leave the room.", ""),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    got = [r.labels for r in license_rules.scan_licenses(docs).orderBy("doc_id").collect()]
    assert got == [",".join(sorted({*label.split(","), *(["gpl"] if label == "gpl-2.0" else [])})) for _, label in notices]


def test_license_keywords_are_in_their_wordings():
    for _, label, keyword, wording, _ in license_rules.WORDINGS:
        assert keyword in wording, label


def test_url_rules_and_reputation(spark):
    rules = [host_reputation.Rule("org", "/", "allow"), host_reputation.Rule("a.org", "/x", "block"), host_reputation.Rule("b.com", "/bad", "block")]
    urls = [None, "nothing", "http://A.org/x?q", "http://w.a.org/y", "http://org?x"] + ["http://b.com/bad/%d" % i for i in range(40)] + ["http://b.com/else"]
    urls += ["http://site%d.org/" % i for i in range(80)]  # so that most outcomes are good
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.filter_urls(pages, rules).collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("a.org", "/x", "a.org/x", "block") and got[3][2:] == ("org/", "allow") and got[4][2] is None
    assert got[45] == ("b.com", "/else", None, "block")  # by its host's other pages
    assert host_reputation.filter_urls(pages.limit(0), rules).count() == 0


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**63), 2**63 - 1, 40, np.int64)
    values = [int(c ^ np.bitwise_xor.reduce(np.int64(1) << rng.integers(0, 63, k))) for c in centres for k in range(1, 9)]
    prints = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                root[find(a)] = find(b)
    least = {}
    for i, v in enumerate(values):
        least.setdefault(find(v), i)
    got = {r.fingerprint: r.component_id for r in simhash_anchors.component_ids(prints).collect()}
    assert got == {v: least[find(v)] for v in values}


def test_one_of_each_group_stays(odd):
    kept = simhash_anchors.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.filter("doc_id < 6").collect()) == [1, 4]  # 1 to 3 have no words
    assert simhash_anchors.keep_one_per_group(odd.limit(0)).count() == 0


def test_groups_with_equal_or_null_ids_stay_apart(spark):
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=60)) for i in range(9)]
    rows = [(None, t) for t in texts[:4] * 2] + [(7, t) for t in texts[4:8] * 2] + [(None, texts[8]), (8, texts[8])]
    kept = simhash_anchors.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted(zip(texts, [0] * 4 + [7] * 4 + [8]))


def test_fixed_personal_data_and_redaction(odd, spark):
    text = "a@b.c@d.e 1.2.3.4.5.6.7.8, 4111 1111-1111 1111, +1 (743) 555-3824 and 999.1.1.1"
    assert [(k, text[a:b]) for a, k, b in pii_votes.fixed_spans(text)] == [
        (0, "a@b.c"), (1, "1.2.3.4"), (1, "5.6.7.8"), (2, "4111 1111-1111 1111"), (3, "+1 (743) 555-3824")]
    docs = spark.createDataFrame([(1, "mail a@b.cd now")], "doc_id long, text string")
    assert pii_votes.redact(docs, set()).first().text == "mail <EMAIL> now"
    assert {len(r.spans) for r in pii_votes.add_spans(odd, pii_votes.learn_patterns(odd)).collect()} == {0}


def test_long_secrets_are_candidates(spark):
    rng = random.Random(4)
    signature, key = ("".join(rng.choices("ABCDEFGHabcdefgh0123456789_-", k=n)) for n in (342, 5000))  # made up for this test
    text = f"token eyJhbGciOiJSUzI1NiJ9.{signature} and {key}."
    found = pii_votes.find_candidates(text)
    assert [text[a:b] for a, _, b, _, _ in found] == ["eyJhbGciOiJSUzI1NiJ9", signature, key]
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert pii_votes.redact(docs, {pattern for *_, pattern, _ in found}).first().text == "token <SECRET>.<SECRET> and <SECRET>."


def test_archives_round_trip(spark, scratch_dir):
    long = "WARC/1.1\r\n\r\n" * 200
    pages = [(1, "u", long), (2, None, long), (3, "v\r\nw", None), (4, "x", "é"), (5, "y", "é"), (None, "z", long)]
    records = spark.createDataFrame(pages, "record_id long, url string, html string").select("record_id", "url", F.encode("html", "utf-8").alias("payload"))
    warc_revisits.write_archive(warc_revisits.resolve_revisits(records), scratch_dir + "/a", "2024-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc_revisits.read_archive(spark, scratch_dir + "/a").collect()}
    assert len(got) == 6 and bytes(got[2].payload) == long.encode() and got[3].payload_bytes == 0
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2}
    assert got[1].payload_digest == hashlib.sha1(long.encode()).hexdigest() and got[1].payload_bytes == len(long)


def test_suffix_array_order():
    rng = random.Random(2)
    for letters in (b"a", b"ab", bytes(range(256))):
        data = bytes(rng.choice(letters) for _ in range(300))
        assert [data[i:] for i in suffixes.suffix_array(np.frombuffer(data, np.uint8), 304)] == sorted(data[i:] for i in range(300))


def test_repeated_spans_match_brute_force(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("abcdefgh é") for _ in range(900))
    docs = [(1, None), (2, ""), (None, base[:200]), (3, "z" * 300), (4, "z" * 120)]
    for i in range(60):
        at = rng.randrange(800)
        docs.append((10 + i, "q" * rng.randrange(20) + base[at : at + rng.choice([48, 50, 51, 70, 100])] + rng.choice(["", "é!"])))
    first, data = {}, {i if i is not None else 10**9: (t or "").encode() for i, t in docs}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k : k + 50], i)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    for r in repeated_spans.remove_repeats(frame).collect():
        i = r.doc_id if r.doc_id is not None else 10**9
        gone = {k + j for k in range(len(data[i]) - 49) if first[data[i][k : k + 50]] < i for j in range(50)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(data[i]) if k not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_runs_of_a_common_gram_are_compared_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWD_BYTES", 600)
    rng = random.Random(8)
    ends = ["".join(rng.choice("abcdefgh ") for _ in range(40)) for _ in range(12)]
    docs = [(i, f"{rng.choice(ends)}a phrase that all texts have{rng.choice(ends)}{'-' * rng.randrange(90)}") for i in range(150)]
    first, data = {}, {i: t.encode() for i, t in docs}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k : k + 50], i)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    keyed = frame.withColumnRenamed("doc_id", "doc")
    edges = repeated_spans._edges(keyed, repeated_spans._judge(keyed, 50), 50)
    assert edges.filter("data IS NULL").count() > 0
    assert edges.groupBy("gram").agg(F.sum(F.length("data")).alias("size")).filter("size > 600").count() == 0
    for r in repeated_spans.remove_repeats(frame).collect():
        text = data[r.doc_id]
        gone = {k + j for k in range(len(text) - 49) if first[text[k : k + 50]] < r.doc_id for j in range(50)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone)


def test_repeated_lines_in_many_texts_give_few_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWD_BYTES", 600)
    docs = [(i, chr(97 + i % 20) * (i % 7) + "a line again. " * (40 + i) + str(i)) for i in range(60)]
    first, data = {}, {i: t.encode() for i, t in docs}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k : k + 50], i)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    keyed = frame.withColumnRenamed("doc_id", "doc")
    strings = repeated_spans._edges(keyed, repeated_spans._judge(keyed, 50), 50).filter("data IS NULL")
    assert 0 < strings.count() < 100 * len(docs)  # of about 950 strings in each text
    for r in repeated_spans.remove_repeats(frame).collect():
        text = data[r.doc_id]
        gone = {k + j for k in range(len(text) - 49) if first[text[k : k + 50]] < r.doc_id for j in range(50)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone)


def test_leaks_are_found_when_reworded(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    items = [(i, " ".join(rng.sample(words, 30)) + ".") for i in range(20)] + [(90, None), (91, "too short")]
    docs = []
    for i in range(80):
        leak = items[i % 20][1].split() if i < 40 else []
        for k in rng.sample(range(len(leak)), len(leak) // 8):
            leak[k] = "other"
        docs.append((i, " ".join([*rng.sample(words, 100), *leak, *rng.sample(words, 100)])))
    frame = spark.createDataFrame([*docs, (100, None)], "doc_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in latent_leaks.add_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {i: [i % 20] if i < 40 else [] for i in (*range(80), 100)}


def test_token_counts_match_all_segmentations():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.0, "ba": -2.2, "bab": -6.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(s + best(word[len(p) :])[0], best(word[len(p) :])[1] - 1) for p, s in scores.items() if word.startswith(p)]
        size = len(word[0].encode())
        tail = best(word[1:])
        return max([*options, (tail[0] + token_counts.UNKNOWN_SCORE * size, tail[1] - size)])

    words = {"▁" + "".join(random.Random(i).choices("abé", k=i % 7)) for i in range(60)}
    assert dict(token_counts.count_word_tokens(words, token_counts.piece_tails(scores))) == {w: -best(w)[1] for w in words}


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_packing_keeps_every_token(odd):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    pieces = packing.pack(odd.filter("doc_id <> 4").coalesce(1), path, 2, size=64, open_windows=3).toPandas()
    pieces["n"] = pieces["ids"].str.len() // 4
    assert all(n & (n - 1) == 0 and n <= 64 for n in pieces.groupby("sequence_id")["n"].sum())
    encoder = Tokenizer.from_file(path)
    for doc, text in {d: t for d, t in ODD if d not in (4, None)}.items():
        own = pieces[pieces["doc_id"] == doc].sort_values("start")
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == encoder.encode(text or "", add_special_tokens=False).ids + [2]
