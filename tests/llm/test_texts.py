"""Text operators on small rows, against plain Python versions."""

import base64
import hashlib
import os
import random
import re
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm import bpe, jaccard_join, licenses, mixing, pii, quality, url_rules, warc
from newsflow.llm.queries import SOURCE_WEIGHTS, URL_RULES, vocabulary
from newsflow.session import ship_package

DOCS = "doc_id long, text string, source string, size string, v long"
ODD_TEXTS = [None, "", " ", "a", "\t\n", "é😀 ß", "word " * 3000, "x" * 70000, "same text here again now", "same text here again now"]


def table(spark, texts, source="s"):
    rows = [(i, t, None if i % 4 == 3 else f"{source}{i % 4}", "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_tokens_equal_the_library(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["<|endoftext|>it's  1½ Ⅷ\x1c x", "=" * 5000, "".join(rng.choice("abcdeé \n'1_") for _ in range(9000))]
    texts += ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(3000))) for _ in range(20)]
    known = Tokenizer.from_file(vocabulary())
    found = bpe.decode(bpe.encode(table(spark, texts), vocabulary()), vocabulary()).collect()
    for row in found:
        ids = known.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == known.decode(ids, skip_special_tokens=False)
    assert bpe.encode(table(spark, []), vocabulary()).count() == 0


def shingled(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(texts):
    sets, names = [shingled(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and names[i] != names[j]:
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = [new if n == old else n for n in names]
    return [(i, len(s), n) for i, (s, n) in enumerate(zip(sets, names))]


@pytest.mark.parametrize("crowd, block", [(24, 1024), (2, 16)])
def test_shingle_classes_equal_brute_force(spark, crowd, block):
    """Edited copies of one text, a shared passage and odd texts; a small
    ``crowd`` sends most of them through the blocks."""
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**6)}"
    base, passage, texts = [word() for _ in range(160)], " ".join(word() for _ in range(60)), list(ODD_TEXTS)
    for edits in [0, 1, 2, 3, 4, 6, 8, 12] * 8:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randrange(5, 90)))}" for _ in range(30)]
    found = jaccard_join.near_duplicate_classes(table(spark, texts), crowd=crowd, block=block).collect()
    assert sorted(map(tuple, found)) == classes(texts)


def test_shingle_classes_of_no_rows(spark):
    assert jaccard_join.near_duplicate_classes(table(spark, [])).count() == 0


def test_mix_reaches_its_targets(spark):
    texts = ["one two three"] * 4000 + ODD_TEXTS
    rows = mixing.repetitions(table(spark, texts), SOURCE_WEIGHTS, 1.5).collect()
    assert len(rows) == len(texts)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 2 * own[0].source_size
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.1)
        assert max(r.copies for r in own) <= 2
    mix = mixing.mixed(table(spark, texts), SOURCE_WEIGHTS, 1.5)
    assert mix.columns == table(spark, []).columns and mix.count() == sum(r.copies for r in rows)
    assert mixing.repetitions(table(spark, []), SOURCE_WEIGHTS, 1.5).count() == 0


def test_quality_votes(spark):
    """Made-up prose against made-up shouting."""
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choice("aeiourstln") for _ in range(5)) for _ in range(60)) + "."
    texts = [prose() if i % 3 else prose().upper().replace(" ", "!! ") for i in range(120)]
    docs = table(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(None, 1), (61, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(60, 120))
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in quality.score(docs, quality.fit(docs, labels.limit(0))).collect()} == {1}
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), labels)).count() == 0


def test_fixed_forms_and_contexts(spark):
    """Invented personal data; the local numbers have no fixed form."""
    texts = [f"please call me at +1 (555) 010-{i:04d} today" for i in range(5)] + ["please call me at 555-0199 today", "on page 17 of it", "a@b.com_x@y.org 1.2.3.400 1.2.3.4.5"]
    rows = {r.doc_id: r for r in pii.report(table(spark, texts + ODD_TEXTS)).collect()}
    assert len(rows) == len(texts + ODD_TEXTS)
    assert rows[0].spans == "phone:18:35" and rows[0].base_sha256 == hashlib.sha256(b"phone:18:35").hexdigest()
    assert rows[5].spans == "phone:18:26" and rows[5].n_phone == 0 and rows[6].spans == ""
    assert rows[7].spans == "email:0:7,email:7:15,ip:26:33"
    masked = {r.doc_id: r.text for r in pii.masked(table(spark, texts + ODD_TEXTS)).collect()}
    assert masked[5] == "please call me at <PHONE> today" and masked[8] is None and masked[14] == ODD_TEXTS[6]


def test_contexts_reveal_whole_numbers_and_lists(spark):
    """Invented numbers without a fixed form."""
    texts = [f"please call me at +1 (555) 010-{i:04d} today" for i in range(40)]
    texts += ["call me at (555) 010-0199.", "call me at 555-0199, 555-0188 or 555-0177 today", "room 12 me at 555-0166", "call me at 555-0155, 3 times", "call me at +1 (555) 010-0007, 555-0144"]
    masked = {r.doc_id: r.text for r in pii.masked(table(spark, texts)).collect()}
    assert [masked[i] for i in range(40, 45)] == [
        "call me at <PHONE>.", "call me at <PHONE>, <PHONE> or <PHONE> today", "room 12 me at <PHONE>", "call me at <PHONE>, 3 times", "call me at <PHONE>, <PHONE>",
    ]


def test_rows_that_repeat_an_id_have_their_own_spans(spark):
    """Made-up addresses."""
    rows = [(1, "x a@b.co"), (1, "x a@b.co"), (1, "c@d.org"), (None, "x a@b.co"), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = sorted((r.doc_id or 0, r.n_email, r.spans) for r in pii.report(docs).collect())
    assert spans == [(0, 0, ""), (0, 1, "email:2:8"), (1, 1, "email:0:7"), (1, 1, "email:2:8"), (1, 1, "email:2:8")]
    assert sorted(r.text for r in pii.masked(docs).collect()) == ["<EMAIL>", "none", "x <EMAIL>", "x <EMAIL>", "x <EMAIL>"]


def test_cards_need_their_check_digit(spark):
    """Published test numbers, not cards."""
    texts = ["4111 1111 1111 1111", "4111 1111 1111 1112", "4111-1111-1111-1111x", "+49 (0)30 1234567"]
    assert [r.spans for r in pii.report(table(spark, texts)).orderBy("doc_id").collect()] == ["card:0:19", "", "card:0:19", "phone:0:17"]


def test_archives_return_every_payload(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    payloads = [t for t in ODD_TEXTS] + ["WARC/1.1\r\n\r\nContent-Length: 3\r\n", "\r\n" * 900, "é" * 2500, "\n"]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://h/{i}\r\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    folder = warc.archive_folder(spark)
    warc.write(pages, folder, least_bytes=1)
    found = {int(r.id): r for r in warc.read(spark, folder).collect()}
    data = [(p or "").encode() for p in payloads]
    for i, payload in enumerate(data):
        last = max(j for j, other in enumerate(data) if other == payload)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and found[i].payload_bytes == len(payload)
        assert found[i].refers_to == (str(last) if payload and last != i else None)
        assert found[i].record_type == ("revisit" if payload and last != i else "response")


def test_archives_of_repeated_and_missing_ids(spark):
    pages = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (None, "a"), (2, "b"), (None, "c")], "page_id long, html string").withColumn("url", F.lit("http://h/"))
    folder = warc.archive_folder(spark)
    warc.write(pages, folder)
    digest = {base64.b32encode(hashlib.sha1(t.encode()).digest()).decode(): t for t in "abc"}
    found = [(r.id, digest[r.payload_digest], r.record_type, r.refers_to) for r in warc.read(spark, folder).collect()]
    assert sorted(found, key=str) == sorted([
        ("1", "a", "response", None), ("1", "b", "revisit", "2"), ("1", "b", "revisit", "2"),
        (None, "a", "revisit", "1"), ("2", "b", "response", None), (None, "c", "response", None),
    ], key=str)


def test_url_rules_and_mined_rules(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x#y", "https://x.net/de/", "http://net", "http://notnet/x", "http://b.org/fr/2", "http://c.shop/en/3", "http://c.shop/de/3"]
    urls += [f"http://h{i}.example.net/{'en' if i % 2 else 'de'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, path string")
    rows = {r.page_id: r for r in url_rules.judged(pages, URL_RULES).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("x.net", "/de/", "net/"), ("net", "", None), ("notnet", "/x", None), ("b.org", "/fr/2", "org/fr/"),
    ]
    assert rows[7].verdict == "allow" and rows[8].verdict == "block"
    assert url_rules.judged(pages.limit(0), URL_RULES).count() == 0
    clashing = url_rules.judged(pages.withColumns({"blocks": F.lit(1), "known": F.lit(2)}), URL_RULES).where("blocks = 1 and known = 2")
    assert {r.page_id: r.verdict for r in clashing.collect()} == {i: r.verdict for i, r in rows.items()}


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("r/LICENSE", ["Released under the MIT License."], True), ("r/a/b/code", ["plain words of the code"], False),
        ("r/a/NOTICE", ["Licensed under the Apache License, Version 2.0."], True), ("r/own", ["x", "Licensed under CC BY-NC 4.0."], False), ("q/z", None, False), (None, [""], None),
    ]
    files = spark.createDataFrame(rows, "path string, passages array<string>, notice boolean")
    found = {r.path: (r.license, r.license_from) for r in licenses.licensed(files).collect()}
    assert found == {
        "r/LICENSE": ("MIT", "file"), "r/a/b/code": ("Apache-2.0", "r/a/"), "r/a/NOTICE": ("Apache-2.0", "file"),
        "r/own": ("CC-BY-NC-4.0", "file"), "q/z": (None, None), None: (None, None),
    }
    assert licenses.licensed(files.limit(0)).count() == 0


def test_licenses_are_told_apart(spark):
    mit = """MIT License\n\nCopyright (c) 2020 A. Author\n
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = licenses.BSD_TERMS + licenses.BSD_END
    wanted = {
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0", "Licensed under CC BY 9.0": None,
        "This work is licensed under the GNU General Public License version 2": "GPL-2.0", "Licensed under the GPLv3": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0",
        "Licensed under the Mozilla Public License, version 2.0": "MPL-2.0", "Released under the ISC license": "ISC", "Released under the BSD 3-Clause License": "BSD-3-Clause",
        mit: "MIT", mit.split("\n\n")[2]: "MIT", bsd: "BSD-2-Clause", licenses.BSD_TERMS + licenses.BSD_NAMES + licenses.BSD_END: "BSD-3-Clause", "You need a license to drive.": None,
    }
    files = spark.createDataFrame([(text, text.split("\n"), False) for text in wanted], "path string, passages array<string>, notice boolean")
    assert {r.path: r.license for r in licenses.licensed(files).collect()} == wanted


def test_pipeline_stages_keep_their_columns(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.dtypes and set(kept.columns) == set(docs.columns)
        docs = kept


def test_one_copy_stays_whatever_the_ids(spark):
    import corpus_pipeline

    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text), (5, text), (None, text), (3, text + " end"), (None, "alone without an id"), (7, "twice"), (7, "twice"), (7, "same id but other words"), (None, None)]
    rows += [(None, f"{text[::-1]}{end}") for end in ("", " end")]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    found = sorted(((r.doc_id, (r.text or "")[:8]) for r in kept), key=str)
    assert found == sorted([(3, text[:8]), (None, "alone wi"), (7, "twice"), (7, "same id "), (None, ""), (None, text[::-1][:8])], key=str)


APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def test_usual_license_headers_are_found(spark):
    """In one passage or in lines, among files that state nothing."""
    wanted = {
        APACHE_HEADER: "Apache-2.0", APACHE_HEADER.replace("\n", " "): "Apache-2.0", GPL_NOTICE: "GPL-3.0", GPL_NOTICE.replace("\n", " "): "GPL-3.0",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause", "MIT License": "MIT",
        "The code is released under the MIT License, see the LICENSE file for details": "MIT",
        "This file is not released under the MIT license.": None, "It is no longer licensed under the Apache License, Version 2.0.": None,
        "A driving license costs money.": None,
    }
    rows = [(text, text.split("\n"), False) for text in wanted] + [(f"{n}", [f"plain words {n}", "more"], False) for n in range(200)]
    files = spark.createDataFrame(rows, "path string, passages array<string>, notice boolean")
    found = {r.path: r.license for r in licenses.licensed(files).collect()}
    assert {path: found[path] for path in wanted} == wanted


def test_licenses_are_inherited_over_several_levels(spark):
    rows = [("h/LICENSE", ["MIT License"], True), ("h/a/b/c/file", ["text"], False), ("h/a/LICENSE", ["Released under the ISC license"], True), ("h/x/y/file", None, False), ("i/file", ["text"], False)]
    files = spark.createDataFrame(rows, "path string, passages array<string>, notice boolean")
    found = {r.path: (r.license, r.license_from) for r in licenses.licensed(files).collect()}
    assert found["h/a/b/c/file"] == ("ISC", "h/a/") and found["h/x/y/file"] == ("MIT", "h/") and found["i/file"] == (None, None)


def test_long_texts_reach_python_in_small_batches(spark):
    ship_package(spark)

    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), F.lit(1000)).alias("text"))
    assert texts.select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0] < 10_000_000
