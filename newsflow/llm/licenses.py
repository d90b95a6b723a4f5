"""Licence of every file: its own statement, or that of the nearest directory.

The passages of a file that mention a licence, and the clauses in them, are compared
with short licence templates by the cosine of sparse TF-IDF vectors; document
frequencies come from all files with such passages.  Both must name the same
licence, variant and version, else nothing is stated.  A file that
is a licence file speaks for its directory and all below it, so a file without
a statement takes the licence of its nearest ancestor that has one.
"""

from __future__ import annotations

from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.session import saved


# Creative Commons terms, short and in words, and the GNU licences.
SHARED = {
    "by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives", "by nc": "attribution noncommercial",
    "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives",
}
GNU = {"GPL": ("general", "1.0 2.0 3.0"), "LGPL": ("lesser general", "2.1 3.0"), "AGPL": ("affero general", "3.0")}
BSD_TERMS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution "
)
BSD_NAMES = "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission "
BSD_END = (
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall the copyright holder or contributors be liable "
    "for any direct indirect incidental special exemplary or consequential damages"
)
# SPDX names with their usual short statements, and the grants or titles of their full texts.
STATEMENTS = {
    "Apache-2.0": ["licensed under the apache license version 2.0", "apache license version 2.0 january 2004"],
    "MIT": [
        "released under the mit license", "mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software "
        "without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
        "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "ISC": [
        "released under the isc license", "isc license",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "BSD-2-Clause": ["released under the bsd 2 clause license", "bsd 2 clause license", BSD_TERMS + BSD_END],
    "BSD-3-Clause": ["released under the bsd 3 clause license", "bsd 3 clause license", BSD_TERMS + BSD_NAMES + BSD_END],
    "MPL-2.0": ["licensed under the mozilla public license version 2.0", "this source code form is subject to the terms of the mozilla public license v 2.0", "licensed under mpl 2.0"],
    "EPL-2.0": ["licensed under the eclipse public license version 2.0"],
    "CC0-1.0": ["licensed under cc0 1.0", "creative commons cc0 1.0 universal"],
    **{
        f"{name}-{version}": [
            f"this work is licensed under the gnu {words} public license version {version}", f"gnu {words} public license version {version}", f"licensed under the {name.lower()} version {version}",
            f"you can redistribute it and or modify it under the terms of the gnu {words} public license as published by the free software foundation either version {version} of the license",
        ]
        for name, (words, versions) in GNU.items() for version in versions.split()
    },
    **{
        f"CC-{short.upper().replace(' ', '-')}-{version}": [
            f"licensed under cc {short} {version}", f"this work is licensed under a creative commons {words} {version} international license",
        ]
        for short, words in SHARED.items() for version in ("2.0", "2.5", "3.0", "4.0")
    },
}
# Each name also as a machine-readable line of a source file.
TEMPLATES = {name: [*texts, f"spdx license identifier {name.lower().replace('-', ' ')}"] for name, texts in STATEMENTS.items()}
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
# A passage without any of these words states no licence.
ANCHOR = r"(?i)licen[cs]|permission|redistribution|creative commons|\bcc\b"
# What tells licences apart: names, variants and versions.  Statements that
# differ in any of them are never taken for each other.
MARK = (
    r"\b(?:apache|mit(?= licen)|isc|bsd|[0-9](?= clause)|mozilla|mpl|eclipse|gnu|l?gpl|agpl|lesser|library|affero|documentation license|cc0|cc|creative commons|"
    r"by(?= (?:nc|nd|sa|[0-9]))|nc|nd|sa|attribution|noncommercial|sharealike|noderivatives|endorse)\b"
    r"|(?=[0-9])(?<=\b(?:version|v|license|apache|gpl|lgpl|agpl|mpl|cc0|by|nc|nd|sa|attribution|noncommercial|sharealike|noderivatives) )[0-9]+(?:\.[0-9]+)*\b"
)
# Where a clause ends; a point inside a version or name ends none.
CLAUSE_END = r"[;()]|\.(?![0-9A-Za-z])"
# What makes a clause deny a licence, in plain form.
DENIAL = r"\b(?:not|never|no longer|cannot be|isn t)(?: [a-z]+){0,2} (?:licensed|released|covered|distributed under|available under)\b"
# How many passages a statement may run over: a line, a title, a full text in lines.
SPANS = (1, 2, 30)


def _plain(passage: Column) -> Column:
    """Lower case, words apart by one space, versions in one form (v2 as version 2.0)."""
    text = F.regexp_replace(F.lower(passage), r"non-?commercial", "noncommercial")
    text = F.regexp_replace(F.regexp_replace(text, r"share-?alike", "sharealike"), r"no-?deriv(?:ative)?s\b", "noderivatives")
    text = F.regexp_replace(F.regexp_replace(text, r"licence", "license"), r"[^a-z0-9.]+|\.(?![0-9])", " ")
    text = F.regexp_replace(text, r"(?=v)(?<=\b(?:[al]?gpl|mpl) ?)v ?(?=[0-9])|\bv(?=[0-9])", " version ")
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"((?:version|gpl|license) +[0-9])(?![0-9.])(?! clause)", "$1.0"), " +", " "))


def _clauses(passage: Column) -> Column:
    """The clauses of a passage that mention a licence, and their parts between
    commas, alone and with the next one, as a version may follow a comma."""

    def parts(clause: Column) -> Column:
        between = F.split(clause, ",")
        pairs = F.transform(between, lambda part, i: F.concat_ws(",", part, F.get(between, i + 1)))
        return F.concat(F.array(clause), between, pairs)

    found = F.filter(F.split(passage, CLAUSE_END), lambda clause: clause.rlike(ANCHOR))
    return F.filter(F.flatten(F.transform(found, parts)), lambda text: text.rlike(ANCHOR))


def _terms(passage: Column) -> Column:
    return F.regexp_extract_all(F.lower(passage), F.lit(TERM), F.lit(0))


def _marks(plain: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.regexp_extract_all(plain, F.lit(MARK), F.lit(0)))), " ")


def _best(passages: Column, templates: list[tuple[str, str, str]], idf: dict[str, float], unseen: float) -> Column:
    """(cosine, name) of the passage and template (name, text, marks) that agree
    best, among those with the same marks."""
    rivals: dict[str, list[Column]] = {}
    for name, text, marks in templates:
        own = {t: n * idf[t] for t, n in Counter(text.split()).items()}
        norm = sqrt(sum(w * w for w in own.values()))
        weights = F.create_map(*[F.lit(x) for t, w in own.items() for x in (t, w / norm)])
        rivals.setdefault(marks, []).append(F.struct(F.lit(name).alias("name"), weights.alias("weights")))
    by_marks = F.create_map(*[x for marks, found in rivals.items() for x in (F.lit(marks), F.array(*found))])
    known = F.create_map(*[F.lit(x) for x in idf.items() for x in x])

    def compared(plain: Column) -> Column:
        def with_terms(terms: Column) -> Column:
            weigh = lambda t: F.struct(t.alias("term"), ((F.size(terms) - F.size(F.array_remove(terms, t))) * F.coalesce(F.element_at(known, t), F.lit(unseen))).alias("weight"))
            return F.element_at(F.transform(F.array(F.transform(F.array_distinct(terms), weigh)), nearest), 1)

        def nearest(vector: Column) -> Column:
            total = lambda value: F.aggregate(vector, F.lit(0.0), lambda s, v: s + value(v))
            norm = F.sqrt(total(lambda v: v["weight"] * v["weight"]))
            cosine = lambda r: total(lambda v: v["weight"] * F.coalesce(F.element_at(r["weights"], v["term"]), F.lit(0.0))) / norm
            return F.array_max(F.transform(F.element_at(by_marks, _marks(plain)), lambda r: F.struct(cosine(r).alias("cosine"), r["name"].alias("name"))))

        return F.when(F.map_contains_key(by_marks, _marks(plain)) & (plain != ""), F.element_at(F.transform(F.array(_terms(plain)), with_terms), 1))

    def stated(filled: Column) -> Column:
        starts = F.filter(F.transform(filled, lambda p, i: F.when(p.rlike(ANCHOR), i + 1)), lambda i: i.isNotNull())
        runs = F.flatten(F.transform(starts, lambda i: F.array(*[F.array_join(F.slice(filled, i, n), " ") for n in SPANS])))
        clauses = F.flatten(F.transform(starts, lambda i: _clauses(F.element_at(filled, i))))
        texts = F.filter(F.array_distinct(F.transform(F.concat(runs, clauses), _plain)), lambda t: ~t.rlike(DENIAL))
        return F.array_max(F.transform(texts, compared))

    return F.element_at(F.transform(F.array(F.filter(passages, lambda p: F.trim(p) != "")), stated), 1)


def licensed(
    files: DataFrame, path: str = "path", passages: str = "passages", notice: str = "notice",
    templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.6,
) -> DataFrame:
    """Add ``license`` and ``license_from`` (``file``, the directory, or null).

    ``passages``: the file's text as an array of lines or paragraphs.
    ``notice``: true for licence files.  The most frequent licence of a
    directory's licence files counts, ties to the smaller name.  Null paths
    inherit nothing; null passages state nothing.  Other columns pass through.
    """
    texts = [(name, text) for name, found in templates.items() for text in found]
    marks = files.sparkSession.range(1).select(F.array(*[_marks(F.lit(text)) for _, text in texts])).first()[0]
    vocabulary = sorted({t for _, text in texts for t in text.split()})
    terms = F.array_intersect(_terms(F.array_join(passages, " ")), F.array(*map(F.lit, vocabulary)))
    telling = files.where(F.exists(passages, lambda p: p.rlike(ANCHOR)))
    counts = {r[0]: r[1] for r in telling.select(F.explode(terms).alias("t")).groupBy("t").count().collect()}  # one row a template term
    total = telling.count()
    idf = {t: log((1 + total) / (1 + counts.get(t, 0))) + 1 for t in vocabulary}
    best = _best(F.col(passages), [(*text, m) for text, m in zip(texts, marks)], idf, log(1 + total) + 1)
    stated = F.when(best["cosine"] >= threshold, best["name"])
    added = {"_own": stated, "_dir": F.regexp_extract(path, r"(?s)^(.*/)", 1)}
    own = files.drop("license", "license_from").withColumns(added)

    found = saved(files.where(F.col(notice)).select(*[c.alias(name) for name, c in added.items()]).where("_own is not null").groupBy("_dir", "_own").count(), "directory-licenses")
    chosen = found.groupBy(F.col("_dir").alias("above")).agg(F.min_by("_own", F.struct(-F.col("count"), "_own")).alias("license"))
    steps = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    ancestors = own.select("_dir").distinct().where("_dir <> ''").select("_dir", F.explode(above).alias("above"))
    nearest = ancestors.join(chosen, "above").groupBy("_dir").agg(F.max_by(F.struct("license", "above"), F.length("above")).alias("_near"))
    joined = own.join(saved(nearest, "nearest-licenses"), "_dir", "left")
    return joined.withColumns({
        "license": F.coalesce("_own", "_near.license"), "license_from": F.when(F.col("_own").isNotNull(), "file").otherwise(F.col("_near.above")),
    }).drop("_own", "_dir", "_near")
