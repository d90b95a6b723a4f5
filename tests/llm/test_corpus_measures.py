"""Ranked search, toxicity and token alignment on small rows, against plain
Python versions or held-out texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from newsflow.llm import term_search, token_alignment, toxicity
from newsflow.llm.queries import WORD_PIECES, vocabulary

DOCS = "doc_id long, text string, key string, rank int, features string"
ODD_TEXTS = [None, "", " ", "a", "\t\n", "é😀 ß", "word " * 3000, "x" * 70000, " " * 30000 + "x", "same text here", "same text here", "a ▁ b", "<|endoftext|> <s>"]


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "clash", 7, "clash") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


# ------------------------------------------------------------- ranked search

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)))


def brute_force_ranking(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs]
    sizes = [c.total() for _, c in docs if c]
    df = Counter(t for _, c in docs for t in c)
    found = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * df[t] + 1))) for t in terms(text)}
        scored = []
        for i, counts in docs:
            length = 10 + 90 * counts.total() * len(sizes) // sum(sizes)
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t, w in weights.items() if t in counts)
            if score:
                scored.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return sorted(found)


def test_ranking_equals_brute_force(spark, monkeypatch):
    """Common and rare words, ties, and several small blocks and bundles."""
    rng = random.Random(5)
    words = [f"{c}{n}" for n in range(60) for c in "aBé"]
    text = lambda size: " ".join(rng.choice(words[: rng.choice([3, 20, 180])]) for _ in range(size))
    texts = ODD_TEXTS + [text(rng.randrange(1, 60)) for _ in range(600)] + ["a1 b2 a1"] * 30
    items = [(n, text(rng.randrange(0, 25))) for n in range(25)] + [(90, None), (91, "!?"), (92, "unknown"), (93, "A1, same TEXT")]
    monkeypatch.setattr(term_search, "BUNDLE_ITEMS", 10)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = term_search.ranked(table(spark, texts).repartition(5), asked, k=7).collect()
    assert sorted(map(tuple, found)) == brute_force_ranking(list(enumerate(texts)), items, 7)


def test_ranking_of_repeated_and_missing_ids(spark):
    docs = table(spark, ["red fox", "red fox", "red hen", None], ids=[4, 4, None, 5])
    items = spark.createDataFrame([(1, "red"), (1, "fox")], "item_id long, text string")
    found = sorted(term_search.ranked(docs, items).collect())
    assert [(r.rank, r.doc_id) for r in found] == [(1, 4), (2, 4), (3, None)]


def test_ranking_without_rows(spark):
    items = spark.createDataFrame([(1, "red")], "item_id long, text string")
    assert term_search.ranked(table(spark, []), items).count() == 0
    assert term_search.ranked(table(spark, ["red"]), items.limit(0)).count() == 0


# ----------------------------------------------------------- token alignment

def brute_force_alignment(texts):
    """Measures of each text by comparing all token ends."""
    pieces_path = os.path.join(os.path.dirname(vocabulary()), WORD_PIECES)
    byte_level, pieces = Tokenizer.from_file(vocabulary()), sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    byte_level.encode_special_tokens = True
    aligner = token_alignment.Aligner(byte_level.to_str(), open(pieces_path, "rb").read())
    rows, counts = [], Counter()
    for text in texts:
        a, b = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        ends = [[sum(len(table[i]) for i in ids[: n + 1]) for n in range(len(ids))] for table, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
        joined = [b"".join(table[i] for i in ids) for table, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
        if not text or set(joined) != {(" " + text).encode()}:
            rows.append(None)
            continue
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [
            "|".join(",".join(str(i) for i, end in zip(ids, stops) if start < end <= stop) for ids, stops in ((a, ends[0]), (b, ends[1])))
            for start, stop in zip([0, *common], common)
        ]
        links = [(x, y) for x, end in zip(a, ends[0]) for y, other in zip(b, ends[1]) if end == other]
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    for row in rows:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            *sizes, links, digest = row
            yield *sizes, len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), digest


def test_alignment_equals_brute_force(spark):
    rng = random.Random(2)
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + ["It's  1½ naïve\x00 text…\n\n  end ", "plain words " * 20]
    texts += ["".join(rng.choice("aeinrst é\n1_日") for _ in range(rng.randrange(200))) for _ in range(40)]
    texts += ["a copied text"] * 30
    folder = os.path.dirname(vocabulary())
    found = token_alignment.aligned(table(spark, texts), vocabulary(), os.path.join(folder, WORD_PIECES)).collect()
    assert [tuple(row) for row in sorted(found)] == [(i, *row) for i, row in enumerate(brute_force_alignment(texts))]


def test_alignment_of_long_repeated_and_no_rows(spark):
    pieces = os.path.join(os.path.dirname(vocabulary()), WORD_PIECES)
    found = token_alignment.aligned(table(spark, ODD_TEXTS, ids=[None, 1] * 6 + [1]), vocabulary(), pieces).collect()
    assert len(found) == len(ODD_TEXTS)
    assert token_alignment.aligned(table(spark, []), vocabulary(), pieces).count() == 0


# ------------------------------------------------------------------ toxicity

# The insults are made up for the test, so they are in no word list.
INSULTS = ["grobnik", "flarpish", "zwuddle"]


def made_up_text(rng, toxic):
    words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}r" for _ in range(rng.randrange(20, 80))]
    if toxic:
        for _ in range(rng.randrange(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["you ", ""]) + rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(4)
    rows = [(n, made_up_text(rng, n % 6 == 0), int(n % 6 == 0)) for n in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(docs.drop("toxic"), docs.drop("text"))


def test_toxicity_of_unseen_texts(spark, classifier):
    rng = random.Random(9)
    texts = [made_up_text(rng, n % 2 == 0) for n in range(200)]
    found = {r.doc_id: r for r in toxicity.score(table(spark, texts), classifier).collect()}
    right = sum((found[n].score >= 0.5) == (n % 2 == 0) for n in range(200))
    assert right >= 190
    assert found[0].features == "clash"


def test_toxicity_of_odd_texts(spark, classifier):
    rows = toxicity.score(table(spark, ODD_TEXTS, ids=[None] * len(ODD_TEXTS)), classifier).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score < 0.5 for r in rows)
    assert toxicity.score(table(spark, []), classifier).count() == 0


def test_disguised_words_are_restored():
    found = toxicity.disguised_words("a gr0bn1k, a g.r.o.b.n.i.k and g r o b n i k! in 2003")
    assert found.count("grobnik") == 3


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1), (2, None), (None, 0)], 1.0)])
def test_toxicity_without_both_classes(spark, labels, score):
    docs = table(spark, ["one text", "another", None])
    fitted = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score(docs, fitted).collect()] == [score] * 3
