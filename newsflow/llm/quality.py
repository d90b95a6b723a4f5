"""Text quality by votes of the nearest labelled texts in a latent space.

A text is described by how its characters follow each other: counts of
character-class trigrams, and of words and lines that repeat the one before.
The labelled sample's term matrix, weighted by TF-IDF, gives the latent
directions (a truncated singular value decomposition).  The labelled vectors
are broadcast, their number is bounded, and each text's cosine with all of them
comes from one matrix product per block of texts.  The nearest ones vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.session import ship_package

# Character classes: letters by case, digits, space, line end, common
# punctuation, other punctuation one by one, and bytes of characters beyond ASCII.
CLASSES = 16
CLASS = np.full(256, 15, np.uint16)
for _number, _characters in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:?'\"-", "!", "|", "$%&*#", "()[]{}", "<>=/\\", "@_~^`+"]):
    CLASS[list(_characters.encode())] = _number
CLASS[128:] = 0  # letters with accents and of other scripts
REPEATS = ("word repeats", "line repeats")
TERMS = CLASSES**3 + len(REPEATS)
BLOCK = 512


def term_counts(text: str) -> np.ndarray:
    """Counts of all terms in a whole text."""
    counts = np.zeros(TERMS, np.float32)
    kinds = CLASS[np.frombuffer(text.encode(), np.uint8)]
    if len(kinds) > 2:
        counts[: CLASSES**3] = np.bincount(kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:], minlength=CLASSES**3)
    for place, parts in ((-2, text.split()), (-1, text.split("\n"))):
        counts[place] = 8 * sum(map(str.__eq__, parts, parts[1:]))
    return counts


@dataclass
class Voters:
    """What fitting keeps: term weights, latent directions, labelled vectors."""

    weight: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = (np.sqrt(counts) * self.weight) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among the nearest vectors, by similarity; the
        sample's own share where nothing is similar, as for empty texts."""
        near = np.maximum(self.latent(np.stack([term_counts(t) for t in texts])) @ self.vectors.T, 0)
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.take_along_axis(near, best, 1).astype(float)
        total = weight.sum(1)
        votes = (weight * self.labels[best]).sum(1)
        return np.clip(np.where(total > 1e-9, votes / np.maximum(total, 1e-9), self.labels.mean()), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 4000, dimensions: int = 48, neighbours: int = 15) -> Voters:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their id.

    Rows without an id or a label are left out.  Without any labelled text
    nothing speaks against any text, and all score 1.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(id, F.col(label).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(id), id).limit(sample)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [term_counts(t or "") for t in rows[text]]
            yield pd.DataFrame({"_label": rows["_label"], "terms": [np.flatnonzero(c).astype(np.int32) for c in found], "counts": [c[c > 0] for c in found]})

    texts = docs.select(id, text).join(F.broadcast(chosen), id).select(text, "_label")
    rows = texts.mapInPandas(described, "_label double, terms array<int>, counts array<float>").toPandas()
    if rows.empty:
        return Voters(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1), neighbours)
    counts = np.zeros((len(rows), TERMS), np.float32)
    for i, (terms, values) in enumerate(zip(rows["terms"], rows["counts"])):
        counts[i, terms] = values
    weight = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    used = np.flatnonzero(counts.any(0))
    _, vectors = np.linalg.eigh((m := np.sqrt(counts[:, used]) * weight[used]).T @ m)
    directions = np.zeros((TERMS, min(dimensions, len(used))), np.float32)
    directions[used] = vectors[:, ::-1][:, : directions.shape[1]]
    voters = Voters(weight, directions, np.empty(0), rows["_label"].to_numpy(), neighbours)
    voters.vectors = voters.latent(counts)
    return voters


def score(docs: DataFrame, voters: Voters, text: str = "text", name: str = "score") -> DataFrame:
    """Add the score of each whole text, from 0 to 1 (null counts as empty)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        found = [shared.value.scores(texts.iloc[i : i + BLOCK].tolist()) for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([*found, np.empty(0)]))

    return docs.withColumn(name, scored(F.coalesce(F.col(text), F.lit(""))))
