"""How the tokens of two tokenizers line up over a corpus.

Each distinct text is tokenized and aligned once, whatever the number of its
copies: rows are shuffled by their full text first, and what a text adds to
corpus-wide counts is weighted by its multiplicity.  Wherever a token of the
one tokenizer (A, byte-level) and one of the other (B, word pieces) end at the
same byte, the two are linked, and these places cut both rows into groups.
No token reaches across a single space between two words, so words are aligned
once per worker and remembered, and a text's alignment is that of its words.

Of two linked tokens the shorter one is a suffix of the other, so the pairs
that can ever be linked follow from the two vocabularies alone.  They are
numbered once, which bounds the table of corpus-wide counts: it is small enough
to sum in every task and to broadcast, whatever the size of the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm.bpe import byte_alphabet, tokenizer_spec
from newsflow.session import saved, ship_package

# The byte-level split pattern of vocabulary A.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern engine runs out of stack in very long white space.
LONG_SPACE = re.compile(r"\s{20000}")
# Tokens of both kinds end where a single space stands between other characters.
CUT = re.compile(r"(?<=\S) (?=\S)")
# Texts looked at together for words that are new, and words remembered in a worker.
BLOCK_TEXTS = 256
MEMO_WORDS = 400_000
RUN_WORDS = 2000  # tokenized in one go
# Texts that hold at least this share of all rows are at most 1/HOT_SHARE.
HOT_SHARE = 0.001

MEASURES = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


class Aligner:
    """Both tokenizers and the numbered pairs of tokens that can be linked."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.spec, alphabet = byte_level, byte_alphabet()
        vocab = {bytes(alphabet[c] for c in t): i for t, i in json.loads(byte_level)["model"]["vocab"].items() if all(c in alphabet for c in t)}
        special = {t["content"].encode() for t in json.loads(byte_level).get("added_tokens", [])}
        vocab = {t: i for t, i in vocab.items() if t not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocab, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.a_bytes[i] = token
        self.b_bytes = [piece_bytes(self.pieces, i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        self.pairs = linkable_pairs(self.a_bytes, self.b_bytes)
        self.spans_spaces = any(b" " in t.lstrip(b" ") for t in self.b_bytes)
        self.memo: dict[str, tuple[int, int, bytes, bytes] | None] = {}
        # Ids as written in a digest, followed by each sign that can come after.
        ends = [(self.a_bytes, b","), (self.a_bytes, b"|"), (self.b_bytes, b","), (self.b_bytes, b";")]
        self.written = [b"%d%s" % (i, sign) for table, sign in ends for i in range(len(table))]
        self.written_sizes = np.array([len(w) for w in self.written])

    @functools.cached_property
    def exact(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.spec)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text by A, which gets a space in front, and by B, which adds it."""
        if LONG_SPACE.search(text):
            a = np.array(self.exact.encode(" " + text, add_special_tokens=False).ids, np.int64)
        else:
            a = self.fast.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        return a, np.array(self.pieces.encode(text), np.int64)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, bytes]]:
        """The measures of each text and the packed numbers of its linked pairs."""
        words = [[t] if self.spans_spaces else CUT.split(t) if t else [] for t in texts]
        new = set().union(*words).difference(self.memo)
        if len(self.memo) + len(new) > MEMO_WORDS:
            self.memo.clear()
            new = set().union(*words)
        edges = {w for w in new if w[0].isspace() or w[-1].isspace()}
        inner = list(new - edges)
        for group in [*(inner[at : at + RUN_WORDS] for at in range(0, len(inner), RUN_WORDS)), *([w] for w in edges)]:
            self._learn(group)
        for row in words:
            parts = [self.memo[w] for w in row]
            if not parts or None in parts:
                yield 0, 0, 0, 0, "", b""
                continue
            a, b, written, links = zip(*parts)
            links = b"".join(links)
            yield sum(a), sum(b), len(links) // 4, len(links) // 4, hashlib.sha256(b"".join(written)[:-1]).hexdigest(), links

    def _learn(self, words: list[str]) -> None:
        """Align words as they are between single spaces, all in one row.  A word
        that a tokenizer does not give back byte for byte is remembered as None."""
        text = " ".join(words)
        a, b = self.tokens(text)
        data = b" " + text.encode()
        if any(b"".join(map(table.__getitem__, ids.tolist())) != data for table, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(words) == 1:
                self.memo[text] = None
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        a_cut, b_cut = (_marks(theirs, len(data))[own] for own, theirs in ((a_ends, b_ends), (b_ends, a_ends)))
        a_last, b_last = np.flatnonzero(a_cut), np.flatnonzero(b_cut)
        pairs = np.searchsorted(self.pairs, a[a_last] * len(self.b_bytes) + b[b_last]).astype(np.int32).tobytes()

        # In the digest a group's A tokens come first, then its B tokens.
        row = np.empty(len(a) + len(b), np.int64)
        a_group, b_group = a_cut.cumsum() - a_cut, b_cut.cumsum() - b_cut
        row[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a + len(self.a_bytes) * a_cut
        row[np.arange(len(b)) + a_last[b_group] + 1] = 2 * len(self.a_bytes) + b + len(self.b_bytes) * b_cut
        written = b"".join(map(self.written.__getitem__, row.tolist()))
        ends = np.concatenate([[0], self.written_sizes[row].cumsum()])

        stops = np.cumsum([len(w.encode()) + 1 for w in words])
        n_a, n_b, n_links = (np.searchsorted(found, stops, "right") for found in (a_ends, b_ends, a_ends[a_last]))
        sizes = (np.diff(n, prepend=0).tolist() for n in (n_a, n_b))
        at, link = 0, 0
        for word, a_size, b_size, end, last in zip(words, *sizes, ends[n_a + n_b].tolist(), (4 * n_links).tolist()):
            self.memo[word] = (a_size, b_size, written[at:end], pairs[link:last])
            at, link = end, last


def _marks(places: np.ndarray, stop: int) -> np.ndarray:
    marks = np.zeros(stop + 1, bool)
    marks[places] = True
    return marks


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor, token: int) -> bytes:
    """The bytes that a word piece stands for."""
    piece = pieces.id_to_piece(token)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(token) else piece.replace("▁", " ").encode()


def linkable_pairs(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
    """All pairs of which one token is a suffix of the other, as sorted numbers
    a * (size of B) + b.  There are few more than the vocabularies have bytes."""
    a_ids, b_ids = defaultdict(list), defaultdict(list)
    for table, ids in ((a_bytes, a_ids), (b_bytes, b_ids)):
        for i, token in enumerate(table):
            ids[token].append(i)
    size = len(b_bytes)
    longer_a = (a * size + b for a, t in enumerate(a_bytes) for at in range(len(t)) for b in b_ids.get(t[at:], ()))
    longer_b = (a * size + b for b, t in enumerate(b_bytes) for at in range(len(t)) for a in a_ids.get(t[at:], ()))
    return np.unique(np.fromiter(itertools.chain(longer_a, longer_b), np.int64))


@functools.lru_cache(maxsize=1)
def aligner_of(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner per Python worker, built on first use."""
    return Aligner(byte_level, pieces)


def _links(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of all texts in a row, and how many each text has."""
    packed = rows["links"].to_pylist()
    return np.frombuffer(b"".join(packed), np.int32), np.array([len(p) // 4 for p in packed], np.int64)


def aligned(docs: DataFrame, byte_level: str, pieces: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment measures of each document row: ``id``, n_a and n_b (tokens),
    n_groups, n_links, groups_sha256 (of the ids in groups, ``a,a|b;a|b,b``),
    n_best and count_sum.

    A pair of ids counts once for each link in each row of the corpus.  n_best
    is the number of links whose pair is the most frequent one of its B id,
    and count_sum adds the counts of all links.  ``byte_level`` is the path of a
    byte-level vocabulary in the JSON layout of the tokenizers library, ``pieces``
    that of a word-piece model; both are read where this function is called.

    Null and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens: all measures are 0 and the digest is ''.  Ids may
    repeat or be null: each row has a result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(pieces, "rb") as file:
        files = spark.sparkContext.broadcast((tokenizer_spec(byte_level), file.read()))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner_of(*files.value).align
        for rows in batches:
            blocks = (rows["text"].slice(at, BLOCK_TEXTS).to_pylist() for at in range(0, rows.num_rows, BLOCK_TEXTS))
            found = zip(*itertools.chain.from_iterable(map(align, blocks)))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            columns = [pa.array(c, kind) for c, kind in itertools.zip_longest(found, kinds, fillvalue=())]
            yield pa.RecordBatch.from_arrays([rows["key"], rows["copies"], *columns], schema.names)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(aligner_of(*files.value).pairs), np.int64)
        for rows in batches:
            pairs, sizes = _links(rows)
            total += np.bincount(pairs, np.repeat(rows["copies"].to_numpy(), sizes), len(total)).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["pair", "n"])

    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = rows.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(key, "copies", "text")
    kinds = f"key binary, copies bigint, {MEASURES}, links binary"
    schema = spark.createDataFrame([], kinds).schema
    found = saved(texts.mapInArrow(measured, kinds), "aligned-texts")

    # Bounded by the vocabularies, see linkable_pairs.
    counted = found.select("copies", "links").mapInArrow(summed, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = aligner_of(*files.value).pairs
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["pair"]] = counted["n"]
    b_ids = pairs % len(aligner_of(*files.value).b_bytes)
    highest = np.zeros(b_ids.max() + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[b_ids]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for rows in batches:
            pairs, sizes = _links(rows)
            stops = np.concatenate([[0], sizes.cumsum()])
            sums = [np.concatenate([[0], of[pairs].cumsum(dtype=np.int64)]) for of in (best, counts)]
            more = [pa.array(s[stops[1:]] - s[stops[:-1]]) for s in sums]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *more], [*schema.names[:-1], "n_best", "count_sum"])

    measures = saved(found.mapInArrow(scored, f"key binary, copies bigint, {MEASURES}, n_best bigint, count_sum bigint"), "text-measures")
    return _joined(rows.select("id", key), measures).select(
        F.col("id").alias(id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _joined(rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Each row with the measures of its text.

    A text may have any share of the rows.  The few that have many, at most
    1 / HOT_SHARE, are broadcast, so the shuffle meets none of them.
    """
    total = measures.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    is_hot = F.col("copies") > HOT_SHARE * total
    hot, others = F.broadcast(measures.where(is_hot)), measures.where(~is_hot)
    keys = F.broadcast(measures.where(is_hot).select("key"))
    return rows.join(hot, "key").unionByName(rows.join(keys, "key", "left_anti").join(others, "key"))
