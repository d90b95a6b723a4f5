"""Byte-level BPE encoding and decoding in a bounded window.

A merge list alone decides how far a tokenizer has to look ahead: whether a
token survives depends on what its right neighbour merges into, which depends
on that neighbour's neighbour, but each step of such a chain needs an earlier
merge than the one before it, so chains end.  ``lookahead`` computes the
longest one from the merge list.  ``Codec.encode`` therefore works as a
transducer: it reads a word in a window, emits every token that ends at least
``lookahead`` bytes before the window's end, since nothing that follows can
change it, and drops those bytes.  A word of a gigabyte needs no more memory
than one of a kilobyte.  Decoding feeds token bytes to an incremental UTF-8
decoder, which carries only an unfinished character between tokens.

Tokens are stored as packed little-endian 32-bit integers, the layout that
training jobs map into memory.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.session import ship_package

# The byte-level split: contractions, then runs of letters, digits or other
# characters with one leading space, then white space.  White space is the
# Unicode property, which unlike \s leaves out the separators U+001C to U+001F.
SPLIT = regex.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same split in the classes of the standard library, three times as fast.
# They differ only on those separators and on numbers that are no decimal
# digits, such as fractions and Roman numerals; characters beyond the basic
# plane are left to the exact pattern too, as sets of them are slow to test.
PLAIN_SPLIT = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
NOT_PLAIN = re.compile(
    "[\x1c-\x1f%s]" % "".join(chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) in ("No", "Nl"))
)


def is_plain(text: str) -> bool:
    return (text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)) and not NOT_PLAIN.search(text)


# A word never spans the place where white space begins, so texts can be cut there.
CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
SEGMENT_CHARS = 1 << 16
# Rows converted at a time.
SLICE = 256
# Words that each of two generations remembers in a worker, and the longest of them.
MEMO_ENTRIES = 100_000
MEMO_CHARS = 32


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    visible Latin-1 characters stand for themselves, the other bytes take
    the code points from 256 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """How many bytes after a token's end can still change that token.

    ``taken[t]``: bytes to see after token t to know whether one of the
    merges read so far takes t as its left part.  ``formed[t]``: the same to
    know whether t is formed at all, or its right part is taken before.
    """
    taken: dict[bytes, int] = {}
    formed: dict[bytes, int] = {}
    for left, right in merges:
        settled = max(taken.get(right, 0), formed.get(right, 0))
        formed[left + right] = max(formed.get(left + right, 0), settled)
        taken[left] = max(taken.get(left, 0), len(right) + settled)
    return max([1, *taken.values(), *formed.values()])


class Decoder:
    """The tokens of one vocabulary file and what they stand for."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        as_bytes = functools.partial(_token_bytes, byte_alphabet())
        vocab = {as_bytes(t): i for t, i in data["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.token_bytes = _TokenBytes({i: t for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()})
        self._learn(vocab, data["model"]["merges"], as_bytes)

    def _learn(self, vocab: dict[bytes, int], merges: list, as_bytes: Callable[[str], bytes]) -> None:
        """Decoding needs no merges."""

    def decode(self, tokens: bytes) -> str:
        """Text of packed token ids; bytes that are no UTF-8 become U+FFFD and
        unknown ids nothing."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.frombuffer(tokens, "<u4")
        blocks = (ids[i : i + SEGMENT_CHARS].tolist() for i in range(0, len(ids), SEGMENT_CHARS))
        parts = [decoder.decode(b"".join(map(self.token_bytes.__getitem__, block))) for block in blocks]
        return "".join(parts) + decoder.decode(b"", True)


class Codec(Decoder):
    """Encoder and decoder for one vocabulary file."""

    def _learn(self, vocab: dict[bytes, int], merges: list, as_bytes: Callable[[str], bytes]) -> None:
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ", 1)) for m in merges]
        merges = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        self.lookahead = lookahead(merges)
        self.rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged_id = [vocab[a + b] for a, b in merges]
        self.no_merge = len(merges)
        self.byte_ids = [vocab.get(bytes([b])) for b in range(256)]
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.memo = _Memo(self)

    def _merged(self, data: bytes) -> list[int]:
        """Tokens of one window: apply the merges, earliest first, leftmost first."""
        ids = [self.byte_ids[b] for b in data]
        rank_of, last = self.rank.get, self.no_merge
        ranks = [rank_of(pair, last) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != last:
            i = ranks.index(rank)
            ids[i : i + 2] = [self.merged_id[rank]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), last)
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), last)
        return ids

    def word_tokens(self, word: bytes) -> Iterator[int]:
        """Tokens of one word, each as soon as nothing that follows can change it."""
        at, size = 0, 4 * self.lookahead
        while at < len(word):
            window = word[at : at + size]
            stable = len(word) if at + size >= len(word) else at + size - self.lookahead
            for token in self._merged(window):
                if at + len(self.token_bytes[token]) > stable:
                    break
                at += len(self.token_bytes[token])
                yield token

    def encode(self, text: str) -> bytes:
        """Packed token ids of a whole text; names of special tokens in it
        become those tokens."""
        parts, at = [], 0
        for found in self.special_pattern.finditer(text) if self.special_pattern else ():
            parts += self._plain(text, at, found.start())
            parts.append(pack([self.special[found.group()]]))
            at = found.end()
        parts += self._plain(text, at, len(text))
        return b"".join(parts)

    def _plain(self, text: str, at: int, stop: int) -> Iterator[bytes]:
        text = text[at:stop]
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + SEGMENT_CHARS) if len(text) - at > SEGMENT_CHARS else None
            segment = text[at : cut.start()] if cut else text[at:]
            split = PLAIN_SPLIT if is_plain(segment) else SPLIT
            yield b"".join(map(self.memo.__getitem__, split.findall(segment)))
            at += len(segment)


def pack(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


class _TokenBytes(dict):
    def __missing__(self, token: int) -> bytes:
        return b""


class _Memo(dict):
    """Packed tokens by word.

    Holds two generations: when the younger is full it becomes the older, whose
    words are forgotten unless they were met again meanwhile.
    """

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec, self.older = codec, {}

    def __missing__(self, word: str) -> bytes:
        tokens = self.older.get(word)
        if tokens is None:
            tokens = pack(self.codec.word_tokens(word.encode()))
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[word] = tokens
        return tokens


def _token_bytes(alphabet: dict[str, int], token: str) -> bytes:
    return bytes(alphabet[c] for c in token)


@functools.lru_cache(maxsize=2)
def codec_of(spec: str) -> Codec:
    """One codec per Python worker and vocabulary, built on first use."""
    return Codec(spec)


@functools.lru_cache(maxsize=2)
def decoder_of(spec: str) -> Decoder:
    return Decoder(spec)


def converted(column: pa.Array, convert: Callable, kind: pa.DataType) -> pa.Array:
    """Convert a column a few rows at a time, so that only those are Python objects."""
    parts = [pa.array([convert(v) for v in column[i : i + SLICE].to_pylist()], kind) for i in range(0, len(column), SLICE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def tokenizer_spec(path: str) -> str:
    """Contents of a vocabulary file, to be sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add ``tokens``: the packed token ids of each whole text.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the JSON
    layout of the tokenizers library, read where this function is called.
    Null and empty texts give no tokens (empty binary).  Other columns pass
    through; a column that already has the name ``tokens`` is replaced.
    """
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return converted(texts, codec_of(spec.value).encode, pa.binary())

    return docs.withColumn(tokens, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode(docs: DataFrame, tokenizer: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """Add ``decoded``: the text of packed token ids (null tokens: empty)."""
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer))

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        return converted(packed, decoder_of(spec.value).decode, pa.string())

    return docs.withColumn(text, decoded(F.coalesce(F.col(tokens), F.lit(b""))))
