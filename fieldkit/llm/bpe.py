"""Byte-level BPE encoding and decoding.

Texts are split into words by the vocabulary's pattern. A word's bytes are
joined into tokens, the lowest rank first, and each task remembers the words it
met, so a common word is merged once. Documents stay where they are:
nothing is shuffled or gathered. Decoding joins the byte pieces of the ids.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import read_documents, stored, texts_of
from fieldkit.llm.vocabulary import SPLIT_PATTERN, tokenizer_file

SPACES = re.compile(r"\s ")
#: Characters of words, and of parts of texts between spaces, that an encoder remembers before it starts anew.
KNOWN_CHARS = 8_000_000
#: From here on, looking through all pieces of a word for the next union would be slower than a heap.
LONG_BYTES = 200


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a word: its neighbouring pieces are joined in order of the union's rank, the first of them on a tie."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > LONG_BYTES:
        return merged_long(word, ranks)
    get, none = ranks.get, 1 << 32
    pieces = [word[at : at + 1] for at in range(len(word))]
    unions = [get(word[at : at + 2], none) for at in range(len(word) - 1)]
    # The word itself is no token, so two pieces always remain.
    while (lowest := min(unions)) != none:
        at = unions.index(lowest)
        del unions[at]
        piece = pieces[at] = pieces[at] + pieces.pop(at + 1)
        if at < len(unions):
            unions[at] = get(piece + pieces[at + 1], none)
        if at:
            unions[at - 1] = get(pieces[at - 1] + piece, none)
    return [ranks[piece] for piece in pieces]


def merged_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for a word of any length in n log n steps, with the next unions on a heap."""
    size = len(word)
    # A piece is known by its start; ``ends`` is 0 where no piece starts any more.
    ends, before = list(range(1, size + 1)), list(range(-1, size))
    unions = [(ranks[word[at : at + 2]], at, at + 1, at + 2) for at in range(size - 1) if word[at : at + 2] in ranks]
    heapify(unions)
    while unions:
        _, start, middle, end = heappop(unions)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], before[end] = end, 0, start
        if start and (rank := ranks.get(word[before[start] : end])) is not None:
            heappush(unions, (rank, before[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heappush(unions, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class TextEncoder:
    """Encodes texts by the ranks in a ``.tiktoken`` file's content, as little-endian unsigned 32-bit ids."""

    def __init__(self, content: bytes):
        self.ranks = {piece: rank for rank, piece in byte_pieces(content).items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.chars = 0

    def _words(self, text: str) -> bytes:
        found, known = self.split(text), self.words
        for word in found:
            if word not in known:
                known[word] = array("I", merged(word.encode(), self.ranks)).tobytes()
                self.chars += len(word)
        return b"".join([known[word] for word in found])

    def encode(self, text: str) -> bytes:
        if self.chars > KNOWN_CHARS:
            self.words, self.parts, self.chars = {}, {}, 0
        if SPACES.search(text):
            return self._words(text)
        # The pattern always splits before a single space, so the parts after one can be looked up.
        first, *rest = text.split(" ")
        known = self.parts
        for part in set(rest).difference(known):
            known[part] = self._words(" " + part)
            self.chars += len(part)
        return self._words(first) + b"".join([known[part] for part in rest])


@lru_cache(maxsize=1)
def text_encoder(content: bytes) -> TextEncoder:
    """One encoder per Python worker, which keeps the words it knows from task to task."""
    return TextEncoder(content)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` per row of ``docs`` (``doc_id, text``; null text is empty), stored.

    ``ids`` holds little-endian unsigned 32-bit token ids, as the vocabulary's own
    library gives them without special tokens.
    """
    content = Path(ranks_path).read_bytes()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([*map(text_encoder(content).encode, texts)], dtype=object)

    return stored(texts_of(docs).select("doc_id", ids("text").alias("ids")), "token-ids")


@lru_cache(maxsize=1)
def byte_pieces(content: bytes) -> dict[int, bytes]:
    """The byte piece of every token id."""
    return {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in content.splitlines() if line)}


def decoded(ids: Column, ranks_path: str) -> Column:
    """The bytes of encoded ids: their pieces, joined."""
    content = Path(ranks_path).read_bytes()

    @F.pandas_udf("binary")
    def join(encoded: pd.Series) -> pd.Series:
        pieces = byte_pieces(content)
        return pd.Series([b"".join([pieces[i] for i in array("I", e)]) for e in encoded], dtype=object)

    return join(ids)


def decimal(ids: Column) -> Column:
    """Encoded ids as decimal numbers joined by commas."""

    @F.pandas_udf("string")
    def write(encoded: pd.Series) -> pd.Series:
        return pd.Series([",".join(map(str, array("I", e))) for e in encoded], dtype=object)

    return write(ids)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and their decoding, as digests."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = encode(read_documents(spark, sf_dir), path)
    return found.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2(decimal(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
