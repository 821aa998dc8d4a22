"""Loading public tokenizer files on the driver and using them in tasks.

The file is read once where the job starts and travels with the task, so
executors need no copy of it on their own disks.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

#: Split pattern that belongs to the ``.tiktoken`` rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that ``str.split`` takes for white space and tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE = re.compile("[ \t\n\r\f\v]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their merge ranks from a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line)}


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes):
    """A tiktoken encoding without special tokens from the content of a rank file."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(piece): int(rank) for piece, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Encodes texts with a lower-casing ``tokenizers`` vocabulary that never joins letters
    with punctuation or text across white space.

    Such a vocabulary encodes a text as the sequence of its words, so each distinct
    word is encoded once and remembered: this dictionary maps words to their ids.
    Plain Latin words go straight to the merges, also with ASCII marks at their end;
    all others through the whole tokenizer. Ids are little-endian unsigned 32-bit
    integers. Of the words met before the last ``max_words``, only those in use are
    remembered.
    """

    PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+)([!-/:-@\\[-`{-~]*)")

    def __init__(self, definition: str, max_words: int = 150_000):
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.max_words = max_words
        self.before: dict[str, bytes] = {}

    def _plain(self, word: str) -> bytes:
        lower = word.lower()
        found = self.get(lower) or self.before.get(lower)
        if found is None:
            spelled = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.letters)
            found = self[lower] = array("I", [token.id for token in self.merge(spelled)]).tobytes()
        return found

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word)
        if found is None:
            if word.isascii() and word.isalpha():
                found = self._plain(word)
            elif plain := self.PLAIN.fullmatch(word):
                letters, marks = plain.groups()
                found = self._plain(letters) + self[marks]
            else:
                found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        words = WHITE.split(text) if SEPARATORS.search(text) else text.split()
        if len(self) > self.max_words:
            self.before = dict(self)
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, words))
