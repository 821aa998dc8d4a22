"""Chat formatting with a loss mask aligned to the tokens.

A conversation is rendered as one text, encoded once with character offsets,
and each token is under the loss when its span meets the text of an assistant
turn. Turns are marked by control strings that are single tokens, so no token
crosses the border of a turn's text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.vocabulary import SPLIT_PATTERN, byte_letters, tokenizer_file

START, TEXT, END = "<|im_start|>", "<|im_text|>", "<|im_end|>"
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
#: Conversations are handed to Spark in frames of about this many characters.
FRAME_CHARS = 1_000_000


def escape(text: str) -> str:
    """Break up control strings: every backslash is doubled and ``<|`` gets one inside."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the spans of its assistant texts, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token span meets one of the sorted, disjoint ``spans``."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    nearest = np.searchsorted(spans[:, 1], offsets[:, 0], side="right")
    inside = nearest < len(spans)
    return inside & (offsets[:, 1] > spans[np.minimum(nearest, len(spans) - 1), 0])


def chat_tokenizer(definition: str):
    """The vocabulary with the control strings as tokens of their own; offsets keep white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = False
    tokenizer.add_special_tokens([START, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


class ChatEncoder:
    """Token ids of formatted conversations and the characters they stand for.

    The vocabulary is a byte-level one with the control strings as tokens of their
    own. It encodes a text word by word, so each distinct word is encoded once and
    remembered, up to ``max_words`` of them.
    """

    CONTROL = re.compile("(" + "|".join(map(re.escape, (START, TEXT, END))) + ")")

    def __init__(self, definition: str, max_words: int = 150_000):
        self.tokenizer = chat_tokenizer(definition)
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        rows, at = array("i"), 0
        if word.isascii() and word not in (START, TEXT, END):
            # One letter of the vocabulary stands for one character here, and merging alone is quicker.
            for token in self.merge(word.translate(self.letters)):
                rows.extend((token.id, at, at + len(token.value)))
                at += len(token.value)
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False)
            for number, span in zip(found.ids, found.offsets, strict=True):
                rows.extend((number, *span))
        return rows.tobytes()

    def encode(self, formatted: str) -> np.ndarray:
        """Rows of id, first character and end."""
        words: list[str] = []
        for at, part in enumerate(self.CONTROL.split(formatted)):
            words += [part] if at % 2 else self.split(part)
        if len(self.known) > self.max_words:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = self._word(word)
        spelled = [self.known[word] for word in words]
        tokens = np.frombuffer(b"".join(spelled), np.int32).reshape(-1, 3).copy()
        ends = np.cumsum([0, *map(len, words)])
        tokens[:, 1:] += np.repeat(ends[:-1], [len(s) // 12 for s in spelled]).astype(np.int32)[:, None]
        return tokens


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns back from a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_loss_text(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """The text under the loss mask. Tokens that share a character contribute it once."""
    parts, done = [], 0
    for lo, hi in zip(starts[loss].tolist(), ends[loss].tolist(), strict=True):
        if hi > done:
            parts.append(formatted[max(lo, done) : hi])
            done = hi
    return unescape("".join(parts))


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``):
    ``conv_id, formatted, ids, starts, ends, loss``.

    Turns are ordered by ``turn``, and equal or null turn numbers by role and
    text; repeated rows are repeated turns. A null role or text is empty, and
    rows without a ``conv_id`` form one conversation. Rows are sorted by Spark,
    and a task holds one conversation at a time.
    """
    definition = Path(tokenizer_path).read_text()
    schema = "conv_key string, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"
    columns = ["conv_key", "formatted", "ids", "starts", "ends", "loss"]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, made, size = ChatEncoder(definition), [], 0
        turns = (turn for batch in batches for turn in zip(batch["conv_key"], batch["role"], batch["text"], strict=True))
        for key, group in groupby(turns, key=itemgetter(0)):
            text, spans = render([turn[1:] for turn in group])
            tokens = encoder.encode(text)
            made.append((key, text, *tokens.T, loss_mask(tokens[:, 1:], spans)))
            size += len(text)
            if size >= FRAME_CHARS:
                yield pd.DataFrame(made, columns=columns)
                made, size = [], 0
        yield pd.DataFrame(made, columns=columns)

    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_key"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_key").sortWithinPartitions("conv_key", "turn", "role", "text")
    made = ordered.mapInPandas(encode, schema)
    conv_id = F.when(F.col("conv_key") != "", F.col("conv_key")).cast(turns.schema["conv_id"].dataType)
    return made.select(conv_id.alias("conv_id"), "formatted", "ids", "starts", "ends", "loss")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and of its text under the loss, read back from the formatted output."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(formatted: pd.Series, starts: pd.Series, ends: pd.Series, loss: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lo, hi, mask in zip(formatted, starts, ends, loss, strict=True):
            turns = read_turns(text)
            learned = read_loss_text(text, np.asarray(lo), np.asarray(hi), np.asarray(mask, bool))
            whole = "".join(f"{role}\n{body}\n" for role, body in turns)
            rows.append((len(turns), sha256(whole), len(learned), sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    made = format_conversations(turns, tokenizer_file("byte_bpe_50k.json"))
    return made.select("conv_id", read("formatted", "starts", "ends", "loss").alias("r")).select("conv_id", "r.*")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
