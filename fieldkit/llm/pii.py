"""Personal data in texts, found by fixed patterns and by weakly supervised spans.

Emails, IP addresses, card and phone numbers follow exact patterns. Passwords
and access tokens have no such pattern, so three labelers vote on every long
unbroken string, and on any string assigned to a word that announces a secret:
the shape of the string, a gazetteer of the word before it, and its context
(assigned or quoted). Expectation-maximisation over all vote
patterns of the corpus estimates how reliable each labeler is, and a logistic
classifier of the string's features is trained on the resulting probabilities.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.common import read_documents, short_batches, stored, texts_of

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
# A match can only begin at the first digit of a run, so later digits are not tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+")
BEFORE = re.compile(r"""([A-Za-z_]+)["']?\s*([=:]?)\s*(["']?)$""")
SIGN = re.compile("[=:]+>?")
#: What follows an assignment sign: a quoted string, or all up to the next blank without closing punctuation.
VALUE = re.compile(r"""\s*+(?:(["'])((?:(?!\1)[^\n])++)\1|["']?(\S+))""")
CLOSING = """.,;)]}>"'"""
#: Words that announce a secret.
SECRET_WORDS = frozenset("password passwd pwd passphrase secret token apikey api_key key auth bearer credential access_token".split())
FEATURES = ("digit", "letter", "hexadecimal", "announced", "assigned", "quoted", "long", "very_long")
YES, NO, ABSTAIN = 1, 0, 2


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of email addresses, leftmost first, in time linear in the text."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def is_ip(value: str) -> bool:
    parts = [p.lstrip("0") for p in value.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def is_card(value: str) -> bool:
    digits = [int(c) for c in value if c not in " -"]
    if not 13 <= len(digits) <= 19:
        return False
    doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + doubled) % 10 == 0


def is_phone(value: str) -> bool:
    return 9 <= len(DIGIT.findall(value)) <= 15


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of :data:`KINDS` as ``kind, start, end``, by kind and then by start."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for kind, pattern, holds in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if holds(m.group())]
    return found


def announced_values(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Strings of any length assigned to a word that announces a secret, as ``start, end, word, quote``."""
    done = 0
    for sign in SIGN.finditer(text):
        context = BEFORE.search(text, max(0, sign.start() - 30), sign.start()) if sign.start() >= done else None
        found = VALUE.match(text, sign.end()) if context and context[1].lower() in SECRET_WORDS else None
        if not found:
            continue
        start, end = found.span(2 if found[1] else 3)
        if not found[1]:
            end = start + len(found[3].rstrip(CLOSING))
        if text[start:end].strip():
            yield start, end, context[1], text[start - 1] if text[start - 1] in "\"'" else ""
            done = end


def code_of(value: str, word: str, sign: bool, quote: bool) -> int:
    """Votes and features of a string after ``word``, packed into one number."""
    digit, letter = not value.isalpha() and bool(DIGIT.search(value)), not value.isdigit()
    announced = word.lower() in SECRET_WORDS
    shape = YES if digit and letter and len(value) >= 16 else ABSTAIN if digit else NO
    gazetteer = ABSTAIN if not word else YES if announced else NO
    hexadecimal = digit and not value.strip("0123456789abcdefABCDEF")
    code = (shape * 3 + gazetteer) * 3 + (YES if sign or quote else NO)
    for feature in (digit, letter, hexadecimal, announced, sign, quote, len(value) >= 16, len(value) >= 32):
        code = 2 * code + feature
    return code


class Spans:
    """Spans that may overlap, for questions that cost the same however many there are."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self.starts = [start for start, _ in ordered]
        #: The furthest end among all spans up to each one.
        self.ends = list(accumulate((end for _, end in ordered), max))

    def cover(self, start: int, end: int) -> bool:
        """Whether one of the spans holds all of ``start`` to ``end``."""
        at = bisect_right(self.starts, start)
        return at > 0 and self.ends[at - 1] >= end

    def meet(self, start: int, end: int) -> bool:
        """Whether one of the spans shares a character with ``start`` to ``end``."""
        at = bisect_left(self.starts, end)
        return at > 0 and self.ends[at - 1] > start


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """Strings that may be secrets as ``start, end, code``; the code packs votes and features.

    These are announced values that no span of ``taken`` covers, and long unbroken
    strings outside both. A value with blanks may be a sentence, so long strings in it count too.
    """
    rows, closed = [], [(lo, hi) for _, lo, hi in taken]
    fixed = Spans(closed)
    for start, end, word, quote in announced_values(text):
        if not fixed.cover(start, end):
            rows.append((start, end, code_of(text[start:end], word, True, bool(quote))))
            if len(text[start:end].split()) == 1:
                closed.append((start, end))
    known, outside = {(start, end) for start, end, _ in rows}, Spans(closed)
    for match in STRING.finditer(text):
        start, end = match.span()
        if (start, end) in known or outside.meet(start, end):
            continue
        context = BEFORE.search(text, max(0, start - 30), start)
        word, sign, quote = context.groups() if context else ("", "", "")
        rows.append((start, end, code_of(match.group(), word, bool(sign), bool(quote))))
    return sorted(rows)


def votes_of(codes: np.ndarray) -> np.ndarray:
    votes = codes >> len(FEATURES)
    return np.stack([votes // 9, votes // 3 % 3, votes % 3], axis=1)


def features_of(codes: np.ndarray) -> np.ndarray:
    bits = (codes[:, None] >> np.arange(len(FEATURES))[::-1]) & 1
    return np.hstack([np.ones((len(codes), 1)), bits])


def label_probabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks a secret, by expectation-maximisation.

    Every labeler has its own distribution of votes on secrets and on other
    strings. The start is the share of yes among the votes given.
    """
    given = votes != ABSTAIN
    belief = np.clip((votes == YES).sum(axis=1) / np.maximum(given.sum(axis=1), 1), 0.02, 0.98)
    for _ in range(steps):
        odds = np.log((counts @ belief + 1) / (counts @ (1 - belief) + 1)) * np.ones(len(votes))
        for labeler in range(votes.shape[1]):
            chosen = votes[:, labeler, None] == np.arange(3)
            yes, no = (counts * belief) @ chosen + 0.5, (counts * (1 - belief)) @ chosen + 0.5
            odds += (chosen * (np.log(yes / yes.sum()) - np.log(no / no.sum()))).sum(axis=1)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def train_classifier(features: np.ndarray, belief: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method with a small ridge."""
    weights, share = np.zeros(features.shape[1]), counts / max(counts.sum(), 1)
    ridge = 1e-6 * np.eye(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (belief - p)) - ridge @ weights
        bend = (features * (share * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ features + ridge
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max() / 4)
    return weights


@dataclass(frozen=True)
class SecretModel:
    """Feature combinations that the trained classifier takes for secrets."""

    accepted: frozenset[int]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All spans of a text: the fixed kinds, then secrets."""
        fixed = fixed_spans(text)
        return fixed + [("secret", lo, hi) for lo, hi, code in candidates(text, fixed) if code in self.accepted]


def scan(docs: DataFrame) -> DataFrame:
    """Fixed spans and candidate strings per row of ``docs`` (``doc_id, text``; null text is empty), stored."""
    schema = (
        "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", fixed array<string>, "
        "starts array<int>, ends array<int>, codes array<int>"
    )
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "fixed", "starts", "ends", "codes"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                fixed = fixed_spans(text)
                kinds = [kind for kind, _, _ in fixed]
                maybe = candidates(text, fixed)
                columns = [list(c) for c in zip(*maybe, strict=True)] or [[], [], []]
                rows.append((doc_id, *map(kinds.count, KINDS), [f"{k}:{lo}:{hi}" for k, lo, hi in fixed], *columns))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return stored(texts_of(docs).mapInPandas(find, schema), "pii-scan")


def learn_secrets(scanned: DataFrame) -> SecretModel:
    """Fit the labelers' reliabilities and the classifier on all candidates of a :func:`scan`.

    Candidates are counted by code first, so only the possible codes, a few
    thousand at most, reach the driver. Without candidates nothing is accepted.
    """
    counted = scanned.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()
    if not counted:
        return SecretModel(frozenset())
    codes, counts = (np.array([r[i] for r in counted], np.int64) for i in (0, 1))
    features = features_of(codes)
    weights = train_classifier(features, label_probabilities(votes_of(codes), counts), counts)
    return SecretModel(frozenset(codes[features @ weights > 0].tolist()))


def all_spans(scanned: DataFrame, model: SecretModel) -> DataFrame:
    """``scanned`` with ``secrets``: the accepted candidates as ``secret:start:end``."""
    accepted = F.array(*map(F.lit, sorted(model.accepted))).cast("array<int>")
    found = F.filter(F.arrays_zip("starts", "ends", "codes"), lambda c: F.array_contains(accepted, c["codes"]))
    return scanned.withColumn("secrets", F.transform(found, lambda c: F.concat_ws(":", F.lit("secret"), c["starts"], c["ends"])))


def redacted(text: Column, model: SecretModel) -> Column:
    """The text with each span replaced by its kind in angle brackets; null stays null."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([value if value is None else _replaced(value, model.spans(value)) for value in texts], dtype=object)

    return replace(text)


def _replaced(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, where present, follows the new text."""
    model = learn_secrets(scan(docs))
    clean = short_batches(docs).withColumn("text", redacted(F.col("text"), model))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds and all spans."""
    scanned = scan(read_documents(spark, sf_dir))
    found = all_spans(scanned, learn_secrets(scanned))
    return found.select(
        "doc_id",
        *(f"n_{k}" for k in KINDS),
        F.sha2(F.concat_ws(",", "fixed"), 256).alias("base_sha256"),
        F.concat_ws(",", "fixed", "secrets").alias("spans"),
    )
