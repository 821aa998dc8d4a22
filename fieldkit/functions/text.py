"""Text expressions: training tokens, serving tokens and display titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions that a Treebank-style tokenizer splits even after punctuation is
# removed; each maps to its two halves.
FUSED_WORDS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}

WORD_RUN = "[a-z0-9]+"

# Rewriting rules of the serving side, applied in this order; tokens are then what
# stands between blanks. $n is a matched group.
SERVING_RULES = [
    (r'(^|[\s(\[{<])"', "$1 `` "),  # an opening quotation mark
    (r'"', " '' "),  # any other one closes
    (r"\.{2,}", " $0 "),
    (r"[:,](?!\d)", " $0 "),  # but 10:30 and 3,000 stay whole
    (r"[;@#$%&?!\[\](){}<>]|--", " $0 "),
    (r"(?<![.\s])\.(?=['\s]*$)", " . "),  # the text's last stop
    (r"(?<![.\s]|\b(?i:mr|ms|dr|st|no|mrs|gen|gov|prof))\.(?=\s+[^\s\p{Ll}\d])", " . "),  # the end of a sentence
    (r"(?<=[^\s'])'(?=\s|$)", " ' "),  # a closing single quotation mark
    (r"(?<=[^\s'])(?i:'(?:s|m|d|ll|re|ve))(?![\p{L}\p{N}])", " $0"),
    (r"(?<=\p{L})(?i:n't)(?![\p{L}\p{N}])", " $0"),
    *[(rf"(?i)(?<![\p{{L}}\p{{N}}])({a})({b})\b", "$1 $2") for a, b in [*FUSED_WORDS.values(), ("'t", "is"), ("'t", "was"), ("d", "'ye"), ("more", "'n")]],
]


#: The settings of the training tokeniser, which a saved model keeps.
TOKENIZER = {"word": WORD_RUN, "fused": FUSED_WORDS}


def split_fused(lowered: Column, fused: dict = FUSED_WORDS) -> Column:
    """Put a space inside each fused contraction of ``fused`` that forms a whole word run.

    Runs are maximal ``[a-z0-9]+`` stretches, so a word counts only when no
    letter or digit touches it on either side.
    """
    out = lowered
    for word, (a, b) in fused.items():
        out = F.regexp_replace(out, f"(?<![a-z0-9]){a}{b}(?![a-z0-9])", f"{a} {b}")
    return out


def word_tokens(text: Column, tokenizer: dict | None = None) -> Column:
    """Training tokens: lower-case, keep ASCII letter/digit runs, split fused words.

    NULL text counts as empty. Stop words and one-character tokens stay.
    ``tokenizer`` replaces :data:`TOKENIZER` by the settings of a saved model.
    """
    rules = tokenizer or TOKENIZER
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(split_fused(lowered, rules["fused"]), F.lit(rules["word"]), 0)


def serving_tokens(text: Column) -> Column:
    """Serving tokens: words, clitics and punctuation marks of the raw text, case kept. NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for pattern, spaced in SERVING_RULES:
        text = F.regexp_replace(text, pattern, spaced)
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def display_title(label: Column) -> Column:
    """'_' becomes ' '; a letter at the start or after a non-letter is upper-cased, others lower-cased."""
    chars = F.regexp_extract_all(F.translate(label, "_", " "), F.lit("(?s)."), 0)

    def fix(c: Column, i: Column) -> Column:
        prev_letter = F.coalesce(F.get(chars, i - 1).rlike("^\\p{L}$"), F.lit(False))
        return F.when(prev_letter, F.lower(c)).otherwise(F.upper(c))

    return F.array_join(F.transform(chars, fix), "")
