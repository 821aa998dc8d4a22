"""Noun forms of a word as column expressions, for finding its lemma in a lexicon."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Noun endings and their replacements, tried in this order on every form.
NOUN_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]

#: A candidate: the round that makes it, its place in the round, and the word.
CANDIDATE = "struct<round:int,ord:int,candidate:string>"


def rule_forms(word: Column, round_: Column) -> Column:
    """Candidates made by replacing one ending of ``word`` by the noun rules, in rule order."""
    made = [
        F.when(
            F.endswith(word, F.lit(end)),
            F.struct(round_.alias("round"), F.lit(i + 1).alias("ord"), F.concat(F.left(word, F.length(word) - len(end)), F.lit(new)).alias("candidate")),
        )
        for i, (end, new) in enumerate(NOUN_RULES)
    ]
    return F.array_compact(F.array(*made))


def within_reach(word: Column, longest: int) -> Column:
    """``word``, or a form of at most ``longest`` + 2 characters with the same later forms; null if all forms stay longer.

    A form of a long word is short enough only if nothing but a row of the endings
    s and es is in the way. The rules take these off one by one, so the walk can
    start at the first of them beyond ``longest`` characters.
    """
    rest = F.substring(word, longest + 1, 2**31 - 1)
    only_endings = rest.rlike(r"^[es]*s\z") & ~F.contains(rest, F.lit("ee"))
    shorter = F.when(only_endings, F.left(word, longest + F.locate("s", rest)))
    return F.when(F.length(word) <= longest + 2, word).otherwise(shorter)


def noun_forms(token: Column, longest: int) -> Column:
    """Lemma candidates of ``token`` of at most ``longest`` characters, as an array of :data:`CANDIDATE`.

    Round one holds the token and its rule forms; each later round applies the
    rules to the forms of the round before. Only one form of a round can end in one
    of the rules' endings again, so the walk follows that one. ``longest`` is the
    length of the lexicon's longest word: longer forms can't be found there.
    """
    word = within_reach(token, longest)
    first = F.struct(F.lit(1).alias("round"), F.lit(0).alias("ord"), word.alias("candidate"))
    start = F.struct(word.alias("word"), F.array(first).alias("found"))

    def step(state: Column, round_: Column) -> Column:
        word = state["word"]
        after = F.when(F.endswith(word, F.lit("ses")), F.left(word, F.length(word) - 2)).when(F.endswith(word, F.lit("s")), F.left(word, F.length(word) - 1))
        return F.struct(after.alias("word"), F.when(word.isNull(), state["found"]).otherwise(F.concat(state["found"], rule_forms(word, round_))).alias("found"))

    # As many rounds as the word has letters in its row of endings, and one for "men".
    rounds = F.sequence(F.lit(1), F.length(F.regexp_extract(word, r"[es]*\z", 0)) + 1)
    found = F.aggregate(rounds, start, step, lambda state: state["found"])
    return F.when(word.isNotNull(), F.filter(found, lambda c: F.length(c["candidate"]) <= longest))


def best_form(candidates: Column) -> Column:
    """The shortest candidate of the earliest round; ties go to the earlier one. Null if there is none."""
    ranked = F.transform(candidates, lambda c: F.struct(c["round"], F.length(c["candidate"]).alias("size"), c["ord"], c["candidate"].alias("candidate")))
    return F.array_min(ranked)["candidate"]


def lemma_within(token: Column, lexicon: Iterable[str], exceptions: dict[str, str]) -> Column:
    """The lemma of ``token`` from a lexicon held in the expression, without a join.

    ``exceptions`` gives the lemma of each exception word. Works inside
    higher-order functions and on streams; meant for word lists of fixed size.
    """
    words = sorted(lexicon)
    found = best_form(F.filter(noun_forms(token, max(map(len, words), default=0)), lambda c: c["candidate"].isin(words)))
    lemma = F.coalesce(found, token)
    if exceptions:
        listed = F.create_map(*[F.lit(text) for pair in sorted(exceptions.items()) for text in pair])
        lemma = F.when(token.isin(sorted(exceptions)), F.try_element_at(listed, token)).otherwise(lemma)
    return lemma
