"""Expressions over packed label strings such as ``related-1;aid_related-0``.

An item's name is the item without its last two characters (a separator and a
digit); its value is the last character read as a digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"


def items(packed: Column) -> Column:
    """Split a packed string into its items; trailing empty items are kept."""
    return F.split(packed, SEPARATOR, -1)


def item_name(item: Column) -> Column:
    """The item minus its last two characters ('' when it is shorter)."""
    return F.substring(item, 1, F.greatest(F.length(item) - 2, F.lit(0)))


def ends_in_digit(item: Column) -> Column:
    last = F.right(item, F.lit(1))
    return (F.length(item) > 0) & (last >= F.lit("0")) & (last <= F.lit("9"))


def names_array(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def java_quote(text: str) -> str:
    """``text`` as a literal inside a Java regular expression (as Pattern.quote does)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def valid_pattern(names: list[str]) -> str:
    """A regular expression matched exactly by the packed strings that decode against ``names``.

    Item i is name i, one character other than the separator, and a digit; an
    empty name also admits an item that is a lone digit.
    """
    parts = [java_quote(n) + "[^;][0-9]" if n else "[^;]?[0-9]" for n in names]
    return "(?s)^" + SEPARATOR.join(parts) + "\\z"


def decode_reason(packed: Column, names: list[str]) -> Column:
    """Why a packed string cannot be decoded against ``names``, or NULL when it can.

    The first failing check wins: 'null', 'item_count', 'name_mismatch', 'bad_value'.
    One regular expression settles valid rows; the item-by-item checks run only
    for the rows it rejects.
    """
    return (
        F.when(packed.isNull(), F.lit("null"))
        .when(packed.rlike(valid_pattern(names)), F.lit(None).cast("string"))
        .otherwise(_failed_check(packed, names))
    )


def _failed_check(packed: Column, names: list[str]) -> Column:
    it = items(packed)
    name_ok = F.forall(
        F.zip_with(it, names_array(names), lambda i, n: item_name(i) == n),
        lambda ok: ok,
    )
    digit_ok = F.forall(it, ends_in_digit)
    return (
        F.when(F.size(it) != F.lit(len(names)), F.lit("item_count"))
        .when(~name_ok, F.lit("name_mismatch"))
        .when(~digit_ok, F.lit("bad_value"))
    )


def decode_values(packed: Column) -> Column:
    """Digit value of every item, in item order (meaningful for valid strings only).

    In a valid string every item ends in a digit followed by the separator or
    the end, and no other digit is followed by the separator.
    """
    return F.regexp_extract_all(packed, F.lit("([0-9])(?:;|\\z)"), 1).cast("array<int>")
