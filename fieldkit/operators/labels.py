"""Packed label decoding, the clean message table and label summaries.

The label names come from one packed string (that of the lowest id); every
other row is checked against them by position. Valid rows become an integer
array ``values`` in label order; invalid rows are quarantined with a reason.
Label-dependent plans need the names up front, so :func:`label_names` runs one
small aggregate and brings back only the header (one name per label).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.functions.packed import decode_reason, decode_values, item_name, items, names_array
from fieldkit.functions.text import display_title

ID, PACKED = "id", "categories"


def label_names_frame(categories: DataFrame) -> DataFrame:
    """(position, label) from the non-null packed string of the lowest id.

    Ties on the id go to the smallest string. A single global aggregate, so it
    costs one partial aggregation per partition and a one-row merge.
    """
    first = categories.where(F.col(PACKED).isNotNull()).agg(F.min(F.struct(ID, PACKED)).alias("first"))
    return first.select(F.posexplode(items(F.col("first")[PACKED])).alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("position"), item_name(F.col("item")).alias("label")
    )


def label_names(categories: DataFrame) -> list[str]:
    """The label names in stored order (a header-sized list on the driver)."""
    return [r["label"] for r in label_names_frame(categories).orderBy("position").collect()]


def distinct_label_rows(categories: DataFrame, names: list[str]) -> DataFrame:
    """Distinct (id, categories) pairs with their decode ``reason`` (NULL when valid)."""
    return (
        categories.select(ID, PACKED)
        .dropDuplicates()
        .withColumn("reason", decode_reason(F.col(PACKED), names))
    )


def valid_label_rows(categories: DataFrame, names: list[str]) -> DataFrame:
    """Distinct valid (id, categories) pairs with ``values``: one int per label."""
    return (
        distinct_label_rows(categories, names)
        .where(F.col("reason").isNull())
        .select(ID, PACKED, decode_values(F.col(PACKED)).alias("values"))
    )


def decode_errors(categories: DataFrame, names: list[str]) -> DataFrame:
    """Invalid (id, categories) pairs with their reason and how often each occurs."""
    counted = categories.groupBy(ID, PACKED).agg(F.count(F.lit(1)).alias("occurrences"))
    return (
        counted.withColumn("reason", decode_reason(F.col(PACKED), names))
        .where(F.col("reason").isNotNull())
        .select(ID, PACKED, "reason", "occurrences")
    )


def flags_long(valid: DataFrame, names: list[str]) -> DataFrame:
    """One (id, label, value) row per valid pair and label."""
    return valid.select(ID, F.posexplode("values").alias("pos", "value")).select(
        ID, F.element_at(names_array(names), F.col("pos") + 1).alias("label"), F.col("value").cast("int").alias("value")
    )


def label_conflicts(valid: DataFrame, names: list[str]) -> DataFrame:
    """Ids with two or more distinct valid label strings and the labels they disagree on.

    One grouped aggregate with a min and max per label; partial aggregation
    keeps a heavily repeated id cheap.
    """
    n = len(names)
    v = F.col("values")
    agg = valid.groupBy(ID).agg(
        F.count(F.lit(1)).alias("label_sets"),
        *[F.min(v[i]).alias(f"_lo{i}") for i in range(n)],
        *[F.max(v[i]).alias(f"_hi{i}") for i in range(n)],
    )
    differing = F.array(*[F.when(F.col(f"_lo{i}") != F.col(f"_hi{i}"), F.lit(names[i])) for i in range(n)])
    return agg.where(F.col("label_sets") >= 2).select(
        ID, "label_sets", F.array_sort(F.array_compact(differing)).alias("labels")
    )


def clean_messages(messages: DataFrame, categories: DataFrame, names: list[str]) -> DataFrame:
    """Messages inner-joined to their valid label rows, each wholly equal row once.

    Distinct rows of a join equal the join of distinct inputs (each output row
    determines both of its input rows), so both sides are deduplicated before
    the join instead of after it. Label strings that differ in spelling but decode
    alike count once. Columns: id, message, original, genre, values.
    """
    msgs = messages.select(ID, "message", "original", "genre").dropDuplicates()
    labs = valid_label_rows(categories, names).select(ID, "values").dropDuplicates()
    return msgs.join(labs, ID, "inner")


def with_label_map(df: DataFrame, names: list[str], values: str = "values") -> DataFrame:
    """Replace the ``values`` array by a ``labels`` map from name to value."""
    cols = [c for c in df.columns if c != values]
    return df.select(*cols, F.map_from_arrays(names_array(names), F.col(values)).alias("labels"))


def wide_labels(df: DataFrame, names: list[str], values: str = "values") -> DataFrame:
    """Replace the ``values`` array by one int column per label, in label order."""
    cols = [c for c in df.columns if c != values]
    return df.select(*cols, *[F.col(values)[i].alias(name) for i, name in enumerate(names)])


def _label_index(names: list[str], label: str) -> int:
    if label not in names:
        raise ValueError(f"label {label!r} is not among the decoded labels")
    return names.index(label)


def usable_rows(clean: DataFrame, names: list[str], related: str = "related", unusable: int = 2) -> DataFrame:
    """Drop rows whose ``related`` label marks the message unusable (NULLs stay)."""
    i = _label_index(names, related)
    return clean.where(~F.col("values")[i].eqNullSafe(F.lit(unusable)))


def label_sums(rows: DataFrame, n: int) -> list[int]:
    """Sum of every label over ``rows``: one aggregate, one collected row of n numbers."""
    row = rows.agg(*[F.sum(F.col("values")[i]).alias(f"s{i}") for i in range(n)]).first()
    return [int(row[f"s{i}"] or 0) for i in range(n)]


def keep_positive_labels(usable: DataFrame, names: list[str]) -> tuple[DataFrame, list[str]]:
    """Restrict ``values`` to the labels positive somewhere in ``usable``; returns (rows, kept names)."""
    sums = label_sums(usable, len(names))
    kept = [i for i, s in enumerate(sums) if s > 0]
    out = usable.select(ID, "message", F.array(*[F.col("values")[i] for i in kept]).cast("array<int>").alias("values"))
    return out, [names[i] for i in kept]


def training_rows(clean: DataFrame, names: list[str], related: str = "related") -> tuple[DataFrame, list[str]]:
    """Usable rows restricted to labels that are positive somewhere; returns (rows, kept names).

    ``rows`` has id, message and ``values`` (the kept labels only, in label order).
    """
    return keep_positive_labels(usable_rows(clean, names, related), names)


def empty_labels(clean: DataFrame, names: list[str], spark, related: str = "related") -> DataFrame:
    """(position, label) of labels whose values sum to 0 over the usable rows."""
    sums = label_sums(usable_rows(clean, names, related), len(names))
    rows = [(i + 1, name) for i, (name, s) in enumerate(zip(names, sums)) if s == 0]
    return spark.createDataFrame(rows, "position int, label string")


def corpus_overview(clean: DataFrame, names: list[str]) -> DataFrame:
    """Per genre and label: the label's total and the genre's non-null message count.

    One grouped aggregate with a sum per label; genres are few, so the partial
    aggregates are tiny whatever the row count.
    """
    v = F.col("values")
    agg = (
        clean.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.count("message").alias("genre_messages"), *[F.sum(v[i]).alias(f"_s{i}") for i in range(len(names))])
    )
    totals = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("long") for i in range(len(names))])
    return agg.select("genre", "genre_messages", F.posexplode(totals).alias("pos", "label_total")).select(
        "genre",
        F.element_at(names_array(names), F.col("pos") + 1).alias("label"),
        "label_total",
        F.col("genre_messages").cast("long").alias("genre_messages"),
    )


def display_names(names_frame: DataFrame) -> DataFrame:
    """(label, title) with the page's title casing."""
    return names_frame.select("label", display_title(F.col("label")).alias("title"))


def label_prevalence(rows: DataFrame, kept: list[str]) -> DataFrame:
    """Positives, row count, share and rank (ties share a rank) of each kept label."""
    v = F.col("values")
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(F.when(v[i] == 1, 1).otherwise(0)).alias(f"_p{i}") for i in range(len(kept))])
    per_label = agg.select(
        "rows", F.posexplode(F.array(*[F.col(f"_p{i}").cast("long") for i in range(len(kept))])).alias("pos", "positives")
    )
    # The window runs over one row per label, never over message rows.
    by_count = Window.orderBy(F.col("positives").desc())
    return per_label.select(
        F.element_at(names_array(kept), F.col("pos") + 1).alias("label"),
        "positives",
        F.col("rows").cast("long").alias("rows"),
        F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("share"),
        F.rank().over(by_count).cast("int").alias("rank"),
    )


def label_cooccurrence(clean: DataFrame, names: list[str]) -> DataFrame:
    """(label_a, label_b, messages): clean rows where both labels are 1, for every pair a < b in label order.

    Rows are first counted per distinct label pattern (a hash aggregate on the
    label array, combined map-side); pairs are then formed from the patterns
    only, each weighted by its row count.
    """
    if len(names) < 2:
        return clean.sparkSession.createDataFrame([], "label_a string, label_b string, messages bigint")
    patterns = clean.groupBy("values").agg(F.count(F.lit(1)).alias("_rows"))
    ones = F.filter(F.sequence(F.lit(0), F.lit(len(names) - 1)), lambda i: F.col("values")[i] == 1)
    pairs = F.flatten(
        F.transform(ones, lambda i: F.transform(F.filter(ones, lambda j: j > i), lambda j: F.struct(i.alias("a"), j.alias("b"))))
    )
    counted = patterns.select("_rows", F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.sum("_rows").alias("messages"))
    labels = names_array(names)
    return counted.select(
        F.element_at(labels, F.col("a") + 1).alias("label_a"),
        F.element_at(labels, F.col("b") + 1).alias("label_b"),
        F.col("messages").cast("long").alias("messages"),
    )


def frequent_label_sets(rows: DataFrame, names: list[str], per_mille: int = 5) -> DataFrame:
    """Sets of two or more labels that at least ``per_mille`` in a thousand ``rows`` carry, of any size.

    ``lift`` compares a set's share with what its labels' own shares would give by
    chance. Found by FP-growth, which never forms sets whose parts are rare.
    """
    carried = F.array_compact(F.transform(names_array(names), lambda name, i: F.when(F.col("values")[i] == 1, name)))
    items = rows.select(carried.alias("items")).persist()
    n = items.count()
    if n == 0:
        return rows.sparkSession.createDataFrame([], "labels string, size int, rows long, share double, lift double")
    # A little under the limit, which is then applied in whole numbers.
    least = max(0.0, (n * per_mille / 1000 - 0.5) / n)
    sets = FPGrowth(itemsCol="items", minSupport=least).fit(items).freqItemsets.where(F.col("freq") * 1000 >= n * per_mille).checkpoint(eager=True)
    items.unpersist()
    share = {r["items"][0]: r["freq"] / n for r in sets.where(F.size("items") == 1).collect()}
    single = F.create_map(*[F.lit(v) for pair in share.items() for v in pair]) if share else F.create_map().cast("map<string,double>")
    chance = F.aggregate("items", F.lit(1.0), lambda product, label: product * F.try_element_at(single, label))
    return sets.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), ";").alias("labels"), F.size("items").alias("size"), F.col("freq").alias("rows"),
        (F.col("freq") / n).alias("share"), (F.col("freq") / n / chance).alias("lift"),
    )


def label_keywords(rows: DataFrame, names: list[str], lemmas: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` lemmas that mark each label best, by the chi-square of a message having both.

    ``rows`` (``id, values``) and ``lemmas`` (``id, lemma``) are taken per distinct
    id. Only lemmas that are commoner with the label than overall count; ties go to
    the lemma that comes first.
    """
    labels = rows.select(ID, F.posexplode("values").alias("at", "value")).where("value = 1").select(ID, "at").distinct()
    n = rows.select(ID).distinct().count()
    words = lemmas.select(ID, "lemma").distinct().checkpoint(eager=True)
    p, q = labels.groupBy("at").agg(F.count(F.lit(1)).alias("p")), words.groupBy("lemma").agg(F.count(F.lit(1)).alias("q"))
    both = labels.join(words, ID).groupBy("at", "lemma").agg(F.count(F.lit(1)).alias("messages")).checkpoint(eager=True)
    a, p_, q_ = (F.col(c).cast("double") for c in ("messages", "p", "q"))
    excess = a * n - p_ * q_
    scored = both.join(p, "at").join(q, "lemma").where(excess > 0).withColumn("chi2", n * excess * excess / (p_ * q_ * (n - p_) * (n - q_)))
    best = Window.partitionBy("at").orderBy(F.col("chi2").desc(), "lemma")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        F.element_at(names_array(names), F.col("at") + 1).alias("label"), "rank", "lemma", "messages", (a / p_).alias("share"), "chi2"
    )
