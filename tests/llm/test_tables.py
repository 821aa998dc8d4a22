"""The training-data operators on small tables, against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from array import array

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldkit.llm import bpe, chat, exact_dedup, language, ngram_join, packing, pii, quality, token_counts
from fieldkit.llm.vocabulary import SPLIT_PATTERN, byte_encoding, tokenizer_file
from fieldkit.session import scratch_path
from tests.conftest import SMALL, TINY

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, component string"


def documents(spark, rows):
    """Documents with two extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own", "own") for i, t in rows], COLUMNS)


def test_exact_copies_by_brute_force(spark):
    rows = [(1, "Same Text"), (2, "same text"), (9, "SAME TEXT"), (3, None), (4, ""), (5, "É"), (6, "é"), (None, "é"), (None, "lone"), (7, "long " * 20_000)]
    texts = {i: "".join(c.lower() if c.isascii() else c for c in t or "") for i, t in rows if i}
    found = {r["doc_id"]: r for r in exact_dedup.deduplicate(documents(spark, rows)).collect() if r["doc_id"]}
    for i, text in texts.items():
        copies = [j for j, other in texts.items() if other == text]
        assert found[i]["keep_id"] == max(copies) and found[i]["kept"] == (i == max(copies))
        assert found[i]["digest"] == hashlib.sha256(text.encode()).hexdigest()
    assert found[6]["group_size"] == 2


def test_texts_under_one_digest_are_told_apart(spark):
    rows = [(1, "ab"), (2, "ab"), (3, "cd"), (4, "xyz")]
    found = exact_dedup.deduplicate(documents(spark, rows), digest=lambda text: F.length(text).cast("string")).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1)}


def test_digests_are_retained_between_runs(spark):
    folder, state = scratch_path(spark, "arrivals"), scratch_path(spark, "state")
    schema = "doc_id long, digest string, locator string"
    for batch in ([(1, "a", "x"), (2, "b", "x")], [(5, "a", "y")]):
        spark.createDataFrame(batch, schema).write.mode("append").parquet(folder)
        exact_dedup.retain_digests(spark.readStream.schema(schema).parquet(folder), state)
    found = exact_dedup.retained_digests(spark, state).collect()
    assert {tuple(r) for r in found} == {("a", 5, "y", 2), ("b", 2, "x", 1)}


def test_similarity_join_by_brute_force(spark, monkeypatch):
    # A family that needs several blocks, exact copies of one member, a pair, and unrelated texts.
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    chosen = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(40):
        words = list(base)
        for at in chosen.sample(range(120), chosen.choice([0, 1, 2, 4])):
            words[at] = f"x{i}-{at}"
        rows.append((i, " ".join(words)))
    rows += [(50, rows[3][1]), (51, rows[3][1].upper()), (60, "one two three"), (61, "One  two three"), (62, "three two one"), (63, None), (None, "w1 w2")]
    shingler = ngram_join.Shingler(5)
    sets = {i: set(shingler(t or "").tolist()) for i, t in rows if i is not None}
    alike = {i: [j for j in sets if j != i and (sets[i] == sets[j] or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0)] for i in sets}
    found = {r["doc_id"]: r for r in ngram_join.near_duplicates(documents(spark, rows)).collect()}
    for i, others in alike.items():
        reach, todo = {i}, [i]
        while todo:
            new = set(alike[todo.pop()]) - reach
            reach |= new
            todo += new
        assert (found[i]["n_links"], found[i]["class_id"]) == (len(others), max(reach))
    assert found[None]["class_id"] is None


def test_components_follow_long_paths(spark):
    path = list(range(30))
    random.Random(1).shuffle(path)
    edges = [*zip(path, path[1:], strict=False), (100, 101), (102, 101), (7, 7)]
    found = {r["node"]: r["component"] for r in ngram_join.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(30), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_token_totals_follow_changes_and_ignore_replays(spark, monkeypatch):
    schema = "source string, lang string, tokenizer_version string, change string, n_tokens long, previous_tokens long"
    rollup = token_counts.TokenRollup(spark, scratch_path(spark, "totals"))
    assert rollup.totals().collect() == []

    def commit(batch, *rows):
        return rollup.commit(batch, spark.createDataFrame([("s", lang, "v1", *r) for lang, *r in rows], schema))

    assert commit(0, ("en", "insert", 10, None), ("en", "insert", 5, None), (None, "insert", 7, None))
    assert commit(1, ("en", "revise", 8, 10), (None, "delete", 7, None))
    assert not commit(1, ("en", "revise", 8, 10))
    for _ in range(2):
        assert [tuple(r) for r in rollup.totals().collect()] == [("s", "en", "v1", 2, 13)]
        rollup.merge()
    commit(2, ("en", "insert", 1, None))
    assert [tuple(r) for r in rollup.totals().collect()] == [("s", "en", "v1", 3, 14)]
    # A batch that comes while others are merged counts once, before and after the next merge.
    summed = rollup._sum

    def late(commits):
        commit(9, ("en", "insert", 100, None))
        return summed(commits)

    monkeypatch.setattr(rollup, "_sum", late)
    rollup.merge()
    monkeypatch.undo()
    for _ in range(2):
        assert [tuple(r) for r in rollup.totals().collect()] == [("s", "en", "v1", 4, 114)]
        rollup.merge()
    with pytest.raises(Exception, match="unknown change"):
        commit(3, ("en", "replace", 1, None))


def test_byte_pairs_equal_the_library_and_decode(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = byte_encoding(open(path, "rb").read())
    assert library._pat_str == SPLIT_PATTERN
    letters = ["a", "B", "é", "'s", "  ", " ", "\n", "\x1c", "\x85", "1", "½", "漢", "🎉", "!", "don't", "the", "x" * 70]
    chosen = random.Random(3)
    texts = ["".join(chosen.choice(letters) for _ in range(chosen.randint(0, 25))) for _ in range(1500)] + [None, "", " x "]
    docs = documents(spark, enumerate(texts))
    found = bpe.encode(docs, path).select("doc_id", "ids", bpe.decoded(F.col("ids"), path).alias("back")).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert array("I", r["ids"]).tolist() == library.encode_ordinary(text) and r["back"] == text.encode()


def test_long_words_and_forgotten_words_give_the_library_s_ids(monkeypatch):
    content = open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read()
    library, chosen = byte_encoding(content), random.Random(4)
    monkeypatch.setattr(bpe, "KNOWN_CHARS", 300)
    encoder = bpe.TextEncoder(content)
    for size in (3, 90, 199, 201, 5000, 50_000):
        word = "".join(chosen.choice("aeinrst漢") for _ in range(size))
        for text in (word, f"a {word} {word}"):
            assert array("I", encoder.encode(text)).tolist() == library.encode_ordinary(text)
        assert len(encoder.words) < 10


def test_packed_pieces_fill_sequences_without_gaps(spark):
    found = packing.packed_documents(spark, SMALL).toPandas().sort_values(["sequence_id", "offset"])
    ends = found["offset"] + found["length"]
    starts = ends.groupby(found["sequence_id"]).shift(fill_value=0)
    assert (starts == found["offset"]).all() and ends.max() <= 2048
    assert found["sequence_id"].nunique() <= 1.01 * found["length"].sum() / 2048 + 1
    assert (found.groupby("doc_id")["length"].sum() == found.sort_values("piece").groupby("doc_id")[["start", "length"]].last().sum(axis=1)).all()


def test_held_out_languages_are_recognised(spark):
    docs = spark.read.parquet(os.path.join(SMALL, "documents.parquet")).select("doc_id", "lang")
    found = language.document_languages(spark, SMALL).where("held_out").join(docs.where("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_short_passwords_and_those_with_symbols_are_replaced(spark):
    # Made-up credentials among made-up prose with long words.
    rows = [(i, f"an uncharacteristically long sentence {i} about the administration: nothing") for i in range(50)]
    rows += [(100, "password: hunter2."), (101, 'password = "S3cure!Pass99" # x'), (102, "token=0123456789abcdef0123456789abcdef, ok")]
    found = {r["doc_id"]: r["text"] for r in pii.without_personal_data(documents(spark, rows)).collect()}
    assert [found[i] for i in (100, 101, 102)] == ["password: <secret>.", 'password = "<secret>" # x', "token=<secret>, ok"]
    assert all(found[i] == text for i, text in rows[:50])


def test_only_texts_that_were_judged_are_dropped_for_their_language(spark):
    # Made-up languages: the second one is never labelled.
    rows = [(i, "taka tika toka " * 200, "ka") for i in range(20)] + [(30, "mulu veno ripe " * 9, None), (31, "12 !?", None), (32, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

    def kept(docs):
        return {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}

    assert kept(docs) == set(range(20))
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(20), 30}


def test_lines_of_many_documents_are_removed_and_depleted_documents_rejected(spark):
    common = "the same long notice stands at the foot of every single page of this whole host"
    # Words of letters only, since lines that differ in their digits alone count as one.
    own = [" ".join("".join(chr(97 + int(d)) for d in str(1000 * i + k)) for k in range(25)) for i in range(1, 31)]
    rows = [(i, f"{text}\n{common.upper()}") for i, text in enumerate(own)] + [(40, f"short page\n{common}\nwith few words"), (41, None), (42, own[0])]
    docs = documents(spark, rows)
    judged = quality.judge(docs, F.col("source"))
    verdict = {r["doc_id"]: r for r in judged.collect()}
    assert {i for i, r in verdict.items() if not r["kept"]} == {40, 41}
    assert verdict[40]["base_failed"] is False and verdict[41]["base_failed"] is True
    cut = docs.join(judged.select("doc_id", "common_lines"), "doc_id").select("doc_id", quality.without_lines(F.col("text"), F.col("common_lines")).alias("text"))
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts[3] == own[3] and texts[40] == "short page\nwith few words" and texts[41] is None


def test_conversations_with_odd_rows(spark):
    # Made-up turns: out of order, repeated, with nulls.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None), (2, 0, None, None), (None, 0, "assistant", "c")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer_file("byte_bpe_50k.json"))
    turns = {r["conv_id"]: chat.read_turns(r["formatted"]) for r in made.collect()}
    assert turns == {1: [("user", "a"), ("assistant", "b")], 2: [("", ""), ("", "")], None: [("assistant", "c")]}


def test_pipeline_stages_take_empty_and_odd_tables(spark):
    text = "write to ann@example.com about the long and winding road that leads to this door"
    # Made-up rows: copies, a near copy, repeated ids, nulls in every column.
    rows = [(1, text), (2, text.upper()), (2, text.upper()), (3, text + " again"), (None, None), (None, "only here"), (5, "12 + 3"), (6, "")]
    docs = documents(spark, rows).unionByName(spark.createDataFrame([(None,) * 7], COLUMNS))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, TINY)
        assert result.columns == docs.columns, name
        docs = spark.createDataFrame(result.collect(), COLUMNS)
    assert {(r["doc_id"], r["text"]) for r in docs.collect()} == {(3, text.replace("ann@example.com", "<email>") + " again"), (None, "only here")}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, TINY)
    assert packed.select("sequence_id").distinct().count() == 1
    empty = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, TINY).count() == 0, name
