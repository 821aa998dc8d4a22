"""Readers and writers: CSV round trips, replaced tables and the saved-copy loader."""

from __future__ import annotations

import os
import tempfile

from fieldkit.sources.schemas import MESSAGES
from fieldkit.sources.tables import cached_scan, csv_scan, csv_sink, read_input, table_overwrite, table_scan


def test_csv_round_trip_keeps_quotes_and_commas(spark):
    # Made-up messages with quotes and commas inside the text.
    rows = [(1, 'water, please "now"', None, "direct"), (2, "ok", "bien", None)]
    df = spark.createDataFrame(rows, MESSAGES)
    folder = tempfile.mkdtemp(prefix="fieldkit-csv-") + "/messages"
    csv_sink(df, folder)
    back = csv_scan(spark, folder, MESSAGES)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_read_input_picks_format_by_suffix(spark):
    folder = tempfile.mkdtemp(prefix="fieldkit-in-")
    path = os.path.join(folder, "m.csv")
    with open(path, "w") as f:
        f.write("id,message,original,genre\n7,hello,,news\n")
    assert read_input(spark, path, MESSAGES).first()["id"] == 7


def test_table_overwrite_replaces_whole_table(spark):
    path = tempfile.mkdtemp(prefix="fieldkit-table-") + "/t"
    table_overwrite(spark.range(5), path)
    table_overwrite(spark.range(2), path)
    assert table_scan(spark, path).count() == 2


def test_cached_scan_loads_once_and_ignores_unfinished_copies(spark):
    folder = tempfile.mkdtemp(prefix="fieldkit-copy-")
    unfinished = os.path.join(folder, "copy-unfinished")
    os.makedirs(unfinished)
    calls = []

    def load():
        calls.append(1)
        return spark.range(10).withColumnRenamed("id", "v")

    first = cached_scan(spark, folder, load)
    second = cached_scan(spark, folder, load)
    assert len(calls) == 1
    assert first.count() == second.count() == 10
    assert second.columns == ["v"]


def test_stored_clean_table_gives_the_training_set(spark):
    from fieldkit.plans import triage
    from tests.conftest import TINY

    out = tempfile.mkdtemp(prefix="fieldkit-etl-")
    names = triage.run_message_etl(spark, f"{TINY}/messages.parquet", f"{TINY}/categories.parquet", f"{out}/clean", f"{out}/bad")
    stored = table_scan(spark, f"{out}/clean")
    assert stored.columns == ["id", "message", "original", "genre", *names]
    rows, kept = triage.load_training_set(spark, f"{out}/clean")
    direct, direct_kept = triage.training_rows(spark, TINY)
    assert kept == direct_kept
    as_tuples = lambda df: sorted((r["id"], r["message"] or "", tuple(r["values"])) for r in df.collect())
    assert as_tuples(rows) == as_tuples(direct)
