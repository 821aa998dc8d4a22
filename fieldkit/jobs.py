"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m fieldkit.jobs``.

    python -m fieldkit.jobs message-etl MESSAGES CATEGORIES CLEAN_TABLE [--quarantine PATH]
    python -m fieldkit.jobs train-classifier CLEAN_TABLE MODEL_PATH LEXICON EXCEPTIONS
    python -m fieldkit.jobs health-etl DAILY CENSUS CITIES OUTCOME_TABLE LOOKUP_TABLE [--quarantine PATH]

Paths may be Parquet folders or files; ``.csv`` inputs are read as headered CSV.
Each job reads its inputs with declared schemas and replaces its outputs whole,
except the model path, which must be new.
"""

from __future__ import annotations

import argparse

from fieldkit.plans.classifier import run_train_message_classifier
from fieldkit.plans.health import run_health_etl
from fieldkit.plans.triage import run_message_etl
from fieldkit.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldkit.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    etl = sub.add_parser("message-etl", help="build the clean message table")
    etl.add_argument("messages")
    etl.add_argument("categories")
    etl.add_argument("output")
    etl.add_argument("--quarantine")
    train = sub.add_parser("train-classifier", help="search, train, evaluate and save the message classifier")
    train.add_argument("clean")
    train.add_argument("model")
    train.add_argument("lexicon")
    train.add_argument("exceptions")
    health = sub.add_parser("health-etl", help="build the study table and the measure lookup")
    for name in ("daily", "census", "cities", "outcome", "lookup"):
        health.add_argument(name)
    health.add_argument("--quarantine")
    args = parser.parse_args(argv)

    spark = _session()
    if args.job == "message-etl":
        names = run_message_etl(spark, args.messages, args.categories, args.output, args.quarantine)
        print(f"clean table written with {len(names)} labels")
    elif args.job == "train-classifier":
        run_train_message_classifier(spark, args.clean, args.model, args.lexicon, args.exceptions)
    else:
        run_health_etl(spark, args.daily, args.census, args.cities, args.outcome, args.lookup, args.quarantine)


def _session():
    """A session on the master spark-submit names, or on all local cores when none is named."""
    from pyspark import SparkConf

    return build_session(master=None if SparkConf().contains("spark.master") else "local[*]")


if __name__ == "__main__":
    main()
