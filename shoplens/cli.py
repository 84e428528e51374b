"""Command-line entry: ``python -m shoplens <job> [options]`` (or through ``spark-submit``).

Every job takes its inputs and outputs as paths; the Spark session comes from
the environment (``spark-submit`` settings or a local session). Streaming
jobs run until stopped, or with ``--once`` process what is available and stop.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import census, classify, events, people, ratings, recommender
from shoplens.sources import files
from shoplens.streaming import files as file_stream
from shoplens.streaming import messages


def _events_input(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return files.read_csv_with_header(spark, path, keep_as_text=[events.USER, events.NAME])
    return spark.read.parquet(path)


def _event_report(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    return events.event_report_job(_events_input(spark, a.events, a.format), a.out)["report"]


def _train_clicks(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    summary, _ = recommender.click_training_job(_events_input(spark, a.events, a.format), a.out, a.mode)
    return summary


def _batch_recommendations(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    return recommender.batch_recommendations(spark, a.model, out_path=a.out).items_for_users


def _ratings(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    lines = ratings.read_rating_lines(spark, a.ratings)
    return ratings.ratings_recommender(lines, drop_bad_lines=a.drop_bad_lines, out_path=a.out).summary


def _people(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    return people.people_summary(people.read_people(spark, a.people, a.infer_schema), a.out)["age_counts"]


def _census(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    rows = census.read_census_file(spark, a.census)
    return census.prepare_features_job(rows, a.out, a.vocabulary, a.mode).vectors


def _trees(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    return classify.boosted_trees_on_stored(spark, a.vectors, a.model).scored


def _logistic(spark: SparkSession, a: argparse.Namespace) -> DataFrame:
    run = classify.logistic_job(spark.read.parquet(a.points))
    run.scored.write.mode("error").parquet(a.out)
    return run.accuracy


def _file_tokens(spark: SparkSession, a: argparse.Namespace) -> None:
    lines = file_stream.watch_text_files(spark, a.watch, a.files_per_batch)
    trigger = None if a.once else a.trigger
    file_stream.run_token_counts(lines, a.out, a.checkpoint, a.top, trigger).awaitTermination()


def _message_archive(spark: SparkSession, a: argparse.Namespace) -> None:
    if a.records:
        records = messages.read_record_files(spark, a.records)
    else:
        records = messages.subscribe(spark, a.servers, a.topics.split(","), a.starting_offsets)
    trigger = None if a.once else a.trigger
    for query in messages.run_archive_job(records, a.out, a.checkpoint, trigger):
        query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, run: Callable, help_text: str) -> argparse.ArgumentParser:
        sub = jobs.add_parser(name, help=help_text)
        sub.set_defaults(run=run)
        return sub

    p = job("event-report", _event_report, "busiest users, active users, top event names, video events")
    p.add_argument("--events", required=True)
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--out", required=True)

    p = job("train-click-recommender", _train_clicks, "click ratings -> ALS -> saved model")
    p.add_argument("--events", required=True)
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--mode", default="error", choices=["error", "overwrite", "ignore"])

    p = job("batch-recommendations", _batch_recommendations, "top-10 lists from a saved model")
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)

    p = job("ratings-recommender", _ratings, "'::' ratings -> ALS -> error and top-10 lists")
    p.add_argument("--ratings", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--drop-bad-lines", action="store_true")

    p = job("people-summary", _people, "people per age, written as JSON lines")
    p.add_argument("--people", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--infer-schema", action="store_true")

    p = job("census-features", _census, "census CSV -> labelled sparse vectors")
    p.add_argument("--census", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--vocabulary", required=True)
    p.add_argument("--mode", default="error", choices=["error", "overwrite", "ignore"])

    p = job("boosted-trees", _trees, "boosted trees on stored (label, features) rows")
    p.add_argument("--vectors", required=True)
    p.add_argument("--model")

    p = job("logistic-regression", _logistic, "logistic regression with overrides, test accuracy")
    p.add_argument("--points", required=True)
    p.add_argument("--out", required=True)

    p = job("file-tokens", _file_tokens, "per-batch first-token counts over arriving text files")
    p.add_argument("--watch", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--top", type=int, help="keep only so many tokens per file")
    p.add_argument("--files-per-batch", type=int)
    p.add_argument("--trigger", default="10 seconds")
    p.add_argument("--once", action="store_true")

    p = job("message-archive", _message_archive, "count and archive message values per batch")
    p.add_argument("--servers")
    p.add_argument("--topics")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--records", help="folder of exported record files instead of a subscription")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default="10 seconds")
    p.add_argument("--once", action="store_true")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    args = build_parser().parse_args(argv)
    if args.job == "message-archive" and not args.records and not (args.servers and args.topics):
        raise SystemExit("message-archive needs --records or both --servers and --topics")
    session = spark or SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    result = args.run(session, args)
    if spark is None and result is not None:
        result.show(20, truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
