"""The command line: run a named analysis, or one of the jobs on your own folders."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from penprint.jobs import attribution, training
from penprint.jobs.archive import Archive
from penprint.jobs.ingest import load_all_columns, load_exports
from penprint.plans.catalog import ANALYSES
from penprint.session import start_session
from penprint.sources.store import write_table
from penprint.sources.tables import (
    load_default_stop_words,
    read_parquet,
    spread,
    collect_stop_words,
)
from penprint.sources.workspace import SHARED_FOLDER_SETTING
from penprint.streaming.ingest import load_arriving_exports

_ARGUMENTS = {
    "analysis": "the name of an analysis, as shown by the list command",
    "data_dir": "the folder with tweets.parquet and the other input tables",
    "exports": "the folder of CSV exports",
    "tweets": "the tweet table, in Parquet",
    "feed": "the deliveries of the collector, in Parquet",
    "texts": "a Parquet table with a key column and a text column",
    "key": "the name of the key column",
    "model": "the path of a saved model",
    "target": "the handle of the author to recognise",
    "stop_words": "a Parquet table of (word, lexicon), in place of the built-in English list",
    "archive": "the folder of the stored archive",
    "output": "where to write the results",
    "infer_times": "also recognise dates and timestamps",
    "interval": "keep running and look for files this often, such as '1 minute'",
}


def _load_stop_words(spark: SparkSession, path: str | None) -> Sequence[str]:
    return (
        collect_stop_words(read_parquet(spark, path, "stop_words"))
        if path
        else load_default_stop_words()
    )


def _read_texts(spark: SparkSession, path: str, key: str) -> DataFrame:
    return spread(spark.read.parquet(path).select(key, "text").distinct(), key)


def run(
    spark: SparkSession, analysis: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named analysis."""
    result_df = ANALYSES[analysis](spark, data_dir)
    return write_table(result_df, output) if output else result_df


def load(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Turn CSV exports into a clean table and a list of problems."""
    return load_exports(spark, exports, output)


def convert(
    spark: SparkSession, exports: str, output: str, infer_times: bool = False
) -> DataFrame:
    """Turn CSV files of any layout into one table with all their columns, in inferred types."""
    return load_all_columns(spark, exports, output, infer_times)[0]


def watch(
    spark: SparkSession, exports: str, output: str, interval: str | None = None
) -> DataFrame:
    """Load the CSV exports that have arrived since the last time."""
    return load_arriving_exports(spark, exports, output, interval=interval)


def merge(
    spark: SparkSession, feed: str, archive: str, tweets: str | None = None
) -> DataFrame:
    """Merge a feed into a stored archive, which --tweets creates if it is missing."""
    tweet_archive = Archive(spark, archive)
    if tweets:
        tweet_archive.create(read_parquet(spark, tweets, "tweets"))
    tweet_archive.merge(read_parquet(spark, feed, "tweet_feed"))
    return tweet_archive.tweets()


def classify(
    spark: SparkSession,
    exports: str,
    output: str,
    target: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Train, save and test Naive Bayes on CSV exports."""
    return training.classify_exports(
        spark, exports, output, target, _load_stop_words(spark, stop_words)
    )


def compare(
    spark: SparkSession,
    tweets: str,
    output: str,
    target: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Train, save and compare the lasso, boosted trees and a support vector machine."""
    tweets_df = read_parquet(spark, tweets, "tweets")
    return training.compare_word_models(
        tweets_df, output, target, _load_stop_words(spark, stop_words)
    )


def tune(
    spark: SparkSession,
    tweets: str,
    output: str,
    target: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Choose the lasso's penalty on held-back tweets, and save that model."""
    tweets_df = read_parquet(spark, tweets, "tweets")
    best_lasso = training.select_best_lasso(
        tweets_df, output, target, _load_stop_words(spark, stop_words)
    )
    return (
        best_lasso.model.coefficients()
        .filter("weight != 0")
        .orderBy("weight", ascending=False)
    )


def score(
    spark: SparkSession, model: str, texts: str, key: str, output: str
) -> DataFrame:
    """Score texts with a saved model."""
    return attribution.score_texts(model, _read_texts(spark, texts, key), output)


def explain(
    spark: SparkSession, model: str, texts: str, key: str, output: str
) -> DataFrame:
    """Explain a saved model's predictions word by word."""
    return attribution.explain_texts(model, _read_texts(spark, texts, key), key, output)


def _build_parser() -> argparse.ArgumentParser:
    """Build a subcommand from each job's signature. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="penprint", description=__doc__)
    parser.add_argument(
        "--work-dir", help="a folder for intermediate results, shared by executors"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="Show the named analyses.").set_defaults(
        job=None
    )
    for job in (
        run,
        load,
        convert,
        watch,
        merge,
        classify,
        compare,
        tune,
        score,
        explain,
    ):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            is_required = parameter.default is parameter.empty
            arg_name = name if is_required else f"--{name.replace('_', '-')}"
            action = "store_true" if parameter.default is False else "store"
            subparser.add_argument(arg_name, action=action, help=_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    if "analysis" in args and args["analysis"] not in ANALYSES:
        parser.error(f"unknown analysis {args['analysis']!r}; see the list command")
    work_dir = args.pop("work_dir")
    if job := args.pop("job"):
        spark_conf = {SHARED_FOLDER_SETTING: work_dir} if work_dir else {}
        job(
            SparkSession.getActiveSession() or start_session(None, spark_conf), **args
        ).show()
    else:
        width = max(map(len, ANALYSES)) + 2
        print(
            "\n".join(name.ljust(width) + job.__doc__ for name, job in ANALYSES.items())
        )
