"""Command-line interface: one subcommand per batch job, two for streaming jobs and one for built-in queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from nearkin.functions.overlap import SET_MEASURES
from nearkin.jobs import load_files
from nearkin.jobs.number_users import number_users
from nearkin.jobs.output import JobOutput, job_output
from nearkin.jobs.predict_ratings import METHODS, predict_ratings
from nearkin.jobs.similar_products import find_similar_products
from nearkin.jobs.similar_words import find_similar_words
from nearkin.operators.block_join import BlockSettings
from nearkin.plans import (
    audiences,
    files,
    preparation,
    recommenders,
    scores,
    streams,
    vectors,
)
from nearkin.session import build_session
from nearkin.sources.shop import RATING_SCHEMA
from nearkin.sources.versions import write_table
from nearkin.streaming.landing import read_line_stream, read_table_stream
from nearkin.streaming.ratings import RatingIngest, RatingMeans, SimilarProductFeed

QUERY_REGISTRY: dict[str, Callable] = {
    name: function
    for module in (
        files,
        preparation,
        audiences,
        vectors,
        recommenders,
        scores,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
RATING_FEEDS = {"means": RatingMeans, "similar-products": SimilarProductFeed}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_folder: str
) -> JobOutput:
    """Run a built-in query on a shop's data folder and write the output to the ``result/`` table."""
    query = QUERY_REGISTRY[name]
    with job_output(spark, output_folder) as output:
        query_kwargs = (
            {"output": f"{output.path}/stored"}
            if "output" in inspect.signature(query).parameters
            else {}
        )
        output.result = write_table(
            query(spark, data_dir, **query_kwargs), f"{output.path}/result"
        )
        output.report["n_rows"] = output.result.count()
    return output


def ingest_ratings(
    spark: SparkSession,
    full_path: str,
    heldout_path: str,
    output_folder: str,
    interval: str | None,
):
    """Stream rating files from two landing folders, ingesting each line exactly once."""
    lines_df = read_line_stream(spark, full_path, "full").union(
        read_line_stream(spark, heldout_path, "heldout")
    )
    job = RatingIngest(spark, output_folder)
    job.start(lines_df, interval).awaitTermination()
    row_counts = {
        "n_loaded": job.ratings.read().count(),
        "n_rejected": job.quarantine.read().count(),
    }
    return JobOutput(output_folder, report=row_counts)


def follow_ratings(
    spark: SparkSession,
    table: str,
    landing_path: str,
    output_folder: str,
    interval: str | None,
):
    """Update a table as Parquet rating files arrive in a landing folder."""
    job = RATING_FEEDS[table](spark, output_folder)
    job.start(
        read_table_stream(spark, landing_path, RATING_SCHEMA), interval
    ).awaitTermination()
    return JobOutput(output_folder, report={"n_rows": job.result().count()})


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def block_settings(text: str) -> BlockSettings:
    return BlockSettings(*map(int, text.split(",")))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearkin", description="Similarity joins and rating prediction on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *positional_args: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
            **options,
        )
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        subparser.set_defaults(job=job)
        return subparser

    rating_args = ("full_path", "heldout_path", "output_folder")

    products_parser = add_command(
        "similar-products", find_similar_products, "ratings_path", "output_folder"
    )
    products_parser.add_argument("--measure", choices=SET_MEASURES, default="jaccard")
    products_parser.add_argument("--threshold", type=float, default=0.5)
    products_parser.add_argument(
        "--truth",
        dest="truth_path",
        help="CSV files of known pairs, for precision and recall",
    )
    products_parser.add_argument(
        "--hashed",
        action="store_true",
        help="take candidates from signatures; may miss pairs",
    )
    products_parser.add_argument(
        "--text-users",
        action="store_true",
        help="accept any text without a comma as a user id",
    )
    products_parser.add_argument("--seed", type=int, default=0)

    words_parser = add_command(
        "similar-words", find_similar_words, "embeddings_path", "output_folder"
    )
    words_parser.add_argument("-k", type=int, default=10, help="words per list")
    words_parser.add_argument("--threshold", type=float, default=0.5)
    words_parser.add_argument(
        "--recall",
        type=float,
        default=0.8,
        help="chance of finding a pair right at the threshold",
    )
    words_parser.add_argument("--seed", type=int, default=0)
    for job_parser in (products_parser, words_parser):
        job_parser.add_argument(
            "--blocks",
            type=block_settings,
            metavar="BITS,SIZE,PERMUTATIONS",
            help="use the block join",
        )

    add_command("predict-ratings", predict_ratings, *rating_args).add_argument(
        "--method", choices=METHODS, required=True
    )
    add_command("load-ratings", load_files.load_ratings, *rating_args)
    add_command("validate-ratings", load_files.validate_ratings, *rating_args)
    add_command(
        "load-truth", load_files.load_truth_pairs, "truth_path", "output_folder"
    )
    add_command(
        "number-users", number_users, "full_path", "output_folder"
    ).add_argument("--heldout", dest="heldout_path")

    embeddings_parser = add_command(
        "load-embeddings",
        load_files.load_embeddings,
        "embeddings_path",
        "output_folder",
    )
    add_command(
        "validate-embeddings",
        load_files.validate_embeddings,
        "embeddings_path",
        "output_folder",
    )
    for job_parser in (words_parser, embeddings_parser):
        job_parser.add_argument(
            "--dimension",
            type=int,
            help="numbers per word; by default as many as most lines have",
        )

    ingest_parser = add_command("ingest-ratings", ingest_ratings, *rating_args)
    follow_parser = add_command(
        "follow-ratings", follow_ratings, "landing_path", "output_folder"
    )
    follow_parser.add_argument("--table", choices=RATING_FEEDS, required=True)
    for stream_parser in (ingest_parser, follow_parser):
        stream_parser.add_argument(
            "--interval",
            help="keep running with a batch every so often, such as '1 minute'",
        )

    query_help = "queries:\n" + "\n".join(
        f"  {name:27}{_get_docstring_summary(function)}"
        for name, function in QUERY_REGISTRY.items()
    )
    query_parser = add_command(
        "query",
        run_query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=QUERY_REGISTRY, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output_folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its output path and report as JSON."""
    args = vars(build_parser().parse_args(argv))
    output = args.pop("job")(build_session(), **args)
    print(
        json.dumps(
            {"output": output.path, **output.report}, indent=2, ensure_ascii=False
        )
    )
