"""Command-line interface for running batch jobs and predefined queries."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bedspan.jobs import predict
from bedspan.jobs.classify import classify_exports
from bedspan.jobs.ingest import Ingestion
from bedspan.jobs.prepare import TrainingTable
from bedspan.jobs.upsert import TrainingStays
from bedspan.models.svm import REG_PARAM
from bedspan.operators.previews import FILTERED_ROWS
from bedspan.plans.catalog import QUERIES, format_query_overview
from bedspan.schema import VOCABULARY_SIZE
from bedspan.session import build_session
from bedspan.sources.tables import read_as


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bedspan").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    command(spark, **options).show(n_rows, truncate=False)


def _run_classify(
    spark: SparkSession, export_dir: str, output_dir: str, show_stages: bool, **options
) -> DataFrame:
    """Tune and test a classifier on export files, then save the model and its reports."""

    def show_stage(stage: str, df: DataFrame) -> None:
        print(stage)
        df.show(FILTERED_ROWS)

    result = classify_exports(
        spark, export_dir, show=show_stage if show_stages else None, **options
    )
    result.save(output_dir)
    return result.report()


def _run_prepare(
    spark: SparkSession, export_dir: str, output_dir: str, vocab_size: int
) -> DataFrame:
    """Build a table of labelled feature vectors from export files."""
    table = TrainingTable(spark, output_dir)
    table.prepare(export_dir, vocab_size)
    return table.vectors()


def _run_ingest(spark: SparkSession, export_dir: str, output_dir: str) -> DataFrame:
    """Load new export files into a typed table and quarantine invalid lines."""
    ingestion = Ingestion(spark, export_dir, output_dir)
    ingestion.load_new_files()
    return ingestion.account()


def _run_upsert(spark: SparkSession, stays: str, output_dir: str) -> DataFrame:
    """Upsert newly received records into the table of current training stays."""
    table = TrainingStays(spark, output_dir)
    table.catch_up(read_as(spark, stays, "stays"))
    return table.current()


def _run_train(
    spark: SparkSession, stays: str, model_dir: str, reg_param: float
) -> DataFrame:
    """Fit a classifier on a Parquet table of completed stays and save it."""
    return predict.train(read_as(spark, stays, "stays"), model_dir, reg_param)


def _run_tune(spark: SparkSession, stays: str, model_dir: str) -> DataFrame:
    """Like 'train', but select hyperparameters by cross-validation."""
    return predict.tune(read_as(spark, stays, "stays"), model_dir).to_table(spark)


def _score(
    spark: SparkSession, admissions: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score a Parquet table of admissions with a model from 'train', 'tune' or 'classify'."""
    return predict.score_with_model(
        read_as(spark, admissions, "admissions"), model_dir, output_dir
    )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    result = QUERIES[name](spark, data_dir)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bedspan", description="Predict how long patients stay."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[..., DataFrame], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    classify = add_command("classify", _run_classify, "export_dir", "output_dir")
    classify.add_argument(
        "--encode-from-train",
        action="store_true",
        help="learn the layout from train rows only",
    )
    classify.add_argument(
        "--show-stages",
        action="store_true",
        help="print the first rows after each stage",
    )
    prepare = add_command("prepare", _run_prepare, "export_dir", "output_dir")
    for subparser in (classify, prepare):
        subparser.add_argument(
            "--vocab-size",
            type=int,
            default=VOCABULARY_SIZE,
            help="codes kept per list",
        )
    add_command("ingest", _run_ingest, "export_dir", "output_dir")
    add_command("upsert", _run_upsert, "stays", "output_dir")
    train = add_command("train", _run_train, "stays", "model_dir")
    train.add_argument(
        "--reg-param", type=float, default=REG_PARAM, help="strength of the penalty"
    )
    add_command("tune", _run_tune, "stays", "model_dir")
    add_command("score", _score, "admissions", "model_dir", "output_dir")
    query = add_command("query", _run_query)
    query.formatter_class, query.epilog = (
        argparse.RawDescriptionHelpFormatter,
        format_query_overview(),
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser
