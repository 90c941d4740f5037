"""Command-line interface. Run ``python -m stakegraph --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stakegraph.jobs.redelivery import VerdictStore
from stakegraph.jobs.site_folder import SiteFolderJob
from stakegraph.operators.control import DEFAULT_SOURCE, DEFAULT_TARGET, controls
from stakegraph.operators.stakes import as_lots, consolidate_stakes
from stakegraph.plans.workspace import resolve_output_folder
from stakegraph.queries.catalog import QUERIES
from stakegraph.session import build_session
from stakegraph.sources.outputs import Output
from stakegraph.sources.site_files import read_site_rows
from stakegraph.sources.tables import publish_table, read_table
from stakegraph.streaming.sites import SiteIngest

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stakegraph").setLevel(
        logging.DEBUG if options.verbose else logging.INFO
    )
    spark = build_session(options.master)
    if options.command == "superseded":
        for folder in Output(spark, options.output).superseded():
            print(folder)
    else:
        options.run(spark, options).show(truncate=False)


def _run_verdict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.output is None:
        logger.warning(
            "without --output, the quarantine and the reduced sites are not kept"
        )
    job = SiteFolderJob(
        spark, options.folder, resolve_output_folder(spark, options.output)
    )
    decide_fn = job.decide_stepwise if options.stepwise else job.decide
    return decide_fn(options.source, options.target, options.skip_pruning)


def _run_verdicts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = SiteFolderJob(spark, options.folder, options.output)
    return job.answer(read_table(spark, options.questions), options.skip_pruning)


def _run_inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = SiteFolderJob(spark, options.folder, options.output)
    return job.inspect(options.source, options.target, options.skip_pruning).orderBy(
        "site", "step"
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = VerdictStore(spark, options.store)
    if options.questions:
        store.open(
            read_site_rows(spark, options.folder), read_table(spark, options.questions)
        )
    return store.refresh(options.folder).where("changed")


def _run_control(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    stakes = consolidate_stakes(as_lots(read_table(spark, options.holdings)))
    return controls(stakes, options.source, options.target, options.threshold)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = SiteIngest(spark, options.output)
    job.ingest(options.folder, options.every)
    return job.summary()


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.query]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, options.data_dir, output=options.output)
        if accepts_output
        else query(spark, options.data_dir)
    )
    return (
        publish_table(result_df, f"{options.output}/result")
        if options.output
        else result_df
    )


def _build_parser() -> argparse.ArgumentParser:
    pair_parser = argparse.ArgumentParser(add_help=False)
    pair_parser.add_argument(
        "--source",
        type=int,
        default=DEFAULT_SOURCE,
        help="the company that may have control",
    )
    pair_parser.add_argument(
        "--target",
        type=int,
        default=DEFAULT_TARGET,
        help="the company that may be controlled",
    )
    delivery_parser = argparse.ArgumentParser(add_help=False)
    delivery_parser.add_argument("folder", help="a folder of site files")
    delivery_parser.add_argument(
        "--skip-pruning", action="store_true", help="reduce the sites by folding only"
    )

    parser = argparse.ArgumentParser(
        prog="stakegraph", description="Company control over ownership graphs."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the size of every step"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    verdict_parser = subparsers.add_parser(
        "verdict",
        parents=[delivery_parser, pair_parser],
        help="decide one pair from site files",
    )
    verdict_parser.add_argument(
        "--output",
        help="where to keep the quarantine and the reduced sites; by default nowhere",
    )
    verdict_parser.add_argument(
        "--stepwise",
        action="store_true",
        help="reduce the merged graph until direct stakes decide",
    )
    verdict_parser.set_defaults(run=_run_verdict)

    verdicts_parser = subparsers.add_parser(
        "verdicts",
        parents=[delivery_parser],
        help="decide a table of pairs from site files",
    )
    verdicts_parser.add_argument(
        "questions", help="a Parquet table with source and target columns"
    )
    verdicts_parser.add_argument(
        "output", help="where to publish the verdicts; a restart resumes from there"
    )
    verdicts_parser.set_defaults(run=_run_verdicts)

    refresh_parser = subparsers.add_parser(
        "refresh",
        help="take redelivered sites into stored verdicts and show the changes",
    )
    refresh_parser.add_argument(
        "folder", help="a folder with one file for each redelivered site"
    )
    refresh_parser.add_argument(
        "store", help="where the site rows, the reduced sites and the verdicts are kept"
    )
    refresh_parser.add_argument(
        "--questions",
        help="for a new store: a Parquet table of question_id, source and target",
    )
    refresh_parser.set_defaults(run=_run_refresh)

    inspect_parser = subparsers.add_parser(
        "inspect",
        parents=[delivery_parser, pair_parser],
        help="show how sites and merge reduce",
    )
    inspect_parser.add_argument(
        "output", help="where to publish the counts, the trace and the GEXF documents"
    )
    inspect_parser.set_defaults(run=_run_inspect)

    control_parser = subparsers.add_parser(
        "control",
        parents=[pair_parser],
        help="decide one pair from an unsplit register",
    )
    control_parser.add_argument(
        "holdings", help="a Parquet table with src, dst and share columns"
    )
    control_parser.add_argument(
        "--threshold", default="0.5", help="the share that control must exceed"
    )
    control_parser.set_defaults(run=_run_control)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load the site files that have arrived since the last run"
    )
    ingest_parser.add_argument("folder", help="the folder in which site files arrive")
    ingest_parser.add_argument(
        "output", help="where to keep the typed rows and the quarantine"
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often: '5 minutes'",
    )
    ingest_parser.set_defaults(run=_run_ingest)

    run_parser = subparsers.add_parser("run", help="run a ready-made query")
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from the list command"
    )
    run_parser.add_argument("data_dir", help="a folder of input tables")
    run_parser.add_argument(
        "--output", help="where to publish the result and the query's other outputs"
    )
    run_parser.set_defaults(run=_run_command)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders of an output that may be archived"
    )
    superseded_parser.add_argument(
        "output", help="a table or document that a job has published"
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
