"""Command-line interface. Run ``python -m colophon --help`` for usage."""

import argparse
from collections.abc import Sequence
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from colophon.plans import loading, reporting
from colophon.registry import all_queries
from colophon.session import build_session
from colophon.sources.catalog import Catalog
from colophon.sources.dump_files import read_dump_files
from colophon.sources.tables import read_venue_areas


def _options(arguments: argparse.Namespace) -> loading.LoadOptions:
    return loading.LoadOptions(arguments.encoding, arguments.installments)


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    output = Catalog(spark, arguments.output)
    loading.load_dump(
        read_dump_files(spark, arguments.dump), output, _options(arguments)
    )
    return loading.load_summary(output).orderBy("file_id", "kind")


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    output = Catalog(spark, arguments.output)
    blocks = read_dump_files(spark, arguments.dump)
    report = reporting.load_and_report(
        blocks, read_venue_areas(output), output, _options(arguments)
    )
    return report.orderBy("question", "item")


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = all_queries()[arguments.query]
    if arguments.output is None:
        return query(spark, arguments.data)
    if "output_dir" in signature(query).parameters:
        return query(spark, arguments.data, output_dir=arguments.output)
    return Catalog(spark, arguments.output).write(
        arguments.query, query(spark, arguments.data)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="colophon", description="Bibliography jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    load = subparsers.add_parser("load", help="load XML dump files into tables")
    report = subparsers.add_parser(
        "report", help="load XML dump files and answer the questions"
    )
    for command in (load, report):
        command.add_argument("dump", help="an XML file, a folder of them or a pattern")
        command.add_argument(
            "output", help="the folder for the tables; reuse it to resume"
        )
        command.add_argument(
            "--encoding", help="overrides what the files declare (or UTF-8)"
        )
        command.add_argument(
            "--installments", type=int, default=1, help="groups of files to store"
        )

    run = subparsers.add_parser("run", help="run a query on a folder of tables")
    run.add_argument("query", choices=all_queries(), metavar="query")
    run.add_argument("data", help="the folder of tables")
    run.add_argument("--output", help="the folder in which to store the results")

    for command, job in ((load, _run_load), (report, _run_report), (run, _run_query)):
        command.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<33}{getdoc(query).splitlines()[0]}")
    else:
        arguments.job(build_session(), arguments).show(arguments.rows, truncate=60)


if __name__ == "__main__":
    main()
