"""Command-line interface: `python -m tillwise`, or `spark-submit tillwise/__main__.py` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.catalog import all_queries
from tillwise.operators.constraints import ConstraintViolation
from tillwise.plans.csv_import import import_folder
from tillwise.plans.csv_load import clean_imports
from tillwise.reports.standard import UnknownParameterError
from tillwise.session import build_session
from tillwise.sources.store import TableStore
from tillwise.sources.tables import SchemaMismatchError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for a data validation failure and 2 for a usage error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (
        argparse.ArgumentError,
        AnalysisException,
        FileNotFoundError,
        UnknownParameterError,
    ) as usage_error:
        parser.error(str(usage_error).strip().splitlines()[0])
    except (ConstraintViolation, SchemaMismatchError) as validation_error:
        print(f"refused: {validation_error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Load, clean and analyse retail data on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser("run", help="run a query over an input folder")
    run_parser.add_argument("query", help="a name from `tillwise list`")
    run_parser.add_argument(
        "input", help="a folder of raw tables, CSV files or a published clean layer"
    )
    run_parser.add_argument(
        "--output", help="the folder in which to publish the query's tables"
    )
    run_parser.add_argument(
        "--parameters",
        type=json.loads,
        help="a report's parameters as JSON; for several, by report",
    )
    run_parser.add_argument(
        "--database",
        help="the database in which publish_to_catalog registers the tables",
    )
    run_parser.set_defaults(command=_run_query)

    import_parser = subparsers.add_parser(
        "import", help="append the new CSV files of a folder to typed raw tables"
    )
    import_parser.add_argument(
        "input", help="the folder in which CSV files are delivered"
    )
    import_parser.add_argument("output", help="the folder of the raw tables")
    import_parser.add_argument(
        "--clean", action="store_true", help="also publish the clean layer there"
    )
    import_parser.set_defaults(command=_run_import)

    sql_parser = subparsers.add_parser("sql", help="query published tables by name")
    sql_parser.add_argument("folder", help="a folder of published tables")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
    return parser


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries().get(options.query)
    if query is None:
        raise argparse.ArgumentError(
            None, f"there is no query {options.query}; see `tillwise list`"
        )
    query_params = inspect.signature(query).parameters
    kwargs = {
        "output_dir": options.output,
        "parameters": options.parameters,
        "database": options.database,
    }
    for name in ("parameters", "database"):
        if kwargs[name] and name not in query_params:
            raise argparse.ArgumentError(None, f"{options.query} takes no {name}")

    spark = _create_session(options)
    result = query(
        spark,
        options.input,
        **{name: value for name, value in kwargs.items() if name in query_params},
    )
    if options.output and "output_dir" not in query_params:
        result = TableStore(spark, options.output).save(options.query, result)
    _output_result(result, options)


def _run_import(options: argparse.Namespace) -> None:
    store = TableStore(_create_session(options), options.output)
    print(f"new files imported: {import_folder(store, options.input)}")
    if options.clean and store.tables:
        clean_imports(store)


def _run_sql(options: argparse.Namespace) -> None:
    store = TableStore(_create_session(options), options.folder)
    if not store.tables:
        raise argparse.ArgumentError(
            None, f"no tables are published in {options.folder}"
        )
    store.create_views()
    _output_result(store.spark.sql(options.statement), options)


def _create_session(options: argparse.Namespace) -> SparkSession:
    if not all("=" in setting for setting in options.conf):
        raise argparse.ArgumentError(None, "--conf takes NAME=VALUE")
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.show:
        result.show(options.show, truncate=40)
