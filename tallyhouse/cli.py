"""Command-line interface for interactive and scheduled runs."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse.catalog import jobs
from tallyhouse.plans.synthetic.dataset import generate_inputs
from tallyhouse.session import build_session
from tallyhouse.settings import Settings, read_parameter_file
from tallyhouse.sources.manifest import ConcurrentWriteError
from tallyhouse.sources.table import Table
from tallyhouse.sources.views import register_views


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, ConcurrentWriteError, OSError, ValueError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    params_parser = ArgumentParser(add_help=False)
    params_parser.add_argument("--params", metavar="FILE", help="JSON parameter file")
    params_parser.add_argument(
        "--input", metavar="DIR", help="folder of the input tables"
    )
    params_parser.add_argument(
        "--warehouse", metavar="DIR", help="folder of the stored tables"
    )
    params_parser.add_argument(
        "--run-time", metavar="TIME", help="ISO time; default: now, in UTC"
    )
    params_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override one parameter",
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", metavar="DIR", help="write all rows to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (20)"
    )

    parser = ArgumentParser(
        "tallyhouse", description="Account and ledger warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[params_parser, output_parser], help="run a job"
    )
    run.add_argument("job", help="a name from the list")
    run.set_defaults(command=_run)

    generate = commands.add_parser(
        "generate", parents=[params_parser], help="make up input tables"
    )
    generate.add_argument("--users", type=int, default=100_000, metavar="N")
    generate.add_argument("--ledger-rows", type=int, default=9_000_000, metavar="N")
    generate.set_defaults(command=_generate_data)

    read = commands.add_parser(
        "read", parents=[output_parser], help="print or export a stored table"
    )
    read.add_argument("table", help="the table's folder")
    read.set_defaults(command=_read_table)

    sql = commands.add_parser(
        "sql", parents=[output_parser], help="query the stored tables in Spark SQL"
    )
    sql.add_argument("warehouse", help="folder of the stored tables")
    sql.add_argument(
        "statement", help="it sees each table as <layer>_<table>; try SHOW VIEWS"
    )
    sql.set_defaults(command=_run_sql)

    compact = commands.add_parser(
        "compact", help="rewrite a table and list its unused folders"
    )
    compact.add_argument("table", help="the table's folder")
    compact.set_defaults(command=_compact_table)
    return parser


def _resolve_parameters(options: Namespace) -> tuple[str, Settings]:
    """Return the input directory and settings. CLI options override the parameter file."""
    params = {"run_time": datetime.now(UTC).isoformat(timespec="seconds")}
    if options.params:
        params |= read_parameter_file(options.params)
    params |= dict(assignment.partition("=")[::2] for assignment in options.set)
    overrides = {
        "input_dir": options.input,
        "warehouse_dir": options.warehouse,
        "run_time": options.run_time,
    }
    params |= {name: value for name, value in overrides.items() if value}
    input_dir = params.pop("input_dir", None)
    if not input_dir:
        raise ValueError(
            "name the input folder with --input, or as input_dir in a parameter file"
        )
    return input_dir, Settings.parse(params)


def _list_jobs(options: Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:<32}{job.__doc__.splitlines()[0].replace('``', '')}")


def _run(options: Namespace) -> None:
    job = jobs().get(options.job)
    if job is None:
        raise ValueError(
            f"there is no job called {options.job!r}; see 'tallyhouse list'"
        )
    input_dir, settings = _resolve_parameters(options)
    if not settings.warehouse_dir:
        logging.warning(
            "without --warehouse, any table that the job writes ends with this run"
        )
    _output_result(
        job(build_session(f"tallyhouse {options.job}"), input_dir, settings), options
    )


def _generate_data(options: Namespace) -> None:
    input_dir, settings = _resolve_parameters(options)
    spark = build_session("tallyhouse generate")
    row_counts = generate_inputs(
        spark, input_dir, options.users, options.ledger_rows, settings
    )
    for name, count in row_counts.items():
        print(f"{name:<22}{count:>14,}")


def _read_table(options: Namespace) -> None:
    _output_result(
        Table.open(build_session("tallyhouse read"), options.table).read(), options
    )


def _run_sql(options: Namespace) -> None:
    spark = build_session("tallyhouse sql")
    register_views(spark, options.warehouse)
    _output_result(spark.sql(options.statement), options)


def _compact_table(options: Namespace) -> None:
    table = Table.open(build_session("tallyhouse compact"), options.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _output_result(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    elif options.show:
        df.show(options.show, truncate=40)
