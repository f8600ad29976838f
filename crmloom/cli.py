"""Run the CRM reports, extracts, queries and streams from the command line."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crmloom.functions.fiscal import FiscalYear
from crmloom.jobs import reports
from crmloom.jobs.exports import export_query_result
from crmloom.jobs.intake import PageFaultError
from crmloom.jobs.reply_pages import write_reply_pages
from crmloom.plans.extracts import get_won_deals
from crmloom.plans.query_names import QueryError
from crmloom.queries import get_all_queries
from crmloom.queries.defaults import FISCAL_START_MONTH
from crmloom.sources.pages import read_pages
from crmloom.sources.roster import read_roster
from crmloom.sources.service import LEAD_HISTORY
from crmloom.sources.stored import Crm, SchemaMismatchError
from crmloom.sources.tables import FORMATS, TableFolder, UnknownTableError
from crmloom.streaming import deals, leads, pages
from crmloom.streaming.sources import read_landing_stream

STREAMS = (
    "page-ingest",
    "lead-owners",
    "team-handovers",
    "reassignment-bursts",
    "deal-labels",
    "stage-totals",
    "win-followups",
)
EXTRACT_TABLES = {"deals": "Not Won Deals", "forecasts": "Account Forecasts"}

_SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_INPUT_ERRORS = (
    ArgumentTypeError,
    FileNotFoundError,
    PageFaultError,
    QueryError,
    SchemaMismatchError,
    UnknownTableError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("crmloom").setLevel(logging.INFO)
    try:
        options.run(options)
    except _INPUT_ERRORS as error:
        print(f"crmloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_attribution_report(options: Namespace) -> None:
    """Label the fiscal year's won deals by their accounts' forecasts, using saved pages."""
    pages_df = read_pages(_get_spark_session(options), options.pages)
    output = _get_output_folder(options)
    reports.write_attribution_report(
        pages_df, output, _get_fiscal_year(options), options.strict
    )
    _print_table_paths(output)


def _run_ownership_report(options: Namespace) -> None:
    """Reconstruct each lead's latest SDR, sales and admin owner from saved pages."""
    output = _get_output_folder(options)
    pages_df = read_pages(output.spark, options.pages, LEAD_HISTORY.name)
    roster = read_roster(output.spark, options.roster)
    reports.write_ownership_report(
        pages_df, roster, output, options.same_team, options.strict
    )
    _print_table_paths(output)


def _run_extracts(options: Namespace) -> None:
    """Extract the fiscal year's not-won deals and the account forecasts from saved pages."""
    pages_df = read_pages(_get_spark_session(options), options.pages)
    output = _get_output_folder(options)
    extracts = reports.extract_deals_and_forecasts(
        pages_df, _get_fiscal_year(options), options.exclude_account, options.strict
    )
    extract_names = [options.only] if options.only else EXTRACT_TABLES
    output.write(
        {EXTRACT_TABLES[name]: getattr(extracts, name) for name in extract_names}
    )
    _print_table_paths(output)


def _run_sql(options: Namespace) -> None:
    """Run Spark SQL on the stored objects and write the result as JSON or as response pages."""
    crm = Crm(_get_spark_session(options), options.data)
    text = options.text or sys.stdin.read()
    query_kwargs = {
        "folder": options.output,
        "parameters": dict(options.param),
        "service_names": options.service_names,
        "year": _get_fiscal_year(options) if options.as_of else None,
    }
    if options.page_size:
        pagination_kwargs = {
            "page_size": options.page_size,
            "object_name": options.object_name,
        }
        write_reply_pages(crm, text, **pagination_kwargs, **query_kwargs)
    else:
        export_query_result(crm, text, separator=options.separator, **query_kwargs)
    _print_table_paths(TableFolder(crm.spark, options.output))


def _run_named_query(options: Namespace) -> None:
    """Run a named query and write its result to a table with the same name."""
    query = get_all_queries()[options.name]
    output = _get_output_folder(options)
    available_kwargs = {
        "output": options.output,
        "start_month": options.fiscal_start_month,
        "strict": options.strict,
    }
    parameters = inspect.signature(query).parameters
    if "year" in parameters:
        available_kwargs["year"] = _get_fiscal_year(options)
    accepted_names = available_kwargs.keys() & parameters.keys()
    result = query(
        _get_spark_session(options),
        options.data,
        **{name: available_kwargs[name] for name in accepted_names},
    )
    output.write({options.name: result})
    _print_table_paths(output)


def _run_stream(options: Namespace) -> None:
    """Incrementally update a table from a landing folder, resuming from the last checkpoint."""
    crm = Crm(_get_spark_session(options), options.data)
    output = TableFolder(crm.spark, options.output)
    sink_kwargs = {"output": output, "every": options.every}

    def read_stream(table: str) -> DataFrame:
        folder = f"{options.landing}/{table}"
        return read_landing_stream(crm.spark, folder, table, options.files_per_batch)

    match options.name:
        case "page-ingest":
            stream = pages.keep_object_tables(
                read_stream("response_pages"), **sink_kwargs
            )
        case "lead-owners":
            stream = leads.keep_lead_owners(
                read_stream("lead_history"), crm["sales_members"], **sink_kwargs
            )
        case "team-handovers":
            lead_history = read_stream("lead_history")
            stream = leads.keep_team_handovers(
                lead_history, crm["sales_members"], **sink_kwargs
            )
        case "reassignment-bursts":
            stream = leads.keep_reassignment_bursts(
                read_stream("lead_history"), **sink_kwargs
            )
        case "deal-labels":
            won_deals = get_won_deals(crm, _get_fiscal_year(options))
            stream = deals.keep_deal_labels(
                won_deals, read_stream("forecast"), **sink_kwargs
            )
        case "stage-totals":
            stream = deals.keep_stage_totals(
                read_stream("opportunity_feed"), **sink_kwargs
            )
        case "win-followups":
            feed = read_stream("opportunity_feed")
            stream = deals.start_win_followups_stream(
                feed, read_stream("forecast"), **sink_kwargs
            )
    stream.awaitTermination()
    _print_table_paths(output)


def _compact_tables(options: Namespace) -> None:
    """Compact streaming output tables by dropping superseded rows; stop the streams first."""
    output = TableFolder(_get_spark_session(options), options.output)
    for table in (*pages.BATCH_TABLES, *leads.BATCH_TABLES, *deals.BATCH_TABLES):
        table.fold(output)
    _print_table_paths(output)


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _list_tables(options: Namespace) -> None:
    """Print the path of each table in an output folder."""
    _print_table_paths(
        TableFolder(_get_spark_session(options), options.output), options.superseded
    )


def _build_parser() -> ArgumentParser:
    pages_parser = ArgumentParser(add_help=False)
    pages_parser.add_argument(
        "--pages",
        required=True,
        help="folder with response_pages.parquet, or with JSON page files",
    )
    strict_parser = ArgumentParser(add_help=False)
    strict_parser.add_argument(
        "--strict", action="store_true", help="stop on any fault in the input"
    )
    data_parser = ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder of the stored tables"
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the output tables"
    )
    format_parser = ArgumentParser(add_help=False)
    format_parser.add_argument("--format", choices=FORMATS, default="parquet")
    year_parser = ArgumentParser(add_help=False)
    year_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="any day of the fiscal year; required wherever the result depends on one",
    )
    year_parser.add_argument(
        "--fiscal-start-month",
        type=int,
        choices=range(1, 13),
        default=FISCAL_START_MONTH,
        metavar="1..12",
        help="(default: %(default)s)",
    )

    parser = ArgumentParser(prog="crmloom", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_binding,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; the Spark UI is off unless it is turned on here",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    page_job_parsers = pages_parser, output_parser, format_parser, strict_parser
    add_command(
        "attribution-report", _run_attribution_report, *page_job_parsers, year_parser
    )

    command = add_command("ownership-report", _run_ownership_report, *page_job_parsers)
    command.add_argument(
        "--roster", required=True, help=".parquet, .csv or a folder of tables"
    )
    command.add_argument(
        "--same-team",
        choices=("old", "new"),
        default="old",
        help="which owner stays after a hand-over within a team (default: %(default)s)",
    )

    command = add_command("extracts", _run_extracts, *page_job_parsers, year_parser)
    command.add_argument("--exclude-account", action="append", default=[], metavar="ID")
    command.add_argument("--only", choices=EXTRACT_TABLES)

    command = add_command("sql", _run_sql, data_parser, output_parser, year_parser)
    command.add_argument(
        "text", nargs="?", help="the query (default: read standard input)"
    )
    command.add_argument(
        "--param", type=_parse_binding, action="append", default=[], help="NAME=VALUE"
    )
    command.add_argument(
        "--service-names", action="store_true", help="use the service's names"
    )
    command.add_argument(
        "--separator", default=".", help="joins the parts of a parent field's path"
    )
    command.add_argument(
        "--page-size", type=int, help="write reply pages of so many records"
    )
    command.add_argument(
        "--object-name", default="Answer", help="under which the pages are filed"
    )

    command = add_command(
        "query",
        _run_named_query,
        data_parser,
        output_parser,
        format_parser,
        strict_parser,
        year_parser,
    )
    command.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see 'crmloom list'"
    )

    command = add_command(
        "stream", _run_stream, data_parser, output_parser, year_parser
    )
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--landing", required=True, help="folder with a subfolder for each table"
    )
    command.add_argument(
        "--every", help="such as '5 minutes' (default: catch up, then end)"
    )
    command.add_argument("--files-per-batch", type=int)

    add_command("fold", _compact_tables, output_parser)
    add_command("list", _list_queries)

    command = add_command("tables", _list_tables, output_parser)
    command.add_argument(
        "--superseded", action="store_true", help="show what is no longer needed"
    )
    return parser


def _parse_binding(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not '{text}'")
    return name, value


def _get_spark_session(options: Namespace) -> SparkSession:
    spark_conf = _SPARK_SETTINGS | dict(options.conf)
    return SparkSession.builder.appName("crmloom").config(map=spark_conf).getOrCreate()


def _get_output_folder(options: Namespace) -> TableFolder:
    return TableFolder(_get_spark_session(options), options.output, options.format)


def _get_fiscal_year(options: Namespace) -> FiscalYear:
    if options.as_of is None:
        raise ArgumentTypeError(
            "this depends on a fiscal year; name any day of it with --as-of"
        )
    return FiscalYear(options.as_of, options.fiscal_start_month)


def _print_table_paths(folder: TableFolder, superseded: bool = False) -> None:
    for name in folder.names():
        table = folder.table(name)
        for path in table.superseded() if superseded else [table.path]:
            print(f"{name}\t{path}")
