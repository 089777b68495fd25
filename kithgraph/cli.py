"""Command-line interface: ``python -m kithgraph <command> ...``.

Each command is a function whose first parameter is a SparkSession. Its remaining positional parameters become CLI
arguments, its keyword-only parameters become options, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kithgraph.catalog import discover_queries
from kithgraph.jobs import loading, reports
from kithgraph.maintenance import commands as maintenance
from kithgraph.session import build_session
from kithgraph.sources.files import publish, require_new_folders
from kithgraph.streaming import commands as streaming


def run_query(
    spark: SparkSession,
    query: str,
    dataset_dir: str,
    output_dir: str,
    *,
    as_of: date | None = None,
) -> None:
    """Run a built-in query on a dataset directory and write the result as Parquet. Use ``list`` to see all queries."""
    require_new_folders(spark, output_dir)
    query_fn = discover_queries()[query].run
    options = (
        {"as_of": as_of or date.today()}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    publish(query_fn(spark, dataset_dir, **options), output_dir)


COMMANDS: dict[str, Callable] = {
    "mutual-friends": reports.run_mutual_friends,
    "top-mutual-pairs": reports.run_top_mutual_pairs,
    "mutual-friend-details": reports.run_mutual_friend_details,
    "top-min-friend-age": reports.run_top_min_friend_age,
    "youngest-friends": reports.run_youngest_friends,
    "rank-pair-report": reports.rank_pair_report,
    "rank-age-report": reports.rank_age_report,
    "reconcile-pair-reports": reports.reconcile_pair_reports,
    "load-friend-lists": loading.load_friend_lists,
    "load-profiles": loading.load_profiles,
    "validate-birth-dates": loading.validate_birth_dates,
    "repair-friend-lists": loading.repair_friend_lists,
    "merge-friend-events": maintenance.merge_friend_events,
    "upsert-profiles": maintenance.upsert_profiles,
    "refresh-mutual-friends": maintenance.refresh_mutual_friends,
    "refresh-min-friend-age": maintenance.refresh_min_friend_age,
    "stream": streaming.run_stream,
    "query": run_query,
}

_OPTION_TYPES = {
    "as_of": date.fromisoformat,
    "k": int,
    "batch_no": int,
    "files_per_batch": int,
    "state_partitions": int,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Social-graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser(
        "list", help="List the ready-made queries and what each is for."
    )
    choices = {"query": list(discover_queries()), "stream": list(streaming.STREAMS)}
    for name, function in COMMANDS.items():
        help_text = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            arg_name = parameter.name
            flag = f"--{arg_name.replace('_', '-')}"
            arg_type = _OPTION_TYPES.get(arg_name, str)
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    arg_name,
                    type=arg_type,
                    choices=choices.get(arg_name),
                    metavar=arg_name,
                )
            elif parameter.default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(flag, type=arg_type, default=parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success or 1 for an invalid input or output. Usage errors exit with status 2."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        print(
            "\n".join(
                f"{name}: {query.purpose}" for name, query in discover_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("kithgraph").setLevel(logging.INFO)
    try:
        COMMANDS[command](
            SparkSession.getActiveSession() or build_session(f"kithgraph {command}"),
            **arguments,
        )
    except (OSError, ValueError, AnalysisException) as error:
        print(f"kithgraph: {error}", file=sys.stderr)
        return 1
    return 0
