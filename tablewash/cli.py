"""Command-line interface: ``python -m tablewash clean | explore | list | query``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql.types import StructType

from tablewash.plans.jobs import WRITERS, explore_csv, run_job
from tablewash.queries.catalog import QUERIES
from tablewash.session import get_session
from tablewash.sources.files import check_no_overlap, check_replaceable, read_text
from tablewash.sources.rule_file import read_rule_file

_log = logging.getLogger("tablewash")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 0 on success, 1 on any error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.run(options)
    except (OSError, ValueError) as error:
        _log.error("%s", error)
        return 1
    except Exception:
        _log.exception("The job failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewash", description="Clean, audit and profile large tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so large files can be split",
    )

    clean = subparsers.add_parser(
        "clean",
        parents=[csv_parser],
        help="clean a table by a rule file and save its audit",
    )
    clean.add_argument(
        "rule_file",
        help="YAML or JSON file with the input path, the output path and the rules",
    )
    clean.add_argument(
        "--schema",
        metavar="FILE",
        help="the CSV columns in Spark DDL; types are inferred without it",
    )
    clean.add_argument("--input-format", choices=WRITERS, default="csv")
    clean.add_argument("--output-format", choices=WRITERS, default="csv")
    clean.add_argument(
        "--report",
        metavar="FILE",
        help="where to save the audit; by default beside the output",
    )
    clean.add_argument(
        "--exact-medians",
        action="store_true",
        help="make the output repeat from run to run",
    )
    clean.set_defaults(run=_run_clean)

    explore = subparsers.add_parser(
        "explore",
        parents=[csv_parser],
        help="show the first records and gaps of raw CSV",
    )
    explore.add_argument("path", help="a CSV file, folder or glob")
    explore.set_defaults(run=_run_explore)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of permit tables"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="a name shown by the list command"
    )
    query.add_argument("data_dir", help="the folder with one <table>.parquet per table")
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="store the whole result instead of showing its first rows",
    )
    query.add_argument("--output-format", choices=WRITERS, default="parquet")
    query.add_argument(
        "--work-dir",
        metavar="FOLDER",
        help="keep what the query stores, so that a rerun resumes",
    )
    query.set_defaults(run=_run_query)
    return parser


def _run_clean(options: argparse.Namespace) -> None:
    spark = get_session()
    result = run_job(
        spark,
        read_rule_file(spark, options.rule_file),
        input_format=options.input_format,
        output_format=options.output_format,
        schema=(
            StructType.fromDDL(read_text(spark, options.schema))
            if options.schema
            else None
        ),
        multiline=not options.single_line,
        exact_medians=options.exact_medians,
        report_path=options.report,
    )
    print(json.dumps(result.report.to_document(), indent=2, ensure_ascii=False))


def _run_explore(options: argparse.Namespace) -> None:
    counts_df = explore_csv(
        get_session(), options.path, multiline=not options.single_line
    )
    print(counts_df.toPandas().sort_values("column_no").to_string(index=False))


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    spark = get_session()
    query = QUERIES[options.name]
    if options.work_dir is not None:
        if "work_dir" not in inspect.signature(query).parameters:
            raise ValueError(
                f"{options.name} stores nothing, so it takes no --work-dir"
            )
        query = partial(query, work_dir=options.work_dir)
    if options.output is None:
        query(spark, options.data_dir).show()
        return
    check_no_overlap(spark, options.data_dir, options.output)
    check_replaceable(spark, options.output)
    WRITERS[options.output_format](query(spark, options.data_dir), options.output)
