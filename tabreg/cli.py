"""Command-line interface that runs the end-to-end workflow on a data source and prints its reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException

from tabreg.config import (
    INVALID_ROW_POLICIES,
    LABEL_MODES,
    SOLVERS,
    SPLIT_MODES,
    RunConfig,
    Settings,
)
from tabreg.plans.workflow import Workflow, run_workflow
from tabreg.session import start_session

_MAX_PRINTED_LEVELS = 200
_SETTING_CHOICES = {"split_mode": SPLIT_MODES, "solver": SOLVERS}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabreg",
        description="Clean and profile a table, then compare four regression models of one column.",
    )
    parser.add_argument("source_path", help="file, folder or glob to load")
    parser.add_argument(
        "--format",
        dest="source_format",
        default=RunConfig.source_format,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--schema",
        dest="source_schema",
        help="such as 'id bigint, bill double'; default: inferred",
    )
    parser.add_argument(
        "--check-schema",
        action="store_true",
        help="warn if the files don't look like --schema",
    )
    parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="option of Spark's reader",
    )
    parser.add_argument(
        "--id",
        dest="id_column",
        default=RunConfig.id_column,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--target",
        dest="target_column",
        default=RunConfig.target_column,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--predictors",
        nargs="+",
        help="columns to predict from; default: all usable ones",
    )
    parser.add_argument(
        "--exclude", nargs="+", default=(), help="columns never to predict from"
    )
    parser.add_argument(
        "--categorical",
        nargs="+",
        default=(),
        help="numeric codes to treat as categories",
    )
    parser.add_argument(
        "--label-mode",
        choices=LABEL_MODES,
        default=RunConfig.label_mode,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--on-invalid",
        choices=INVALID_ROW_POLICIES,
        default=RunConfig.on_invalid,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--drop-empty-predictors",
        action="store_true",
        help="go on without columns that have no value",
    )
    parser.add_argument(
        "--folder", help="where stages are stored; name it again to resume a run"
    )

    settings_group = parser.add_argument_group("split and model settings")
    for setting in fields(Settings):
        if isinstance(setting.default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {
                "type": type(setting.default),
                "choices": _SETTING_CHOICES.get(setting.name),
            }
        flag = "--" + setting.name.replace("_", "-")
        settings_group.add_argument(
            flag, default=setting.default, help="default: %(default)s", **kwargs
        )
    return parser


def print_reports(workflow: Workflow) -> None:
    """Print the reports of a completed workflow. Full results are in the persisted tables."""
    exploration = workflow.exploration
    n_columns = len(exploration.clean.columns)
    reports = [
        ("Columns", exploration.columns, n_columns),
        ("Rows before and after cleaning", exploration.audit, 1),
        ("Numeric predictors", exploration.numeric.orderBy("ordinal"), n_columns),
        (
            "Mean target of the commonest levels",
            exploration.categories.orderBy("n_rows", ascending=False),
            _MAX_PRINTED_LEVELS,
        ),
        (
            f"Models ({workflow.n_left_out} rows left out for missing values)",
            workflow.leaderboard,
            4,
        ),
    ]
    for title, report_df, n_rows in reports:
        print(title)
        report_df.show(n_rows, truncate=40)
    print(f"Tables and models are stored in {workflow.folder}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exiting with a one-line error message if the settings or input data are invalid."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    output_dir = options.pop("folder")
    options["source_options"] = dict(options.pop("option"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabreg").setLevel(logging.INFO)
    try:
        settings = Settings(
            **{setting.name: options.pop(setting.name) for setting in fields(Settings)}
        )
        workflow = run_workflow(
            start_session(), RunConfig(settings=settings, **options), output_dir
        )
    except (ValueError, AnalysisException) as exc:
        parser.exit(1, f"tabreg: {exc}\n")
    print_reports(workflow)
