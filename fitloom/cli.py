"""Command-line interface: ``fitloom JOB DATA_DIR [--output-dir DIR] [options]``.

Each job's options are generated from its keyword arguments, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans import (
    any_width,
    clustering,
    digits,
    flower_models,
    flowers,
    imports,
    lists,
    mixtures,
    networks,
    points,
    scans,
    sheets,
)
from fitloom.sources.outputs import write_table
from fitloom.streaming import classification as classification_streams
from fitloom.streaming import points as point_streams

_JOB_MODULES = (
    imports,
    sheets,
    lists,
    points,
    flowers,
    flower_models,
    digits,
    clustering,
    mixtures,
    any_width,
    scans,
    networks,
    point_streams,
    classification_streams,
)
JobRegistry = dict[str, Callable[..., DataFrame]]
JOBS: JobRegistry = {
    job.__name__: job for module in _JOB_MODULES for job in module.JOBS
}

_OPTION_HELP = {
    "output_dir": "where the job keeps its tables; by default a new folder under spark.checkpoint.dir",
    "model_path": "a stored model to use in place of cluster_starts",
    "classifier_path": "the model folder that a flower classifier has written",
    "models_dir": "the models folder of an earlier run, to score with instead of fitting",
    "flowers_path": "a table to use in place of flowers",
    "lines_path": "a table to use in place of flower_lines",
    "vectors_path": "a table of vectors with unique integer ids",
    "csv_dir": "a folder of numeric CSV files",
    "full_shuffle": "train on the batches of scan_epoch_batches, at the cost of a join per epoch",
    "weights_path": "stored weights to use in place of net_weights",
    "pictures_path": "a table to use in place of scan_files",
    "labels_path": "a table to use in place of label_lines",
    "rows_path": "a table to use in place of sheet_rows",
    "tags_path": "a table to use in place of sheet_tags",
    "width": "how many numbers a well-formed vector has",
    "infer_width": "take the width that most lines have, at the cost of one more scan",
    "size": "height and width to resize to",
    "crop": "top, bottom, left and right of the part to keep",
}


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Run one job and show the start of its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result-dir", help="also store the returned table here"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            if argparse_kwargs := _get_argparse_kwargs(parameter.annotation):
                flag = "--" + parameter.name.replace("_", "-")
                help_text = _OPTION_HELP.get(parameter.name, "") + (
                    "" if parameter.default is None else " (default: %(default)s)"
                )
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **argparse_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    """Run the requested job on a Spark session configured by ``spark-submit`` or the defaults."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    n_rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    result_df = jobs[job_name](
        SparkSession.builder.appName(f"fitloom {job_name}").getOrCreate(), **options
    )
    if result_dir:
        result_df = write_table(result_df, result_dir)
    result_df.show(n_rows_to_show)


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any] | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if only Python callers can pass that type."""
    if get_origin(annotation) is UnionType:
        annotation = get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return {"type": annotation} if annotation in (int, float, str) else None
