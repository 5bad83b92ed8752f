"""Command-line interface with one subcommand per plan and one flag per plan option."""

import argparse
import inspect
from collections.abc import Sequence

from cohortlake.registry import Plan, plans
from cohortlake.session import build_session
from cohortlake.sources import formats

# argparse settings by type annotation. Options of other types are only available from Python.
_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    Sequence[str]: {"nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each registered plan."""
    parser = argparse.ArgumentParser(
        "cohortlake", description="Jobs of a clinical-study lake."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in plans().items():
        description = inspect.getdoc(plan)
        summary = description.partition("\n")[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), plan
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan, then write its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    name, output, output_format = (
        options.pop(key) for key in ("plan", "output", "output_format")
    )
    spark = build_session(f"cohortlake {name}", dict(options.pop("conf")))
    result_df = plans()[name](spark, **options)
    if output:
        formats.create_writer(result_df, output_format).save(output)
    else:
        result_df.show(truncate=40)


def _add_options(parser: argparse.ArgumentParser, plan: Plan) -> None:
    for name, parameter in inspect.signature(plan).parameters.items():
        if parameter.annotation not in _OPTION_TYPES:
            continue
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        flag = "--" + name.replace("_", "-")
        parser.add_argument(flag, **kwargs, **_OPTION_TYPES[parameter.annotation])
    parser.add_argument("--output", help="a new folder for the whole result")
    parser.add_argument(
        "--output-format", choices=formats.FILE_FORMATS, default="parquet"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_spark_conf,
        default=[],
        help="a Spark setting as KEY=VALUE",
    )


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
