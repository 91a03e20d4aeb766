"""Command line: ``python -m casetide list``, ``describe JOB``, ``run JOB`` or ``publish-files``."""

import argparse
import datetime as dt
import inspect
import logging
import shlex
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casetide.catalog import Job, jobs
from casetide.period import Period
from casetide.plans.from_files import publish_files

_TYPE_PARSERS = {
    str: str,
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
    Period: Period.parse,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, default in _get_configurable_params(job).items():
        print(f"  --set {shlex.quote(f'{name}={default}')}")


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_kwargs = dict(_parse_setting(job, setting) for setting in options.set)
    if options.out:
        if "out_dir" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} writes nothing itself; use --result to store its rows"
            )
        job_kwargs["out_dir"] = options.out
    result = job(_get_spark_session(options.job), options.data, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _publish_files(options: argparse.Namespace) -> None:
    paths = options.reports, options.tabs, options.country_page, options.province_page
    records = publish_files(
        _get_spark_session("publish_files"), *paths, options.out, strict=options.strict
    )
    records.groupBy("dataset", "status", "retrieved_on").count().show()


def _get_configurable_params(job: Job) -> dict[str, object]:
    """Return the job parameters that ``--set`` can override, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if type(parameter.default) in _TYPE_PARSERS
    }


def _parse_setting(job: Job, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    defaults = _get_configurable_params(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no setting {name!r}, only {list(defaults)}"
        )
    try:
        return name, _TYPE_PARSERS[type(defaults[name])](raw_value)
    except ValueError as error:
        raise SystemExit(
            f"{name} takes a value like {defaults[name]}: {error}"
        ) from error


def _get_spark_session(job_name: str) -> SparkSession:
    return (
        SparkSession.builder.appName(f"casetide {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casetide", description="Outbreak reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe = subparsers.add_parser(
        "describe", help="explain a job and show its settings"
    )
    describe.add_argument(
        "job", choices=list(jobs()), metavar="JOB", help="a name from the list"
    )
    describe.set_defaults(command=_describe)

    run = subparsers.add_parser("run", help="run a job on a folder of input tables")
    run.add_argument(
        "job", choices=list(jobs()), metavar="JOB", help="a name from the list"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--out", help="folder for what the job itself writes")
    run.add_argument(
        "--result",
        help="new Parquet folder for the returned rows, instead of showing some",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting of the job",
    )
    run.set_defaults(command=_run)

    publish = subparsers.add_parser(
        "publish-files", help="publish all datasets from loose CSV and HTML files"
    )
    publish.add_argument(
        "--reports",
        required=True,
        help="path of the wide reports, with {} for the report",
    )
    publish.add_argument(
        "--tabs", required=True, help="path of the exported tabs, with {} for the tab"
    )
    publish.add_argument(
        "--country-page", required=True, help="saved page of country populations"
    )
    publish.add_argument(
        "--province-page",
        required=True,
        help="saved page or pages of province populations",
    )
    publish.add_argument("--out", required=True, help="folder for the datasets")
    publish.add_argument(
        "--strict",
        action="store_true",
        help="stop at a date or age that cannot be read",
    )
    publish.set_defaults(command=_publish_files)
    return parser


if __name__ == "__main__":
    main()
