"""Run a job from the command line: ``python -m tablewright JOB SOURCE [--out FOLDER] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from tablewright.catalog import Job, get_jobs_by_subject
from tablewright.runtime import start_session
from tablewright.sources.outputs import OutputStore


def main(
    argv: Sequence[str] | None = None,
    subjects: Mapping[str, Mapping[str, Job]] | None = None,
) -> None:
    """List all jobs, print help for a job, or run a job and show the first rows of its result."""
    subjects = subjects or get_jobs_by_subject()
    parser = _build_parser()
    jobs = {name: job for group in subjects.values() for name, job in group.items()}
    args = parser.parse_args(argv)
    if args.job is None:
        return _list_jobs(subjects)
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; leave it out to list them")
    job = jobs[args.job]
    signature = inspect.signature(job)
    if args.source is None:
        return _print_job_help(inspect.getdoc(job), signature)

    accepts_out_dir = "out_dir" in signature.parameters
    options = dict(args.set) | ({"out_dir": args.out} if accepts_out_dir else {})
    try:
        signature.bind(None, args.source, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = start_session(args.master)
    result_df = job(spark, args.source, **options)
    if args.out and not accepts_out_dir:
        result_df = OutputStore.of(spark, args.out, args.job).write("result", result_df)
    return result_df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one of the library's Spark jobs."
    )
    parser.add_argument(
        "job", nargs="?", help="the job's name; leave it out to list all jobs"
    )
    parser.add_argument(
        "source",
        nargs="?",
        help="the data folder or database URL; leave it out to describe the job",
    )
    parser.add_argument(
        "--out", metavar="FOLDER", help="where to write the job's tables and models"
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_parse_option,
        action="append",
        default=[],
        help="an option, as JSON or text",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} should look like NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(subjects: Mapping[str, Mapping[str, Job]]) -> None:
    for subject, jobs in subjects.items():
        print(f"\n{subject}")
        for name, job in jobs.items():
            print(f"  {name:<35}{inspect.getdoc(job).splitlines()[0]}")


def _print_job_help(description: str, signature: inspect.Signature) -> None:
    print(description)
    for param in signature.parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            print(
                f"  --set {param.name}=...  ({'required' if param.default is param.empty else param.default})"
            )


if __name__ == "__main__":
    main()
