"""CLI entry point for running a job: ``python -m kerbflow.run parking_stays DATA_DIR``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from kerbflow.jobs import JOBS
from kerbflow.operators.totals import Clock
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.session import build_session
from kerbflow.sources.topics import StartPosition
from kerbflow.streaming.deployment import LIVE_TRIGGER, Deployment, live
from kerbflow.streaming.feeds.config import milliseconds
from kerbflow.streaming.progress import enable_progress_logging


def _parse_source(text: str) -> tuple[str, str]:
    table, _, address = text.partition("=")
    if table not in TABLE_SCHEMAS or not address:
        raise argparse.ArgumentTypeError(f"expected TABLE=ADDRESS, got {text!r}")
    return table, address


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="kerbflow-job",
        description="Run one job over the tables of a data folder.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )

    add_option = parser.add_argument_group("streaming jobs").add_argument
    add_option(
        "--folder", help="for the job's checkpoint and tables; give it again to resume"
    )
    add_option(
        "--live",
        dest="trigger",
        nargs="?",
        const=LIVE_TRIGGER,
        help="keep running on this trigger interval (default: %(const)s); needs --folder",
    )
    add_option(
        "--source",
        dest="addresses",
        action="append",
        type=_parse_source,
        metavar="TABLE=ADDRESS",
        help="read a kafka://host:port/topic or a folder in place of a table",
    )
    add_option("--zone-file", help="read a CSV file in place of the zone map")
    add_option(
        "--start",
        type=StartPosition,
        choices=list(StartPosition),
        help="default: newest if live, else earliest",
    )
    add_option(
        "--batch-cap",
        type=int,
        help="most records (Kafka) or files (folder) in a batch",
    )
    add_option(
        "--lateness-ms",
        dest="lateness",
        type=milliseconds,
        help="how far the input may lag",
    )
    add_option(
        "--clock",
        type=Clock,
        choices=list(Clock),
        help="default: wall, except in a plain replay",
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, grouping the streaming options into ``deployment``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    args.addresses = args.addresses and dict(args.addresses)
    options = {field.name: getattr(args, field.name) for field in fields(Deployment)}
    overrides = {name: value for name, value in options.items() if value is not None}
    if overrides and "deployment" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} takes none of the options of streaming jobs")
    if args.trigger and not args.folder:
        parser.error("--live needs --folder, so that the job can resume")
    deployment_factory = live if args.trigger else Deployment
    args.deployment = deployment_factory(**overrides) if overrides else None
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and write its result as Parquet or show the first rows."""
    args = parse_arguments(argv)
    job_kwargs = {"deployment": args.deployment} if args.deployment else {}
    with build_session(f"kerbflow-{args.job}") as spark:
        enable_progress_logging(spark)
        result_df = JOBS[args.job](spark, args.data_dir, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=False)


if __name__ == "__main__":
    main()
