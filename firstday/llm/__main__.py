"""Command-line interface: `python -m firstday.llm JOB --data FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firstday.llm import jobs
from firstday.session import build_session
from firstday.sources.workspace import write_new_table

_JOBS = (
    jobs.license_report,
    jobs.language_report,
    jobs.packed_pieces,
    jobs.near_duplicate_classes,
    jobs.exact_duplicate_groups,
    jobs.secret_report,
    jobs.personal_data_report,
    jobs.contamination_report,
    jobs.quality_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="firstday.llm", description="Report on every document of a corpus."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and the other tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    arguments = parser.parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in arguments.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    write_new_table(
        jobs_by_name[arguments.job](spark, arguments.data), arguments.output
    ).show()


if __name__ == "__main__":
    main()
