"""Command-line interface: `python -m firstday forecast | ingest | run | list`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firstday import panel
from firstday.plans import (
    boosting_reports,
    exploration,
    features,
    forecasts,
    ingest,
    preparation,
    quality,
    recursion,
    refresh,
    selection,
    stacking,
    validation,
)
from firstday.schema import CUTOFF, FORECAST_JOB_TYPE
from firstday.session import build_session
from firstday.sources.sinks import write_table
from firstday.streaming import events, loading, refitting
from firstday.streaming.runner import Pace

_JOB_MODULES = (
    *(ingest, quality, preparation, features, refresh, exploration),
    *(forecasts, boosting_reports, validation, stacking, selection, recursion),
    *(loading, events, refitting),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if _parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _names(listed: str) -> list[str]:
    return [name.strip() for name in listed.split(",")]


def _forecast(spark: SparkSession, arguments: argparse.Namespace) -> None:
    feature_names = panel.validate_features(
        [*arguments.features, *arguments.add_features]
    )
    inputs = ingest.load_inputs(
        spark, arguments.train, arguments.test, arguments.corrections, arguments.output
    )
    options = {
        name: getattr(arguments, name) for name in ("compare", "job_type", "cutoff")
    }
    result = stacking.run_forecast(
        inputs, arguments.output, features=feature_names, **options
    )
    if result.comparison is not None:
        result.comparison.orderBy("mape").show(truncate=False)
    print(f"train events: {result.n_train}")
    print(f"events set aside: {result.n_incomplete}")
    print(f"in-sample MAPE: {result.in_sample_mape}")
    print(f"forecasts written: {result.forecasts.count()}")


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.every:
        loading.watch_csv_folder(
            spark, arguments.csv, arguments.output, Pace(interval=arguments.every)
        )
    else:
        print(
            f"readings loaded: {ingest.ingest_folder(spark, arguments.csv, arguments.output).count()}"
        )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = {
        "output_dir": arguments.output,
        "model_path": arguments.model,
        "pace": Pace(interval=arguments.every),
    }
    options |= {"columns": arguments.columns} if arguments.columns else {}
    result = job(
        spark,
        arguments.data,
        **{
            name: value
            for name, value in options.items()
            if name in _parameter_names(job)
        },
    )
    (
        write_table(result, arguments.output, "result") if arguments.output else result
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firstday",
        description="Forecast output on the first day after maintenance.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    forecast_parser = subparsers.add_parser(
        "forecast", help="from raw readings to a file of stacked forecasts"
    )
    forecast_parser.add_argument(
        "--train",
        required=True,
        help="training readings: a *.parquet table, or else CSV",
    )
    forecast_parser.add_argument(
        "--test", required=True, help="test readings: a *.parquet table, or else CSV"
    )
    forecast_parser.add_argument(
        "--corrections", help="flags to move in the training readings, in either format"
    )
    forecast_parser.add_argument(
        "--output",
        required=True,
        help="folder for the forecasts, the model and the side tables",
    )
    forecast_parser.add_argument(
        "--features",
        type=_names,
        default=panel.FEATURES,
        help="the models' inputs, in order",
    )
    forecast_parser.add_argument(
        "--add-features", type=_names, default=(), help="columns to use after those"
    )
    forecast_parser.add_argument(
        "--compare", action="store_true", help="also cross-validate all seven models"
    )
    forecast_parser.add_argument(
        "--job-type",
        type=int,
        default=FORECAST_JOB_TYPE,
        help="maintenance type to forecast",
    )
    forecast_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=CUTOFF,
        help="first day to forecast",
    )
    forecast_parser.set_defaults(action=_forecast)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load CSV files into a typed table and a quarantine"
    )
    ingest_parser.add_argument(
        "--csv", required=True, help="a CSV file or a folder of them"
    )
    ingest_parser.add_argument(
        "--output",
        required=True,
        help="folder for the accepted and the quarantined lines",
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep watching the folder, every '1 minute', say",
    )
    ingest_parser.set_defaults(action=_ingest)

    run_parser = subparsers.add_parser("run", help="run one job on a data folder")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="see `firstday list`"
    )
    run_parser.add_argument(
        "--data",
        required=True,
        help="folder with readings_train.parquet and the other tables",
    )
    run_parser.add_argument(
        "--output", help="folder for the job's tables and its `result`"
    )
    run_parser.add_argument(
        "--model", help="a saved model, for jobs that can score with one"
    )
    run_parser.add_argument(
        "--columns", type=_names, help="comma-separated columns, for column_plot_report"
    )
    run_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, with a batch every '1 minute', say",
    )
    run_parser.set_defaults(action=_run)

    subparsers.add_parser("list", help="name and describe the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firstday").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in arguments.conf)
    arguments.action(
        SparkSession.getActiveSession() or build_session(settings=settings), arguments
    )
