"""Command-line interface.

``features``, ``train`` and ``refit`` take five inputs; ``report`` and ``explain`` take a saved run.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from arearisk.models.risk_model import LEARNERS
from arearisk.operators.features import build_feature_table
from arearisk.plans.explanation import explain_run
from arearisk.plans.ingest import write_features
from arearisk.plans.refit import refit, compare_run_risks
from arearisk.plans.report import dashboard
from arearisk.plans.saved_run import SavedRun
from arearisk.plans.training import TrainingSettings, train
from arearisk.runtime import build_session
from arearisk.schema import FEATURES, POINT_COLUMNS, TARGETS
from arearisk.sources.delivery import (
    Conventions,
    list_date_orders,
    list_rejected,
    read_delivery_paths,
    read_paths,
)
from arearisk.sources.exports import write_csv
from arearisk.sources.storage import latest_version
from arearisk.sources.tables import Area


def _load_area(spark: SparkSession, given: argparse.Namespace, output_dir: str) -> Area:
    conventions = Conventions(
        date_formats=given.date_format,
        coordinate_names=[POINT_COLUMNS, *given.coordinates],
        csv_crs=given.csv_crs,
        multi_line=not given.single_line,
        infer_date_order=not (given.standard_dates or given.date_format),
    )
    paths = (
        given.incidents,
        given.bars,
        given.streetlights,
        given.vacant_buildings,
        given.units,
    )
    if given.skip_bad_files:
        area, rejected = read_delivery_paths(spark, *paths, conventions)
        print(f"rejected files: {list_rejected(rejected, output_dir)}")
    else:
        area = read_paths(spark, *paths, conventions)
    if date_orders := area.date_orders:
        ambiguous_count = date_orders.filter("date_order = 'ambiguous'").count()
        print(
            f"date orders, {ambiguous_count} ambiguous: {list_date_orders(date_orders, output_dir)}"
        )
    return area


def _features(spark: SparkSession, given: argparse.Namespace) -> None:
    write_features(_load_area(spark, given, given.output), given.output, given.lag)
    print("features:", latest_version(spark, f"{given.output}/features"))


def _run_train(spark: SparkSession, given: argparse.Namespace) -> None:
    learners = {name: LEARNERS[name] for name in given.models}
    settings = TrainingSettings(
        given.target, given.lag, given.folds, given.features, learners, given.patience
    )
    area = _load_area(spark, given, given.output)
    train(area, given.output, settings, resume=not given.afresh).leaderboard.show(
        truncate=False
    )


def _run_refit(spark: SparkSession, given: argparse.Namespace) -> None:
    previous_run = SavedRun.load(spark, given.run)
    area = _load_area(spark, given, given.run)
    features = build_feature_table(
        area.units, area.incidents, area.layer_points, previous_run.use_lag
    )
    changes = compare_run_risks(previous_run, refit(given.run, features))
    print("changes:", write_csv(changes, f"{given.run}/risk_changes"))


def _run_report(spark: SparkSession, given: argparse.Namespace) -> None:
    report = dashboard(
        spark, given.run, given.output, given.min_population, given.threshold
    )
    for name, value in (report.headline | report.folders).items():
        print(f"{name}: {value}")


def _run_explain(spark: SparkSession, given: argparse.Namespace) -> None:
    explanation = explain_run(spark, given.run, given.min_population, given.threshold)
    print("typical_risk:", explanation.typical_risk)
    for name, folder in explanation.write(given.output).items():
        print(f"{name}: {folder}")


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--run", required=True, help="folder of a finished run")
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument("--min-population", type=float, default=0)
    parser.add_argument("--threshold", type=float, help="default: the 0.8 quantile")


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    add_option = parser.add_argument_group("inputs").add_argument
    for dataset in ("incidents", "bars", "streetlights", "vacant-buildings"):
        add_option(f"--{dataset}", required=True, help="CSV, or a .parquet table")
    add_option("--units", required=True, help="boundary files, or a .parquet table")
    add_option(
        "--date-format",
        action="append",
        default=[],
        help="a further one, such as MM/dd/yyyy",
    )
    add_option(
        "--standard-dates",
        action="store_true",
        help="do not infer each file's date order",
    )
    add_option(
        "--coordinates",
        action="append",
        default=[],
        nargs=2,
        metavar=("LAT", "LON"),
        help="further names of the coordinate columns",
    )
    add_option(
        "--csv-crs",
        default=Conventions.csv_crs,
        help="the system of polygons in CSV files",
    )
    add_option(
        "--single-line",
        action="store_true",
        help="no field has a line break: saves a pass",
    )
    add_option(
        "--skip-bad-files",
        action="store_true",
        help="read each file by its own header, and list bad files instead of stopping",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arearisk")
    subparsers = parser.add_subparsers(required=True)

    features_parser = subparsers.add_parser("features", help="write the feature table")
    features_parser.set_defaults(job=_features)
    _add_input_options(features_parser)
    features_parser.add_argument("--output", required=True, help="folder for the table")
    features_parser.add_argument(
        "--lag", action="store_true", help="add the mean lagged monthly count"
    )

    train_parser = subparsers.add_parser(
        "train", help="compare the models and save the best"
    )
    train_parser.set_defaults(job=_run_train)
    _add_input_options(train_parser)
    train_parser.add_argument("--output", required=True, help="folder for the run")
    train_parser.add_argument(
        "--target", choices=TARGETS, default=TrainingSettings.target
    )
    train_parser.add_argument(
        "--lag", action="store_true", help="use the mean lagged monthly count"
    )
    train_parser.add_argument("--folds", type=int, default=TrainingSettings.folds)
    train_parser.add_argument(
        "--features", nargs="+", choices=FEATURES, default=FEATURES
    )
    train_parser.add_argument(
        "--models", nargs="+", choices=list(LEARNERS), default=list(LEARNERS)
    )
    train_parser.add_argument(
        "--patience", type=int, help="end boosting after so many idle trees"
    )
    train_parser.add_argument(
        "--afresh", action="store_true", help="do not resume a stopped run"
    )

    refit_parser = subparsers.add_parser(
        "refit", help="fit a saved run's model again on corrected inputs"
    )
    refit_parser.set_defaults(job=_run_refit)
    _add_input_options(refit_parser)
    refit_parser.add_argument(
        "--run", required=True, help="folder of the run to replace"
    )

    report_parser = subparsers.add_parser(
        "report", help="score and flag the units of a saved run"
    )
    report_parser.set_defaults(job=_run_report)
    _add_report_options(report_parser)

    explain_parser = subparsers.add_parser(
        "explain", help="say which features give each unit its risk"
    )
    explain_parser.set_defaults(job=_run_explain)
    _add_report_options(explain_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    args.job(SparkSession.getActiveSession() or build_session(), args)


if __name__ == "__main__":
    main()
