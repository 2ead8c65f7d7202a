"""Run the batch jobs from a shell or through spark-submit. Tables are Parquet unless their name ends in .csv."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from homeworth.features.config import FeatureConfig, ranks_from_code_book
from homeworth.features.parameters import FeatureParameters
from homeworth.models.boosting import DEEP, MEDIUM, WEIGHTED, BoostingSettings
from homeworth.models.lp_tree import TreeSettings
from homeworth.operators.correlation import METHODS
from homeworth.plans import analysis, ensembles, ingestion, preparation, retraining
from homeworth.plans.reports import Report
from homeworth.plans.valuation import ValuationChain
from homeworth.schema import NUMERIC_COLUMNS
from homeworth.session import build_session
from homeworth.sources.deliveries import read_lines
from homeworth.sources.tables import read_header_mapping, read_table, standard_name

_SPLIT_OPTIONS = ("id_col", "target_col", "test_share", "calibration_share", "seed")
_TREE_OPTIONS = ("loss_power", "fits", "max_depth", "min_leaf_rows")
_BOOSTING_OPTIONS = ("max_rounds", "max_thresholds", "lanes", "feature_share")
_FEATURE_OPTIONS = (
    "id_col",
    "target_col",
    "min_level_count",
    "other_label",
    "keep_unused_other",
    "max_fitted_values",
)

_OPTIONS = {
    "train": {"required": True, "help": "raw table of sold houses"},
    "test": {"required": True, "help": "raw table of houses to value"},
    "table": {"required": True, "help": "input table"},
    "files": {
        "required": True,
        "help": "folder of delivered CSV files, each with a number in its name",
    },
    "model": {"required": True, "help": "the model folder that the gated job wrote"},
    "parameters": {
        "required": True,
        "help": "the parameters folder that the prepare job wrote",
    },
    "prepared_by": {
        "help": "the parameters folder behind the table, to be saved with the model"
    },
    "predict": {"help": "prepared table to value; no test fold is then held out"},
    "pred_out": {"help": "new path for the prediction file"},
    "code_book": {"help": "table of ordinal ranks, instead of the standard scales"},
    "other_label": {"help": "name of the flag that rare and unseen levels share"},
    "keep_unused_other": {
        "action": argparse.BooleanOptionalAction,
        "help": "write that flag even if no house has it",
    },
    "file_format": {"choices": ("parquet", "csv")},
    "method": {"choices": METHODS},
    "columns": {
        "nargs": "+",
        "type": standard_name,
        "help": "only these columns, instead of all",
    },
    **{
        name: {"type": standard_name}
        for name in ("id_col", "target_col", "price_col", "label_col")
    },
    **{
        name: {"type": float}
        for name in ("test_share", "calibration_share", "loss_power", "feature_share")
    },
    **{
        name: {"type": int}
        for name in (
            "seed",
            "fits",
            "max_depth",
            "min_leaf_rows",
            "min_level_count",
            "lanes",
        )
    },
    **{
        name: {"type": int}
        for name in (
            "max_rounds",
            "max_thresholds",
            "max_fitted_values",
            "max_features",
        )
    },
}


@dataclass(frozen=True)
class Inputs:
    """Reads a job's input tables with a shared Spark session and read options."""

    spark: SparkSession
    multi_line: bool

    def table(self, path: str, as_text: Collection[str] = ()) -> DataFrame:
        return read_table(self.spark, path, as_text, multi_line=self.multi_line)

    def houses(self, path: str, numeric_columns: Collection[str] = ()) -> DataFrame:
        return preparation.read_houses(
            self.spark, path, numeric_columns, self.multi_line
        )

    def prediction_file(
        self, path: str | None, header_source_path: str
    ) -> ensembles.PredictionFile:
        return ensembles.PredictionFile(
            path, read_header_mapping(self.spark, header_source_path)
        )


def _pop_options(options: dict, names: Sequence[str]) -> dict:
    return {name: options.pop(name) for name in names if name in options}


def _pop_feature_config(inputs: Inputs, options: dict) -> FeatureConfig:
    config = FeatureConfig(**_pop_options(options, _FEATURE_OPTIONS))
    if "code_book" not in options:
        return config
    code_book = inputs.table(options.pop("code_book"), as_text=["code"])
    return replace(
        config,
        ordinal_ranks=ranks_from_code_book(
            code_book, max_fitted_values=config.max_fitted_values
        ),
    )


def _pop_boosting_settings(
    options: dict, **models: BoostingSettings
) -> dict[str, BoostingSettings]:
    overrides = _pop_options(options, _BOOSTING_OPTIONS)
    return {name: replace(settings, **overrides) for name, settings in models.items()}


def ingest(inputs: Inputs, out: str, files: str) -> Report:
    """Load delivered CSV files into a typed table, setting bad files and lines aside."""
    result = ingestion.ingest_deliveries(read_lines(inputs.spark, files), out)
    return {
        "accepted": result.accepted.count(),
        "quarantined": result.quarantined.count(),
    }


def prepare(inputs: Inputs, out: str, train: str, test: str, **options) -> Report:
    """Fit the preparation parameters and write two aligned feature tables."""
    options |= {
        "config": _pop_feature_config(inputs, options),
        "multi_line": inputs.multi_line,
    }
    return preparation.prepare_tables(inputs.spark, train, test, out, **options).report


def apply(inputs: Inputs, out: str, table: str, parameters: str, **options) -> Report:
    """Prepare further houses with saved parameters."""
    return preparation.prepare_with_saved_parameters(
        inputs.houses(table), parameters, out, **options
    ).report


def correlate(inputs: Inputs, out: str, table: str, **options) -> Report:
    """Rank a table's columns by their correlation with the price."""
    return {
        "summary": analysis.write_correlation_report(
            inputs.table(table), out, **options
        ).summary_path
    }


def chart(inputs: Inputs, out: str, table: str, **options) -> Report:
    """Write the data of each column's scatter chart against the price."""
    layers = analysis.write_chart_data(inputs.table(table), out, **options)
    return {name: layer.count() for name, layer in layers.items()}


def project(inputs: Inputs, out: str, table: str, **options) -> Report:
    """Project a table onto three principal components."""
    return analysis.write_projection(inputs.table(table), out, **options).report


def stacked(
    inputs: Inputs, out: str, table: str, predict: str | None = None, **options
) -> Report:
    """Train two boosted models and their stacker; measure them, or value another table."""
    options |= _pop_boosting_settings(options, weighted=WEIGHTED, plain=DEEP)
    if predict is None:
        if "pred_out" in options:
            raise ValueError("--pred-out needs --predict")
        return ensembles.evaluate_stacked_ensemble(
            inputs.table(table), out, **options
        ).report
    if "test_share" in options:
        raise ValueError(
            "--test-share does not go with --predict, which holds out no test fold"
        )
    options["file"] = inputs.prediction_file(options.pop("pred_out", None), table)
    return ensembles.predict_with_stacked_ensemble(
        inputs.table(table), inputs.table(predict), out, **options
    ).report


def gated(
    inputs: Inputs, out: str, table: str, prepared_by: str | None = None, **options
) -> Report:
    """Train, measure and save the gated blend of a tree and a boosted model."""
    options |= {
        "tree": TreeSettings(**_pop_options(options, _TREE_OPTIONS))
    } | _pop_boosting_settings(options, boosting=MEDIUM)
    parameters = (
        FeatureParameters.load(inputs.spark, prepared_by) if prepared_by else None
    )
    return ensembles.evaluate_gated_ensemble(
        inputs.table(table), out, parameters=parameters, **options
    ).report


def score(
    inputs: Inputs, out: str, table: str, model: str, pred_out: str | None = None
) -> Report:
    """Value raw houses with a saved gated ensemble."""
    pred_file = inputs.prediction_file(pred_out, table)
    return {
        "valued": ensembles.score_with_saved_ensemble(
            inputs.houses(table), model, out, pred_file
        ).count()
    }


def retrain(
    inputs: Inputs, out: str, train: str, files: str, model: str, **options
) -> Report:
    """Merge delivered sales, train a new gated ensemble and compare it with a saved one."""
    tables = inputs.houses(train, NUMERIC_COLUMNS), read_lines(inputs.spark, files)
    boosting = _pop_boosting_settings(options, boosting=MEDIUM)
    return retraining.retrain(
        *tables, model, out, _pop_feature_config(inputs, options), **boosting
    ).report


def chain(
    inputs: Inputs,
    out: str,
    train: str,
    test: str,
    pred_out: str | None = None,
    **options,
) -> Report:
    """Go from raw tables to predictions; run it again with the same --out to resume."""
    config = _pop_feature_config(inputs, options)
    models = _pop_boosting_settings(options, weighted=WEIGHTED, plain=DEEP)
    pipeline = ValuationChain(
        inputs.spark, train, test, out, config, multi_line=inputs.multi_line, **models
    )
    return (
        pipeline.deliver(inputs.prediction_file(pred_out, train))
        if pred_out
        else pipeline.run()
    )


_JOBS: dict[Callable[..., Report], Sequence[str]] = {
    ingest: ("files",),
    prepare: ("train", "test", "code_book", "file_format", *_FEATURE_OPTIONS),
    apply: ("table", "parameters", "file_format"),
    correlate: ("table", "price_col", "method", "columns"),
    chart: ("table", "price_col", "id_col", "columns"),
    project: ("table", "label_col", "id_col", "max_features"),
    stacked: ("table", "predict", "pred_out", *_SPLIT_OPTIONS, *_BOOSTING_OPTIONS),
    gated: (
        "table",
        "prepared_by",
        *_SPLIT_OPTIONS,
        *_TREE_OPTIONS,
        *_BOOSTING_OPTIONS,
    ),
    score: ("table", "model", "pred_out"),
    retrain: (
        "train",
        "files",
        "model",
        "code_book",
        "min_level_count",
        "max_fitted_values",
        *_BOOSTING_OPTIONS,
    ),
    chain: (
        "train",
        "test",
        "code_book",
        "pred_out",
        *_FEATURE_OPTIONS,
        *_BOOSTING_OPTIONS,
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Omitted options are suppressed, so each default is defined only by its job."""
    parser = argparse.ArgumentParser(prog="homeworth", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, option_names in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__,
            help=job.__doc__,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--out", required=True, help="new folder for the outputs"
        )
        subparser.add_argument(
            "--multi-line", action="store_true", help="CSV cells may hold line breaks"
        )
        for name in option_names:
            subparser.add_argument("--" + name.replace("_", "-"), **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, log its progress and print its report as JSON."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("homeworth.models").setLevel(logging.INFO)
    job = options.pop("job")
    inputs = Inputs(build_session(), options.pop("multi_line", False))
    print(json.dumps(job(inputs, **options), indent=2, ensure_ascii=False))
