"""Tests for feature contributions, defined by scoring the model over every feature permutation."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from arearisk.__main__ import main
from arearisk.models.boosting import fit_boosted_trees
from arearisk.models.forest import fit_forest
from arearisk.models.risk_model import REGRESSION_LEARNERS, RiskModel
from arearisk.plans.saved_run import SavedRun
from arearisk.queries import fits_sql, reports
from arearisk.queries.common import save_linear_run
from arearisk.schema import FEATURES
from tests.support import (
    as_pandas,
    assert_same_rows,
    make_design,
    run_duckdb_query,
    to_sorted_tuples,
)

INPUTS = ["a", "b", "c", "few", "never"]
SMALL_MODELS = {
    **REGRESSION_LEARNERS,
    "whole_trees": partial(fit_forest, trees=3),
    "branches": partial(fit_forest, trees=3, branch_samples=40),
    "gbt": partial(fit_boosted_trees, trees=6, depth=5, learning_rate=0.3, bins=32),
}


@pytest.fixture(scope="module")
def samples():
    """Interacting features, including one with nulls, one with low cardinality and one all null."""
    pdf = pd.DataFrame(
        np.random.default_rng(5).lognormal(0, 0.5, (200, 5)), columns=INPUTS
    )
    pdf = pdf.assign(few=pdf.few.round(), never=np.nan, fid=pdf.index)
    return pdf.assign(
        y=pdf.a * pdf.b / pdf.c + pdf.few, c=pdf.c.mask(pdf.index % 7 == 0)
    )


@pytest.fixture(scope="module")
def design(spark, samples):
    return make_design(spark, samples, INPUTS)


@pytest.fixture(scope="module", params=SMALL_MODELS)
def model(design, request):
    return RiskModel(
        request.param, design.preparation, SMALL_MODELS[request.param](design)
    )


def test_risk_reasons_match_sql_values_and_sum_to_prediction(spark, small_tables):
    actual = as_pandas(reports.risk_reasons(spark, small_tables))
    expected = run_duckdb_query(small_tables, fits_sql.VALUES_AND_MEDIANS)
    assert_same_rows(actual[list(expected)], expected, 1e-12)
    totals = actual.typical_risk + actual.groupby("fid").contribution.transform("sum")
    assert totals.tolist() == pytest.approx(actual.predicted_risk.tolist())
    assert set(actual.contribution[actual.value.isna()]) == {0}


def test_cli_explains_filtered_units(spark, small_tables, tmp_path, capsys):
    run_path = save_linear_run(spark, small_tables)
    main(
        [
            "explain",
            "--run",
            run_path,
            "--output",
            str(tmp_path),
            "--min-population",
            "1000",
        ]
    )
    output_paths = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()
    )
    num_selected = (
        SavedRun.load(spark, run_path).rows.where("population >= 1000").count()
    )
    for name, rows_per_feature in {
        "unit_reasons": num_selected,
        "feature_reasons": 1,
    }.items():
        assert spark.read.csv(
            output_paths[name], header=True
        ).count() == rows_per_feature * len(FEATURES)
