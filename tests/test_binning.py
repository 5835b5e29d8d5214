"""Tests for feature binning, checked against a binary search over the bin edges."""

import math
from bisect import bisect_right

from arearisk.models.binning import Coding, SplitEncoding


def test_binning_matches_bisect_without_higher_order_functions(spark, capsys):
    bin_starts = {0: [[-1.0, 0.0, 2.0], [5.0]], 2: [[0.5, 1.0], [-3.0, -2.0, 0.0, 7.0]]}
    coding = Coding(
        {
            split: SplitEncoding(starts, 1, 0, 0, 1)
            for split, starts in bin_starts.items()
        }
    )
    values = [-math.inf, -2.0, -0.0, 0.0, 0.7, 2.0, 9.0, math.inf, math.nan]
    rows = [([value, -value], split) for value in values for split in (0, 1, 2, None)]
    binned_df = coding.with_bins(
        spark.createDataFrame(rows, "features array<double>, split int")
    )
    actual = binned_df.collect()
    assert len(actual) == 2 * len(values)
    for split, features, bins in actual:
        pairs = zip(bin_starts[split], features, strict=True)
        assert bins == [bisect_right(edges[1:], value) for edges, value in pairs]
    binned_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_bin_edges_are_fitted_per_split_and_feature(spark):
    features_expr = "array(double(id % 4), double(10 * (id % 3))) AS features"
    train_df = spark.range(120).selectExpr(
        "int(id % 2) AS split", features_expr, "1D AS label"
    )
    bin_starts = {
        split: encoding.starts
        for split, encoding in Coding.fit(train_df, 8).splits.items()
    }
    assert bin_starts == {0: [[0, 2], [0, 10, 20]], 1: [[1, 3], [0, 10, 20]]}
