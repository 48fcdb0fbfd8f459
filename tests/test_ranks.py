"""Exact percentiles by counting digits."""

from __future__ import annotations

import random

import pytest

from quotelake.operators.ranks import exact_percentiles


@pytest.mark.parametrize("step", [16, 8])
def test_percentiles_of_uneven_groups(spark, step):
    random.seed(1)
    groups = {"one": [7], "ties": [3] * 50 + [4] * 50, "signs": [-2**63, 2**63 - 1, 0, -1, 1], "none": [None],
              "large": [random.randint(-10**9, 10**15) for _ in range(3000)] + [None] * 5}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    found = {r.k: tuple(r)[1:] for r in exact_percentiles(rows, ["k"], "v", {"low": 1, "half": 50, "most": 99, "all": 100},
                                                          step).collect()}
    expected = {}
    for k, values in groups.items():
        values = sorted(v for v in values if v is not None)
        if values:
            expected[k] = (len(values), *(values[-(-len(values) * p // 100) - 1] for p in (1, 50, 99, 100)))
    assert found == expected
