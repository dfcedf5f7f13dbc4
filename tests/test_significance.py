"""Differences between experiment cells, worked out by hand on made-up values."""

import math

from keystone.plans.significance import differences


def test_interval_by_hand(spark):
    values = [("e", "m", "control", x) for x in (1.0, 2.0, 3.0, None)] + [("e", "m", "test_1", x) for x in (4.0, 8.0)] + [("e", "m", "test_2", 5.0), ("f", "m", "test_1", None)]
    found = {(r.experiment, r.cell): tuple(r)[3:] for r in differences(spark.createDataFrame(values, "experiment string, metric string, cell string, value double")).collect()}
    error = math.sqrt(8 / 2 + 1 / 3)  # sample variances 8 and 1
    assert found["e", "test_1"][:5] == (2, 3, 6.0, 2.0, 4.0)
    assert all(math.isclose(a, b) for a, b in zip(found["e", "test_1"][5:], (error, 4 - 1.96 * error, 4 + 1.96 * error)))
    assert found["e", "test_2"] == (1, 3, 5.0, 2.0, 3.0, None, None, None)
    assert found["f", "test_1"] == (0, 0, None, None, None, None, None, None)
