"""Cases that once gave wrong or missing rows: changed inputs, separators in text, long quiet spells, odd CSV text."""

from __future__ import annotations

import pandas as pd
import pytest

from anomspark.operators.timeseries import ew_moments
from anomspark.sources.access_log import parse_access_lines


def test_log_text_may_hold_control_characters(spark):
    # A made-up line with the characters that the parser uses itself.
    line = '10.0.0.1 - - [16/Apr/2019:19:34:42 +0000] "GET /a\x01b\x02ac HTTP/1.1" 200 5 "-" "x\x01\x02b"'
    events, bad = parse_access_lines(spark.createDataFrame([(1, line)], "line_id long, line string"))
    row = events.first()
    assert bad.count() == 0
    assert (row["request"], row["request_agent"]) == ("GET /a\x01b\x02ac HTTP/1.1", "x\x01\x02b")


def test_bands_remember_values_from_before_a_long_quiet_spell(spark):
    values = [3.0, 0.0, 7.0] + [0.0] * 1500
    series = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "user long, day int, n double")
    got = ew_moments(series, ["user"], "day", "n", 30).orderBy("day").toPandas().iloc[:, -2:]
    want = pd.Series(values).ewm(span=30)
    for day in (2, 100, 700, 1400, 1502):
        assert got.iloc[day, 0] == pytest.approx(want.mean()[day], rel=1e-6)
        assert got.iloc[day, 1] == pytest.approx(want.std()[day], rel=1e-4) and got.iloc[day, 1] > 0
