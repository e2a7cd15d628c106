"""Planning: windows, pages, rotation, completeness boundary, batches, rounding."""

import datetime as dt
import math

import pytest

from airledger.functions.geo import float_text, round_binary
from airledger.schemas import JOB_RUNS, READINGS_LOOSE


def _runs(spark, rows):
    return spark.createDataFrame([(i, kind, ts, month, None) for i, (kind, ts, month) in enumerate(rows)], JOB_RUNS)


def test_rounding_on_binary_value(spark):
    values = [39.099995, 39.099996, -76.717305, 0.000015, 40.30125, 39.09999566357566]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_binary("x")).collect()]
    assert got == [round(v, 5) for v in values]
    text = [r[0] for r in df.select(float_text("x")).collect()]
    assert text == [repr(v) for v in values]
