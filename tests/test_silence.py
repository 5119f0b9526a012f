"""Silence alerts of a delivery stream, also when it is stopped and started again."""

import os
import random
from datetime import timedelta

from meterflow import schema
from meterflow.streaming import silence
from tests.helpers import readings_df, rows_of, ts

DAY = timedelta(hours=24)


def test_regular_appliances_report_on_half_of_the_days(spark):
    rows = [(k, name, 1, f"2024-02-{d:02} 10:00:00") for k, (name, days) in enumerate(
        [("often", range(2, 16)), ("rarely", range(2, 15)), ("before", range(1, 15)), ("last", [29])]) for d in days]
    assert rows_of(silence.regular_appliances(readings_df(spark, rows))) == [("often", ts("2024-02-15 10:00:00"))]
