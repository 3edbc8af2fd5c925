"""Calendar conventions and the in-memory stream preview."""

from __future__ import annotations

import datetime as dt
import os

from stockpulse.operators.calendar import date_dimension


def test_calendar_weekdays_and_range(spark):
    rows = {r["date_key"]: r for r in date_dimension(spark, "2024-01-01", 365).collect()}
    assert len(rows) == 365 and max(rows) == dt.date(2024, 12, 30)
    monday = rows[dt.date(2024, 1, 1)]
    assert (monday["day_of_week"], monday["is_weekend"], monday["quarter"]) == (1, 0, 1)
    sunday = rows[dt.date(2024, 1, 7)]
    assert (sunday["day_of_week"], sunday["is_weekend"], sunday["is_holiday"]) == (7, 1, 0)
