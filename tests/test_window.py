"""Tests for the reporting window and month arithmetic."""

from datetime import date

import pytest

from millrace.window import ReportingWindow, month_end, shift_month


def test_window_bounds_expand_to_full_months():
    window = ReportingWindow(date(2023, 12, 31), date(2024, 2, 10))
    assert window.months == [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)]
    assert window.last_day == date(2024, 2, 29)


def test_parse_and_str_round_trip():
    assert str(ReportingWindow.parse("2023-01:2024-12")) == "2023-01:2024-12"


@pytest.mark.parametrize("text", ["2024-02:2024-01", "2024-13:2025-01", "2024-01"])
def test_parse_rejects_invalid_windows(text):
    with pytest.raises(ValueError):
        ReportingWindow.parse(text)


def test_month_arithmetic_handles_year_boundaries():
    assert shift_month(date(2024, 1, 31), -13) == date(2022, 12, 1)
    assert month_end(date(2023, 12, 1)) == date(2023, 12, 31)
