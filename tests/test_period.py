from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wattshed.period import Period, month_after, month_end


@pytest.mark.parametrize("to_date", [date(2022, 7, 1), date(2022, 6, 30)])
def test_period_end_must_be_after_start(to_date):
    with pytest.raises(ValueError, match="must be before"):
        Period(date(2022, 7, 1), to_date)


def test_months_rejects_mid_month_start():
    with pytest.raises(ValueError, match="first day of a month"):
        Period(date(2022, 7, 15), date(2023, 6, 30)).months()


def test_partial_last_month_extends_to_month_end():
    period = Period(date(2023, 12, 1), date(2024, 2, 1))
    assert period.months() == [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)]
    assert period.whole_months().to_date == date(2024, 2, 29)
    assert period.year_before() == Period(date(2022, 12, 1), date(2023, 2, 28))
    assert period.stamp == "20231201_20240201"


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(1, 400))
def test_months_cover_period_exactly(day, num_months):
    period = Period.of_months(month_after(day), num_months)
    assert len(period.months()) == num_months
    assert (
        sum(month_end(month).day for month in period.months())
        == (period.to_date - period.from_date).days + 1
    )
