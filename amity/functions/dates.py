"""Birth-date parsing and age in completed years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# month/day/year with one or two digits for month and day and four for the year.
DATE_TEXT = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_birth_date(text) -> Column:
    """Month/day/four-digit-year text (spaces around ignored) as a date.

    Null for any other form and for days that do not exist (2/30, 13/5).
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "M/d/yyyy"))


def _date_lit(as_of) -> Column:
    if isinstance(as_of, (dt.date, str)):
        return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)
    return _col(as_of)


def age_years(birth, as_of) -> Column:
    """Completed years from ``birth`` to ``as_of``, rising on the birthday.

    Compares month and day directly, so a 29 February birth turns a year older
    on 1 March in common years.  Null when the birth date is null or later
    than ``as_of``.
    """
    b, a = _col(birth), _date_lit(as_of)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    years = F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return F.when(b.isNotNull() & (b <= a), years.cast("int"))
