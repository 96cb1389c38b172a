"""Quarter and year from archive names and ledger dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sinistral.constants import ARCHIVE_NAME_PATTERN, PERIOD_IN_NAME_PATTERN

# An archive of one of the four quarters of a year.
QUARTER_ARCHIVE = r"^[1-4]T\d{4}\.zip$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_archive_name(name: Column | str) -> Column:
    """True for a quarterly archive name ``<d>T<yyyy>.zip``."""
    return F.coalesce(_col(name).rlike(ARCHIVE_NAME_PATTERN), F.lit(False))


def archive_period(name: Column | str, default_year: Column | None = None) -> tuple[Column, Column]:
    """(quarter, year) from the first ``<d>T<yyyy>`` in a name.

    Quarter 0 becomes null; 5 to 9 stay.  Without a match the quarter is null
    and the year is ``default_year`` (null when not given).
    """
    n = _col(name)
    found = F.regexp_extract(n, PERIOD_IN_NAME_PATTERN, 0) != ""
    quarter = F.when(found, F.regexp_extract(n, PERIOD_IN_NAME_PATTERN, 1).try_cast("int"))
    quarter = F.when(quarter != 0, quarter)
    year = F.when(found, F.regexp_extract(n, PERIOD_IN_NAME_PATTERN, 2).try_cast("int"))
    if default_year is not None:
        year = F.coalesce(year, default_year)
    return quarter, year


def parse_ledger_date(text: Column | str) -> Column:
    """A ledger date written ``yyyy-mm-dd`` or ``dd/mm/yyyy``; other forms give null."""
    t = _col(text)
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    br = F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_timestamp(t, F.lit("dd/MM/yyyy")))
    return F.to_date(F.coalesce(iso, br))


def date_quarter(date: Column) -> tuple[Column, Column]:
    """(quarter, year) of a date column."""
    return F.quarter(date), F.year(date)
