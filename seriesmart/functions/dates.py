"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
# Day first, day and month of one or two digits, four-digit year: 2/1/2024 or 02/01/2024.
DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

# Full month names, January first, as the date dimension shows them.
MONTH_NAMES = {
    "en": ["January", "February", "March", "April", "May", "June", "July",
           "August", "September", "October", "November", "December"],
    "pt": ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
           "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"],
}


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null unless it is a real calendar date written that way."""
    parsed = text.try_cast("date")   # parsing by a pattern takes longer
    return F.when(text.rlike(ISO_DATE) & (F.year(parsed) >= 1), parsed)


def parse_day_first_date(text: Column) -> Column:
    """``d/M/yyyy`` text (after trimming spaces) as a date; null unless a real date."""
    t = F.trim(text)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(t, DAY_FIRST_DATE, 3),
        F.lpad(F.regexp_extract(t, DAY_FIRST_DATE, 2), 2, "0"),
        F.lpad(F.regexp_extract(t, DAY_FIRST_DATE, 1), 2, "0"),
    )
    return F.when(t.rlike(DAY_FIRST_DATE), parse_iso_date(iso))


def format_day_first(d: Column) -> Column:
    """A date as ``dd/MM/yyyy``, the form request URLs take."""
    return F.date_format(d, "dd/MM/yyyy")


def day_of_week(d: Column) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def month_name(d: Column, language: str = "en") -> Column:
    """Full month name in the given language ('en' or 'pt')."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES[language]])
    return F.element_at(names, F.month(d))


def year_month(d: Column) -> Column:
    """Month key ``YYYY-MM``."""
    return F.date_format(d, "yyyy-MM")


def calendar_columns(d: Column, language: str = "en") -> list[Column]:
    """The date dimension's attributes of a date, in dimension order."""
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        day_of_week(d).alias("day_of_week"),
        month_name(d, language).alias("month_name"),
        year_month(d).alias("year_month"),
    ]
