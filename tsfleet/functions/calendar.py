"""Calendar expressions: valid dates from parts, period keys, weekday labels, buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sortable weekday labels, Monday first (Spanish day names, numbered so they sort).
WEEKDAY_LABELS = [
    "01. Lunes",
    "02. Martes",
    "03. Miércoles",
    "04. Jueves",
    "05. Viernes",
    "06. Sábado",
    "07. Domingo",
]

# Day-of-month buckets; the last bucket also holds day 31.
DAY_BUCKETS = ["1-5", "6-10", "11-15", "16-20", "21-25", "26-31"]


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month.isin(4, 6, 9, 11), F.lit(30))
        .when(month == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
        .otherwise(F.lit(31))
    )


def valid_date_parts(year, month, day) -> Column:
    """True when the parts form a real Gregorian date (pure arithmetic, never raises)."""
    y, m, d = _c(year), _c(month), _c(day)
    return (
        y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= days_in_month(y, m))
    )


def date_from_parts(year, month, day) -> Column:
    """The date of the parts, NULL when they do not form a real date."""
    y, m, d = _c(year), _c(month), _c(day)
    return F.when(valid_date_parts(y, m, d), F.make_date(y, m, d))


def day_month_year_text(year, month, day) -> Column:
    """'dd/MM/yyyy' text from numeric parts, day and month zero-padded."""
    y, m, d = _c(year), _c(month), _c(day)
    return F.concat_ws(
        "/",
        F.lpad(d.cast("string"), 2, "0"),
        F.lpad(m.cast("string"), 2, "0"),
        y.cast("string"),
    )


def parse_day_month_year(text: Column) -> Column:
    """Parse 'dd/MM/yyyy'; NULL when the text is not a real date."""
    return F.try_to_date(text, "dd/MM/yyyy")


def iso_year(d) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _c(d)).cast("int")


def iso_week(d) -> Column:
    return F.weekofyear(_c(d))


def iso_week_end(d) -> Column:
    """The Sunday that closes the ISO week of ``d``."""
    dc = _c(d)
    return F.date_add(dc, 6 - F.weekday(dc))


def week_label_monday(d) -> Column:
    """Label of a Tuesday-to-Monday bin: the Monday on or after ``d``."""
    return F.next_day(F.date_sub(_c(d), 1), "MON")


def year_month_key(d, sep: str = "-") -> Column:
    """'yyyy-MM' (or 'yyyyMM' with ``sep=''``)."""
    return F.date_format(_c(d), f"yyyy{sep}MM")


def year_week_key(d) -> Column:
    """ISO week-numbering year followed by the two-digit ISO week, e.g. '200953'."""
    return F.format_string("%04d%02d", iso_year(d), iso_week(d))


def day_bucket(d) -> Column:
    dom = F.dayofmonth(_c(d))
    return (
        F.when(dom <= 5, F.lit(DAY_BUCKETS[0]))
        .when(dom <= 10, F.lit(DAY_BUCKETS[1]))
        .when(dom <= 15, F.lit(DAY_BUCKETS[2]))
        .when(dom <= 20, F.lit(DAY_BUCKETS[3]))
        .when(dom <= 25, F.lit(DAY_BUCKETS[4]))
        .otherwise(F.lit(DAY_BUCKETS[5]))
    )


def weekday_label(d) -> Column:
    """Monday '01. Lunes' to Sunday '07. Domingo'."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.weekday(_c(d)) + 1)


def sunday_ending_week(year, week) -> Column:
    """The Sunday that ends week ``week`` of ``year``, week 1 starting on the year's first Monday."""
    jan1 = F.make_date(_c(year), F.lit(1), F.lit(1))
    first_monday = F.next_day(F.date_sub(jan1, 1), "MON")
    return F.date_add(first_monday, _c(week) * 7 - 1)
