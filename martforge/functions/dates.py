"""Calendar expressions: day of a timestamp, date parts, month names and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December. Spelled out so the result does not
# depend on the JVM or session locale.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Width of the padded long month name ("September" is the longest).
MONTH_NAME_WIDTH = 9


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """The date of a timestamp, time of day dropped."""
    return F.to_date(col_of(ts))


def day_num(d: Column | str) -> Column:
    return F.dayofmonth(col_of(d))


def month_num(d: Column | str) -> Column:
    return F.month(col_of(d))


def year_num(d: Column | str) -> Column:
    return F.year(col_of(d))


def month_name_long(d: Column | str) -> Column:
    """English month name, capital first, right-padded with blanks to 9 characters."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    month = F.month(col_of(d))
    return F.when(month.isNotNull(), F.rpad(F.element_at(names, month), MONTH_NAME_WIDTH, " "))


def month_name_short(d: Column | str) -> Column:
    """The first three letters of the long month name, blanks removed ('May', 'Sep')."""
    return F.substring(F.trim(month_name_long(d)), 1, 3)


def date_key(d: Column | str) -> Column:
    """Stable integer key YYYYMMDD of a date: it sorts like the date and never changes."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
