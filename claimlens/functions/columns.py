"""Column expressions shared by the jobs.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def month_start(day: str | Column) -> Column:
    """First day of the calendar month of a date (NULL stays NULL)."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


def sorted_joined(values: Column, sep: str = ",") -> Column:
    """Sort an array of strings and join it; an empty array gives NULL."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def distinct_joined(col: str | Column, sep: str = ",") -> Column:
    """Aggregate: the distinct non-NULL values, sorted and joined, NULL if none."""
    col = F.col(col) if isinstance(col, str) else col
    return sorted_joined(F.collect_set(col), sep)


def not_equal_to_any(value: str, *cols: str) -> Column:
    """True when ``value`` appears in none of the nullable columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.col(c).eqNullSafe(F.lit(value))
    return cond


def fill_template(template: str, **columns: Column) -> Column:
    """Render a ``{name}`` template with column values using ``format_string``."""
    names = list(columns)
    pattern = re.compile(r"\{(" + "|".join(map(re.escape, names)) + r")\}")
    java = pattern.sub(lambda m: f"%{names.index(m.group(1)) + 1}$s",
                       template.replace("%", "%%"))
    return F.format_string(java, *[columns[n] for n in names])
