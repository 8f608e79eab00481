"""Dates typed by hand in mixed formats, and calendar differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]

# Accepted shapes: (pattern, group of year, month, day, whether the month is a name,
# whether the year has two digits meaning 20YY).
_SHAPES = [
    (r"^([A-Za-z]+) (\d{1,2}), (\d{4})$", 3, 1, 2, True, False),   # Month D, YYYY
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2, False, False),    # M/D/YYYY
    (r"^(\d{1,2}) ([A-Za-z]+) (\d{4})$", 3, 2, 1, True, False),   # D Month YYYY
    (r"^(\d{1,2})\.(\d{1,2})\.(\d{2})$", 3, 2, 1, False, True),   # D.M.YY
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3, False, False),    # YYYY-M-D
]


def _month_number(name: Column) -> Column:
    lowered = F.lower(name)
    expr = F.lit(None).cast("int")
    for i, m in enumerate(MONTHS, start=1):
        expr = F.when(lowered == m, F.lit(i)).otherwise(expr)
    return expr


def parse_mixed_date(col: Column | str) -> Column:
    """Read a trimmed date string by its shape; anything else or an impossible date is null."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    result = F.lit(None).cast("date")
    for pattern, gy, gm, gd, named, short_year in reversed(_SHAPES):
        year = F.regexp_extract(text, pattern, gy).try_cast("int")
        if short_year:
            year = year + F.lit(2000)
        month_text = F.regexp_extract(text, pattern, gm)
        month = _month_number(month_text) if named else month_text.try_cast("int")
        day = F.regexp_extract(text, pattern, gd).try_cast("int")
        iso = F.format_string("%04d-%02d-%02d", year, month, day)
        parsed = F.try_to_date(iso, "yyyy-MM-dd")
        result = F.when(text.rlike(pattern), parsed).otherwise(result)
    return result


# How a date may be typed: field order, pattern in lower case, and the groups of year, month and day.
# In the patterns, MONTH stands for a month's name or a short form of it.
_SPELLINGS = [
    ("mdy", r"MONTH (\d{1,2}),? (\d{4})", 3, 1, 2),
    ("mdy", r"(\d{1,2})/(\d{1,2})/(\d{4})", 3, 1, 2),
    ("dmy", r"(\d{1,2}) MONTH (\d{4})", 3, 2, 1),
    ("dmy", r"(\d{1,2})\.(\d{1,2})\.(\d{2})", 3, 2, 1),
    ("ymd", r"(\d{4})-(\d{1,2})-(\d{1,2})", 1, 2, 3),
]


def parse_typed_date(col: Column | str) -> Column:
    """A struct (date, field_order) of a date typed in any usual spelling, both null if it is none.

    Case and white space around the date do not matter. A month is its English name, the first three
    letters or ``Sept``; a short form may end in a full stop. A year of two digits is 20YY.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    short = [m[:3] for m in MONTHS]
    month_name = rf"({'|'.join(MONTHS)}|(?:{'|'.join([*short, 'sept'])})\.?)"
    date, order = F.lit(None).cast("date"), F.lit(None).cast("string")
    for name, spelling, year, month, day in _SPELLINGS:
        pattern = f"^{spelling.replace('MONTH', month_name)}$"
        parts = {field: F.regexp_extract(text, pattern, group)
                 for field, group in (("year", year), ("month", month), ("day", day))}
        number = F.coalesce(parts["month"].try_cast("int"), F.array_position(
            F.array(*[F.lit(m) for m in short]), F.substring(parts["month"], 1, 3)))
        years = parts["year"].try_cast("int") + F.when(F.length(parts["year"]) == 2, 2000).otherwise(0)
        found = F.when(text.rlike(pattern), F.try_to_date(
            F.format_string("%04d-%02d-%02d", years, number.cast("int"), parts["day"].try_cast("int")), "yyyy-MM-dd"))
        date, order = F.coalesce(date, found), F.coalesce(order, F.when(found.isNotNull(), name))
    return F.struct(date.alias("date"), order.alias("field_order"))


def whole_years(start: Column, as_of: Column) -> Column:
    """Completed calendar years from ``start`` to ``as_of``; 29 February counts on 28 February."""
    k = F.year(as_of) - F.year(start)
    return F.when(F.add_months(start, k * 12) > as_of, k - 1).otherwise(k)


def fractional_years(start: Column, as_of: Column) -> Column:
    """Whole years plus the elapsed share of the current anniversary year."""
    k = whole_years(start, as_of)
    last = F.add_months(start, k * 12)
    nxt = F.add_months(start, (k + 1) * 12)
    return k + F.datediff(as_of, last) / F.datediff(nxt, last)
