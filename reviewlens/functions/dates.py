"""Date expressions for the ``yyyy-MM-dd`` strings stored in the entity tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(c: Column | str) -> Column:
    """The date of a strict ``yyyy-MM-dd`` string, or null when it is not a real date.

    The shape is checked by pattern first, so ``2015-2-30`` or ``2015-02-30`` are
    both rejected (the second by the calendar check of ``try_to_date``).
    """
    s = _col(c)
    shaped = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(s, "yyyy-MM-dd"))


def month_of(c: Column | str) -> Column:
    """``yyyy-MM`` of a valid ``yyyy-MM-dd`` string, else null."""
    return F.date_format(valid_date(c), "yyyy-MM")


def month_start(month: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month as a date."""
    return F.to_date(F.concat(_col(month), F.lit("-01")), "yyyy-MM-dd")


def month_index(month: Column | str) -> Column:
    """Months since year 0 of a ``yyyy-MM`` string, for range windows over months."""
    m = _col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def shift_month(month: str, delta: int) -> str:
    """Shift a ``yyyy-MM`` literal by ``delta`` months (driver-side parameter helper)."""
    y, m = int(month[:4]), int(month[5:7])
    idx = y * 12 + (m - 1) + delta
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def month_range(start: str, end: str) -> list[str]:
    """Inclusive list of ``yyyy-MM`` literals from ``start`` to ``end``."""
    out, cur = [], start
    while cur <= end:
        out.append(cur)
        cur = shift_month(cur, 1)
    return out
