"""Column expressions, all built from Spark's own functions so they stay in generated code.

Every function takes and returns ``Column`` objects; none of them triggers a job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelens import schemas

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(raw: ColumnOrName) -> Column:
    """Strip every outer double quote, then outer Unicode white space (tabs included).

    Inner characters stay: ``' "x"'`` cleans to ``'"x'``. NULL stays NULL.
    """
    no_quotes = F.regexp_replace(_col(raw), r'^"+|"+\z', "")
    return F.regexp_replace(no_quotes, r"(?U)^\s+|\s+\z", "")


def bare_id(raw: ColumnOrName) -> Column:
    """Strip outer double quotes and Unicode white space in whatever order they stand.

    An id that is NULL or leaves nothing is NULL. Case and inner characters stay.
    """
    return F.nullif(F.regexp_replace(_col(raw), r'(?U)^[\s"]+|[\s"]+\z', ""), F.lit(""))


def first_non_empty(*candidates: ColumnOrName) -> Column:
    """The first candidate that is neither NULL nor the empty string (outer spaces count)."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in candidates])


def activity_date(date: ColumnOrName = "date") -> Column:
    """The activity feed's ``MM-dd-yyyy`` date string as a date; NULL when missing or invalid."""
    return F.try_to_date(_col(date), schemas.DATE_FORMATS[schemas.ACTIVITY_FEED])


def credit_date(date: ColumnOrName = "date") -> Column:
    """The credit feed's ``yyyy-MM-dd`` date string as a date; NULL when missing or invalid."""
    return F.try_to_date(_col(date), schemas.DATE_FORMATS[schemas.CREDIT_FEED])


def year_month(day: Column) -> Column:
    """``yyyy-MM`` of a date, such as ``2026-02``."""
    return F.date_format(day, "yyyy-MM")


def day_of_week(day: Column) -> Column:
    """Full English weekday name of a date, such as ``Tuesday``."""
    return F.date_format(day, "EEEE")


def total_ai_lines(chat: ColumnOrName = "chat_aicodelines",
                   inline: ColumnOrName = "inline_aicodelines") -> Column:
    """Chat plus inline AI code lines; NULL when either side is NULL."""
    return _col(chat) + _col(inline)


def user_segment(lines: Column | None = None, heavy: int = schemas.HEAVY_LINES,
                 medium: int = schemas.MEDIUM_LINES) -> Column:
    """``Heavy`` above ``heavy`` lines, ``Medium`` above ``medium``, else ``Light`` (NULL too)."""
    lines = total_ai_lines() if lines is None else lines
    return (F.when(lines > heavy, "Heavy")
            .when(lines > medium, "Medium")
            .otherwise("Light"))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` in doubles; NULL when either is NULL or the divisor is 0."""
    return _col(num).cast("double") / F.nullif(_col(den).cast("double"), F.lit(0.0))


def pct(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Percentage: divide first, then multiply by 100, uncapped."""
    return ratio(num, den) * 100


def usage_status(used: ColumnOrName = "credits_used", cap: ColumnOrName = "overage_cap",
                 warn: float = schemas.WARNING_SHARE) -> Column:
    """``Over Limit`` above the cap, ``Warning`` above ``warn`` of a positive cap, else ``Normal``.

    The first test is exact (decimals); the share test is in doubles. Any NULL input
    falls through to ``Normal``.
    """
    return (F.when(_col(used) > _col(cap), "Over Limit")
            .when(ratio(used, cap) > warn, "Warning")
            .otherwise("Normal"))


def overage_cost(credits: ColumnOrName = "overage_credits_used",
                 rate: str = schemas.OVERAGE_RATE_USD) -> Column:
    """Overage credits times the dollar rate, exact and unrounded."""
    return _col(credits) * F.lit(Decimal(rate))


def money_sum(c: ColumnOrName) -> Column:
    """Exact decimal sum, reported as double; NULL when no value is non-NULL."""
    return F.sum(_col(c)).cast("double")


def exact_avg(c: ColumnOrName) -> Column:
    """Per-row average: the exact sum divided by the count of non-NULL values, as double."""
    return F.sum(_col(c)).cast("double") / F.nullif(F.count(_col(c)), F.lit(0))
