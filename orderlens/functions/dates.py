"""Date parsing and calendar labels."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, quarter, regexp_replace, trunc

# The catch-all alternative consumes any other input, so other date formats never reach the cast unchanged.
_DAY_FIRST_DATE_PATTERN = r"(?s)\A(?:(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z|.*)"


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a trimmed day-first date such as ``8/3/2017`` or ``08/03/2017``, returning null if it is invalid.

    The parts are rearranged into ISO order and cast, which is cheaper than format-based parsing and
    independent of the session's time zone and parser policy.
    """
    return regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast("date")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def quarter_label(date: Column | str) -> Column:
    """Format a date's quarter as ``Q1`` to ``Q4``."""
    return concat(lit("Q"), quarter(date))
