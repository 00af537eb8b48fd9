"""Time expressions: whole-second ISO text in UTC and epoch-aligned window bounds.

All are computed from epoch microseconds, so they do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond parts dropped (floor)."""
    return _floor_div(F.unix_micros(_col(ts)), 1000)


def _floor_div(value: Column, divisor: int) -> Column:
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def iso_utc_text(ts) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC; fractions of a second are cut off."""
    micros = F.unix_micros(_col(ts))
    seconds = _floor_div(micros, _MICROS_PER_SECOND)
    day = _floor_div(seconds, _SECONDS_PER_DAY)
    second_of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.format_string(
            "T%02d:%02d:%02dZ",
            (second_of_day / 3600).cast("int"),
            (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
            F.pmod(second_of_day, F.lit(60)).cast("int"),
        ),
    )


def wall_clock_text() -> Column:
    """The query's current time as whole-second UTC ISO text (``processed_at`` and friends)."""
    return iso_utc_text(F.current_timestamp())


def window_start_ms(ts, size_ms: int) -> Column:
    """Start, in epoch milliseconds, of the epoch-aligned tumbling window holding ``ts``."""
    millis = epoch_millis(ts)
    return (millis - F.pmod(millis, F.lit(size_ms))).cast("long")
