"""Column expressions used by the jobs: money rounding, time text, window bounds, key text.

All are built from Spark's own expressions, so they run inside whole-stage code generation.
"""

from tillstream.functions.money import (
    discounted,
    exact_money,
    exact_money_sum,
    round_cents,
    with_discounted,
    with_round_cents,
)
from tillstream.functions.text import decimal_text, key_text
from tillstream.functions.clock import epoch_millis, iso_utc_text, wall_clock_text, window_start_ms

__all__ = [
    "decimal_text",
    "discounted",
    "epoch_millis",
    "exact_money",
    "exact_money_sum",
    "iso_utc_text",
    "key_text",
    "round_cents",
    "wall_clock_text",
    "window_start_ms",
    "with_discounted",
    "with_round_cents",
]
