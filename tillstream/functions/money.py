"""Money arithmetic that matches rounding on the exact binary value of a double.

``round(x, 2)`` on a double means: the multiple of 0.01 nearest to the exact value the
double holds, an exact tie going to the even cent, returned as the nearest double.
Spark's ``round`` and ``bround`` first print the double as a decimal, which gives a
different answer on values like 2.675 (held as 2.67499999...).  The exact test below
uses Dekker's split of a double into two halves whose products by 100 are exact
(T. J. Dekker, Numerische Mathematik 18, 1971), so everything stays native double
arithmetic inside generated code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**27 + 1: multiplying by it splits a double into two 26-bit halves (Dekker).
_SPLITTER = 134217729.0
# Below 2**45 a value times 100 stays under 2**52, so cent counts and half-cents are exact.
_DIRECT_LIMIT = float(2**45)
# From 2**52 up every double is a whole number and already a whole number of cents.
_INTEGRAL_LIMIT = float(2**52)


def _cents_below_limit(a: Column) -> Column:
    """Whole cents nearest to ``a`` (0 <= a < 2**45), ties to even, as a long."""
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    lo = a - hi
    n = F.floor(a * F.lit(100.0))
    # Exact sign of a*100 - (n + 0.5): hi*100 and lo*100 are exact products.
    d = (hi * F.lit(100.0) - (n + F.lit(0.5))) + lo * F.lit(100.0)
    return (
        F.when(d > 0, n + 1)
        .when(d < 0, n)
        .otherwise(F.when(n % 2 == 0, n).otherwise(n + 1))
    )


def round_cents(x) -> Column:
    """Round a double column to 2 places on its exact binary value, ties to even.

    Null stays null; NaN, infinities and zeros (of either sign) are returned unchanged.
    """
    x = F.col(x) if isinstance(x, str) else x
    a = F.abs(x)
    small = _cents_below_limit(a) / F.lit(100.0)
    whole = F.floor(a)
    large = whole.cast("double") + _cents_below_limit(a - whole) / F.lit(100.0)
    magnitude = (
        F.when(a < F.lit(_DIRECT_LIMIT), small)
        .when(a < F.lit(_INTEGRAL_LIMIT), large)
        .otherwise(a)
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (a == F.lit(float("inf"))) | (x == F.lit(0.0)), x)
        .when(x < 0, -magnitude)
        .otherwise(magnitude)
    )


def with_round_cents(df: DataFrame, x, out: str) -> DataFrame:
    """Add column ``out``: ``x`` rounded to cents exactly as :func:`round_cents` does.

    This is the form for large inputs.  Each intermediate value is its own projection; the
    optimizer keeps those apart because each is read more than once, so every value is computed
    once per row inside one generated stage (the one-expression form repeats terms inside its
    branches).  Magnitudes from 2**45 up are split into a whole part and a fraction first, so
    one pipeline serves every finite value.
    """
    x = F.col(x) if isinstance(x, str) else x
    t = f"_{out}_r"
    a, base, r, c, hi, n, d = (f"{t}{i}" for i in range(7))
    big = F.col(a) >= F.lit(_DIRECT_LIMIT)
    staged = (
        df.withColumn(f"{t}x", x)
        .withColumn(a, F.abs(F.col(f"{t}x")))
        .withColumn(base, F.when(big, F.floor(F.col(a)).cast("double")).otherwise(F.lit(0.0)))
        .withColumn(r, F.col(a) - F.col(base))
        .withColumn(c, F.col(r) * F.lit(_SPLITTER))
        .withColumn(hi, F.col(c) - (F.col(c) - F.col(r)))
        .withColumn(n, F.floor(F.col(r) * F.lit(100.0)))
        .withColumn(
            d,
            (F.col(hi) * F.lit(100.0) - (F.col(n) + F.lit(0.5))) + (F.col(r) - F.col(hi)) * F.lit(100.0),
        )
    )
    nc, dc = F.col(n), F.col(d)
    whole_cents = F.when(dc > 0, nc + 1).when(dc < 0, nc).otherwise(nc + F.pmod(nc, F.lit(2)))
    magnitude = F.col(base) + whole_cents / F.lit(100.0)
    xc, ac = F.col(f"{t}x"), F.col(a)
    result = (
        F.when(xc.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(xc) | (ac >= F.lit(_INTEGRAL_LIMIT)) | (xc == F.lit(0.0)), xc)
        .when(xc < 0, -magnitude)
        .otherwise(magnitude)
    )
    return staged.withColumn(out, result).drop(f"{t}x", a, base, r, c, hi, n, d)


def with_discounted(df: DataFrame, amount: str, discount: str, out: str) -> DataFrame:
    """Add column ``out``: ``amount * (1 - discount)`` rounded to cents (staged form)."""
    return with_round_cents(df, F.col(amount) * (F.lit(1.0) - F.col(discount)), out)


def discounted(amount, discount) -> Column:
    """Net amount: ``amount * (1 - discount)`` in double arithmetic, rounded to cents."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    discount = F.col(discount) if isinstance(discount, str) else discount
    return round_cents(amount * (F.lit(1.0) - discount))


# In running totals one net counts for at most this much, so that a decimal sum of many cannot overflow.
LARGEST_NET = 1e30


def exact_money(x) -> Column:
    """A whole-cent double as an exact decimal, at most ``LARGEST_NET`` (infinity counts as that); null for NaN."""
    x = F.col(x) if isinstance(x, str) else x
    limit = F.lit(LARGEST_NET)
    return F.when(~F.isnan(x), F.greatest(F.least(x, limit), -limit).cast("decimal(38,2)"))


def exact_money_sum(x, scale: int = 2) -> Column:
    """Aggregate: exact decimal sum of doubles with up to ``scale`` decimals, as the nearest double.

    Adding doubles in whatever order a distributed sum happens to use drifts; summing decimals does not.
    Where a value is not finite, or 38 digits do not hold a value or the sum, the double sum is returned.
    """
    x = F.col(x) if isinstance(x, str) else x
    decimal = x.try_cast(f"decimal(38,{scale})")
    misfits = F.count_if(x.isNotNull() & decimal.isNull())
    return F.when(misfits == 0, F.coalesce(F.try_sum(decimal).cast("double"), F.sum(x))).otherwise(F.sum(x))
