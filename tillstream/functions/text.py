"""Text expressions: message keys as UTF-8 text, and doubles as short decimal text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(key) -> Column:
    """A binary message key as UTF-8 text; null when the key is null, empty or not UTF-8."""
    key = F.col(key) if isinstance(key, str) else key
    return F.nullif(F.try_validate_utf8(key.cast("string")), F.lit(""))


def decimal_text(x) -> Column:
    """A double as the shortest decimal that reads back to it, in the common repr style.

    Plain notation with at least one digit after the point from 1e-4 up to 1e16
    (``-1.0``, ``0.0``, ``-12.6``, ``10000000.0``), exponent notation outside that
    (``1e+16``, ``1.5e-05``), and ``NaN``, ``inf``, ``-inf``.  The smallest double is written ``4.9e-324``.
    """
    x = F.col(x) if isinstance(x, str) else x
    written = x.cast("string")
    # Java may write more digits than needed (1.9999999999999998E23); fewer that read back are the shorter text.
    digits = F.length(F.regexp_replace(F.substring_index(written, "E", 1), r"[-.]|^-?0\.0*", ""))
    s = written
    for fewer in (17, 16, 15):
        rounded = F.format_string(f"%.{fewer - 1}E", x)
        shorter = F.regexp_replace(F.regexp_replace(rounded, r"(\.\d+?)0+E", "$1E"), r"E\+?(-?)0*", "E$1")
        s = F.when((digits > fewer) & (rounded.try_cast("double") == x), shorter).otherwise(s)
    a = F.abs(x)
    # Spark prints in exponent form outside [1e-3, 1e7); rewrite into the wanted form.
    plain = F.regexp_replace(
        F.regexp_replace(s.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    mantissa = F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", "")
    exponent = F.substring_index(s, "E", -1).cast("int")
    scientific = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.format_string("%02d", F.abs(exponent)),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(F.instr(s, "E") == 0, s)
        .when((a >= F.lit(1e-4)) & (a < F.lit(1e16)), plain)
        .otherwise(scientific)
    )
