"""Number parsing, rounding and text rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional leading minus, digits, '.' as separator.
PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(text) -> Column:
    """Parse a plain decimal text as a double; anything else (``N/A``, ``1,5``,
    ``--``, exponents, empty) gives null."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def round_half_away(x, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal text.

    NaN becomes null, so that a missing value never reaches a chart as NaN.
    """
    c = _col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.round(c, digits))


def exact_mean(total, n, digits: int = 2, scale: int = 8) -> Column:
    """Mean ``total / n`` rounded half away from zero, computed exactly.

    ``total`` is a ``decimal(38, scale)`` sum of prices and ``n`` their count.
    Working on integers avoids both binary-float error and the rounding a
    decimal division applies at its own scale:
    ``round(S/n) = sign(S) * floor((2*|S|*10^d + n) / (2n))`` on the unscaled
    sum. Sums that leave room for this in a long are computed as longs, which takes
    a fraction of the time of decimals.
    """
    step = 10 ** scale
    fits = (F.abs(_col(total)) < F.lit(2 ** 62 // (2 * 10 ** digits * step))) & (_col(n) < F.lit(2 ** 60 // (2 * step)))
    short = (_col(total) * F.lit(step)).cast("long")
    count = _col(n).cast("long")
    cents = F.call_function("div", F.abs(short) * F.lit(2 * 10 ** digits) + count * F.lit(step), count * F.lit(2 * step))
    unscaled = (_col(total) * F.lit(10 ** scale)).cast("decimal(38,0)")
    a = F.abs(unscaled)
    nn = _col(n).cast("decimal(20,0)")
    num = a * F.lit(2 * 10 ** digits) + nn * F.lit(step)
    den = nn * F.lit(2 * step)
    # (num - num % den) is a multiple of den, so this division is exact.
    units = ((num - num % den) / den).cast("long")
    signed = F.when(fits, F.when(short < 0, -cents).otherwise(cents)).otherwise(F.when(unscaled < 0, -units).otherwise(units))
    return signed.cast("double") / F.lit(float(10 ** digits))


def percent_change(close, open_) -> Column:
    """``(close / open - 1) * 100``; null when ``open`` is 0 or either is null."""
    return (F.try_divide(_col(close), _col(open_)) - F.lit(1.0)) * F.lit(100.0)


def shortest_text(x) -> Column:
    """Shortest decimal text that reads back as the same double, with at least
    one digit after the point and no exponent (``191.83``, ``0.8612``, ``5.0``)."""
    c = _col(x)
    s = c.cast("string")
    expanded = F.regexp_replace(F.format_string("%.20f", c), "0+$", "")
    plain = F.when(s.contains("E"), expanded).otherwise(s)
    return F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
