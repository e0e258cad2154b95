"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage codegen; none calls back into Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case pt-BR month abbreviations, January to December, as the alert
# messages print them (no trailing dot).
PT_BR_MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Service type names by id, as the application's lookup table lists them.
SERVICE_TYPE_NAMES = {1: "Consultivo", 2: "Transacional", 3: "Digital Assistido"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column) -> Column:
    """Line, unit and sector key: outer spaces trimmed, upper-cased, accents kept."""
    return F.upper(F.trim(col(c)))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def zero(c: str | Column) -> Column:
    """NULL read as zero (``ISNULL(x, 0)``)."""
    return F.coalesce(col(c), F.lit(0))


def money(c: str | Column) -> Column:
    return col(c).cast("decimal(18,2)")


def _unscaled(c: Column, scale: int) -> Column:
    """An exact value with at most ``scale`` decimals as an integral decimal(38,0)."""
    return (c.cast("decimal(38,6)") * F.lit(10**scale)).cast("decimal(38,0)")


def round_ratio(
    n: str | Column,
    d: str | Column,
    scale: int,
    factor: int = 1,
    in_scale: int = 2,
) -> Column:
    """``round(n / d * factor, scale)`` on the exact quotient, half away from zero.

    Both operands must carry at most ``in_scale`` decimals (money or counts).
    The quotient is formed in integers, ``(2|n|f + |d|) div (2|d|)`` with
    ``f = factor * 10^scale``, so there is no intermediate rounding at all.
    NULL when ``d`` is 0 or either side is NULL; callers add their own guard.
    Result type: ``decimal(18, scale)``.
    """
    ni = _unscaled(col(n), in_scale)
    di = _unscaled(col(d), in_scale)
    num = F.abs(ni) * F.lit(Decimal(factor * 10**scale))
    den = F.abs(di)
    x = num * 2 + den
    y = den * 2
    q = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when((ni < 0) != (di < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return F.when(di != 0, (signed * unit).cast(f"decimal(18,{scale})"))


def safe_ratio(n: str | Column, d: str | Column, scale: int, factor: int = 1) -> Column:
    """``round_ratio`` that gives 0 when the denominator is 0 or NULL or the numerator NULL."""
    n, d = col(n), col(d)
    zero_ = F.lit(0).cast(f"decimal(18,{scale})")
    return F.when(n.isNull() | d.isNull() | (d == 0), zero_).otherwise(
        round_ratio(n, d, scale, factor)
    )


def growth_pct(cur: str | Column, base: str | Column, scale: int = 1) -> Column:
    """``round((cur / base - 1) * 100, scale)``, 0 when base is 0/NULL or cur is NULL."""
    cur, base = col(cur), col(base)
    zero_ = F.lit(0).cast(f"decimal(18,{scale})")
    return F.when(cur.isNull() | base.isNull() | (base == 0), zero_).otherwise(
        round_ratio(cur - base, base, scale, 100)
    )


def month_label(c: str | Column) -> Column:
    """pt-BR abbreviation of a date's month, such as ``abr``."""
    c = col(c)
    return F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in PT_BR_MONTHS]), F.month(c)))


def first_name(c: str | Column) -> Column:
    """Text before the first space, upper-cased; the whole text when it has none."""
    return F.upper(F.substring_index(col(c), " ", 1))


def ellipsize(c: str | Column, width: int = 20) -> Column:
    """Names longer than ``width`` (trailing spaces ignored) become ``width-3`` chars and '...'."""
    c = col(c)
    return F.when(
        F.length(F.rtrim(c)) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))
    ).otherwise(c)


def zero_pad(c: str | Column, width: int = 2) -> Column:
    """Left-pad with zeros to ``width`` characters (``RIGHT('0' + x, 2)`` for small numbers)."""
    return F.lpad(col(c).cast("string"), width, "0")


def month_year(d: str | Column) -> Column:
    """A date's month as the alert messages print it, such as ``06/2025``."""
    return F.concat_ws("/", zero_pad(F.month(col(d))), F.year(col(d)).cast("string"))


def format_percent(c: str | Column) -> Column:
    """Two decimals, point as decimal mark, comma thousands separators, then '%'."""
    return F.concat(F.format_number(col(c), 2), F.lit("%"))


def uuid_from(*parts: str | Column) -> Column:
    """A UUID-layout id derived from a natural key, so that reruns produce the same id."""
    h = F.md5(F.concat_ws("|", *[col(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def service_type_name(c: str | Column) -> Column:
    """Name of a service type id, NULL for unknown ids."""
    expr = None
    for k, v in SERVICE_TYPE_NAMES.items():
        expr = (F.when(col(c) == k, F.lit(v)) if expr is None
                else expr.when(col(c) == k, F.lit(v)))
    return expr
