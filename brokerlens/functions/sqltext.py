"""Text builders for the reference SQL that checks each job on DuckDB.

The reference queries beside each job are written independently of the
Spark plan; these helpers only spell out the exact rounding rule once so
that every reference query applies it the same way.
"""

from __future__ import annotations


def ratio_sql(n: str, d: str, scale: int, factor: int = 1, in_scale: int = 2) -> str:
    """DuckDB text of ``round(n / d * factor, scale)`` half away from zero, exact.

    NULL when ``d`` is 0 or NULL; operands carry at most ``in_scale`` decimals.
    """
    ni = f"CAST(({n}) * {10**in_scale} AS HUGEINT)"
    di = f"CAST(({d}) * {10**in_scale} AS HUGEINT)"
    f = factor * 10**scale
    q = f"((2 * abs({ni}) * {f} + abs({di})) // (2 * abs({di})))"
    signed = f"(CASE WHEN ({ni} < 0) <> ({di} < 0) THEN -{q} ELSE {q} END)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
        f"CAST(CAST({signed} AS DECIMAL(18,0)) * CAST({unit} AS DECIMAL(18,{scale})) "
        f"AS DECIMAL(18,{scale})) END)"
    )


def safe_ratio_sql(n: str, d: str, scale: int, factor: int = 1) -> str:
    """``ratio_sql`` that gives 0 when d is 0/NULL or n is NULL."""
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR ({d}) = 0 "
        f"THEN CAST(0 AS DECIMAL(18,{scale})) ELSE {ratio_sql(n, d, scale, factor)} END)"
    )


def growth_sql(cur: str, base: str, scale: int = 1) -> str:
    return (
        f"(CASE WHEN ({cur}) IS NULL OR ({base}) IS NULL OR ({base}) = 0 "
        f"THEN CAST(0 AS DECIMAL(18,{scale})) ELSE "
        f"{ratio_sql(f'({cur}) - ({base})', base, scale, 100)} END)"
    )
