"""Pieces shared by the expected-result SQL of the analyses, written for DuckDB."""

from __future__ import annotations

NET = "l_extendedprice * (1 - l_discount)"


def half_up(numerator: str, denominator: str, scale: int = 6) -> str:
    """SQL for numerator / denominator (integer expressions) rounded half up to ``scale``
    places, as decimal(38, scale); NULL when the denominator is 0 or NULL."""
    n, d = f"({numerator})", f"({denominator})"
    unit = "0." + "0" * (scale - 1) + "1"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * ((2 * abs({n}) * {10 ** scale} + {d}) "
            f"// (2 * {d})) AS DECIMAL(38,0)) * {unit} AS DECIMAL(38,{scale})) END")
