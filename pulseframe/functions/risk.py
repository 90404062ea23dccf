"""The fixed heart-risk score and its six threshold tests.

These scores are illustrative and are not clinical measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import RISK_FACTORS


def factor_weights() -> list[tuple[str, float, float]]:
    """(flag, weight if true, weight if false) for every factor, in scoring order."""
    return [(name, a / (a + b), b / (a + b)) for name, a, b in RISK_FACTORS]


def _product(values: list[float]) -> float:
    out = values[0]
    for v in values[1:]:
        out = out * v
    return out


def score_bounds() -> tuple[float, float]:
    """Products with every flag false (``lo``) and every flag true (``hi``)."""
    weights = factor_weights()
    return _product([f for _, _, f in weights]), _product([t for _, t, _ in weights])


def risk_flags(hr: Column, qrs_ms: Column, qt_ms: Column, s_y: Column, t_y: Column,
               base: Column) -> dict[str, Column]:
    """The six strict threshold tests, keyed by flag name."""
    return {
        "high_hr": hr > 80,
        "qrs_over_100": qrs_ms > 100,
        "qrs_over_120": qrs_ms > 120,
        "long_qt": qt_ms > 410,
        "st_elevation": s_y > base,
        "inverted_t": t_y < base,
    }


def heart_risk(flags: dict[str, Column]) -> Column:
    """``(P - lo) / (hi - lo)`` where P multiplies the factor weights in scoring order."""
    lo, hi = score_bounds()
    terms = [
        F.when(flags[name], F.lit(if_true)).otherwise(F.lit(if_false))
        for name, if_true, if_false in factor_weights()
    ]
    product = reduce(lambda a, b: a * b, terms)
    return (product - F.lit(lo)) / F.lit(hi - lo)
