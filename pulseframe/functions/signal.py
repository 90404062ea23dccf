"""Array expressions over one frame: extrema, beats, landmarks and rates.

Every function returns a Spark ``Column`` built from built-in array and
higher-order functions, so the work stays in the JVM, needs no shuffle (a
lookup never leaves its frame) and serves batch and streaming plans alike.
Positions are 0-based within the frame.  ``z`` is the conditioned frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MS_PER_SAMPLE, R_THRESHOLD


def normalized(x: str) -> Column:
    """Scale a frame to [0, 1] by its own true minimum and maximum.

    A flat frame gives zeros.  The bounds are bound once per frame by
    ``aggregate``'s finish function rather than re-evaluated per element.
    """
    return F.expr(
        f"""aggregate({x}, named_struct('lo', array_min({x}), 'hi', array_max({x})),
                (acc, v) -> acc,
                acc -> transform({x}, v -> if(acc.hi = acc.lo, 0D,
                                              (v - acc.lo) / (acc.hi - acc.lo))))"""
    )


def slope(z: str) -> Column:
    """The n-1 true first differences ``z[i+1] - z[i]``."""
    return F.expr(
        f"if(size({z}) < 2, cast(array() as array<double>),"
        f" transform(slice({z}, 2, size({z}) - 1), (v, i) -> v - {z}[i]))"
    )


def local_extrema(z: str) -> Column:
    """Ascending positions ``i`` in ``1..n-2`` where the slope changes sign.

    Both neighbouring differences must be non-zero and of opposite sign, so
    the apex itself is reported and a plateau is not an extremum.
    """
    return F.expr(
        f"if(size({z}) < 3, cast(array() as array<int>),"
        f" filter(sequence(1, size({z}) - 2),"
        f"  i -> signum({z}[i] - {z}[i - 1]) * signum({z}[i + 1] - {z}[i]) < 0))"
    )


def r_peaks(z: str, extrema: str) -> Column:
    """Extrema whose amplitude is strictly above the R threshold.

    A minimum above the threshold counts too; there is no refractory period.
    """
    return F.expr(f"filter({extrema}, i -> {z}[i] > {R_THRESHOLD!r}D)")


def middle_index(peaks: str, offset: int = 0) -> Column:
    """The peak ``k div 2 + offset`` of ``k`` peaks, null where it does not exist."""
    return F.expr(f"get({peaks}, cast(size({peaks}) div 2 + ({offset}) as int))")


def q_point(extrema: str, r_x: str) -> Column:
    """Last extremum strictly before R."""
    return F.expr(f"array_max(filter({extrema}, i -> i < {r_x}))")


def s_point(extrema: str, r_x: str) -> Column:
    """First extremum strictly after R."""
    return F.expr(f"array_min(filter({extrema}, i -> i > {r_x}))")


def baseline(z: str) -> Column:
    """True median of the frame: the mean of the two middle values for an even count."""
    return F.expr(
        f"""transform(array(sort_array({z})), s ->
               if(size(s) = 0, cast(null as double),
                  if(size(s) % 2 = 1, s[size(s) div 2],
                     (s[size(s) div 2 - 1] + s[size(s) div 2]) / 2D)))[0]"""
    )


def t_point(z: str, extrema: str, r_x: str, next_r: str, s_x: str, base: str) -> Column:
    """The extremum after S and before the midpoint to the next beat farthest from the baseline.

    The earliest wins a tie; S itself when there is no candidate; null
    without R, the next R, S or a baseline.
    """
    cands = (
        f"filter({extrema}, i -> i > {s_x} AND i < cast(({r_x} + {next_r}) div 2 as int))"
    )
    return F.expr(
        f"""if({r_x} IS NULL OR {next_r} IS NULL OR {s_x} IS NULL OR {base} IS NULL,
              cast(null as int),
              aggregate({cands}, {s_x},
                (best_pos, cand_pos) -> if(best_pos = {s_x}
                    OR abs({z}[cand_pos] - {base}) > abs({z}[best_pos] - {base}),
                  cand_pos, best_pos)))"""
    )


def p_point(z: str, extrema: str, r_x: str, prev_r: str, q_x: str) -> Column:
    """The highest of Q and the extrema between the midpoint from the previous beat and Q.

    The earliest wins a tie, so it is Q only when no earlier candidate is as
    high; null without R, the previous R or Q.
    """
    cands = (
        f"concat(filter({extrema}, i -> i > cast(({prev_r} + {r_x}) div 2 as int)"
        f" AND i < {q_x}), array({q_x}))"
    )
    return F.expr(
        f"""if({r_x} IS NULL OR {prev_r} IS NULL OR {q_x} IS NULL, cast(null as int),
              aggregate({cands}, cast(null as int),
                (best_pos, cand_pos) -> if(best_pos IS NULL OR {z}[cand_pos] > {z}[best_pos],
                  cand_pos, best_pos)))"""
    )


def rr_intervals(peaks: str) -> Column:
    """Gaps in samples between consecutive peaks of one frame; empty for fewer than 2."""
    return F.expr(
        f"if(size({peaks}) < 2, cast(array() as array<int>),"
        f" transform(slice({peaks}, 2, size({peaks}) - 1), (v, i) -> v - {peaks}[i]))"
    )


def heart_rate(peaks: str) -> Column:
    """Beats per minute from the mean gap: ``30000 * (k-1) / (r[k-1] - r[0])``."""
    per_min = 60000.0 / MS_PER_SAMPLE
    return F.expr(
        f"if(size({peaks}) < 2, cast(null as double),"
        f" {per_min!r}D * (size({peaks}) - 1)"
        f" / ({peaks}[size({peaks}) - 1] - {peaks}[0]))"
    )


def amplitude(z: str, pos: str) -> Column:
    """``z[pos]``, null when the position is null."""
    return F.expr(f"get({z}, {pos})")


def duration_ms(start: str, end: str) -> Column:
    """Milliseconds between two positions."""
    return F.expr(f"{MS_PER_SAMPLE!r}D * ({end} - {start})")
