"""Column expressions that place values in bins.

Everything here is a plain ``Column`` built from built-in functions, so it stays
inside whole-stage code generation.  Bins are addressed by their integer index
while grouping; floating labels are derived only for output, never joined on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lightmaps.presets import Axis


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v: float) -> Column:
    return F.lit(float(v))


def right_closed_index(value: str | Column, axis: Axis) -> Column:
    """Index of the right-closed bin ``(a, b]`` holding ``value``; the first bin is ``[a, b]``.

    The edges are ``lo + i * width`` evaluated in double precision.  The first
    guess ``ceil((v - lo) / width) - 1`` can be one off when the division rounds
    across an integer, so it is checked against the two edges around it.  Null,
    NaN and values outside ``[lo, last edge]`` give null.
    """
    v = _col(value)
    lo, w = _lit(axis.lo), _lit(axis.width)
    guess = F.greatest(F.ceil((v - lo) / w) - F.lit(1), F.lit(0))
    left = lo + guess.cast("double") * w
    right = lo + (guess + F.lit(1)).cast("double") * w
    fixed = (
        F.when((v <= left) & (guess > 0), guess - F.lit(1))
        .when(v > right, guess + F.lit(1))
        .otherwise(guess)
    )
    inside = (v >= lo) & (v <= _lit(axis.hi)) & ~F.isnan(v)
    return F.when(inside, F.least(fixed, F.lit(axis.n - 1)))


def left_closed_index(value: str | Column, axis: Axis) -> Column:
    """Index of the left-closed bin ``[a, b)`` holding ``value``; the last bin is ``[a, b]``.

    This is the histogram convention (the mirror of :func:`right_closed_index`).
    Values outside ``[lo, last edge]`` give null.
    """
    v = _col(value)
    lo, w = _lit(axis.lo), _lit(axis.width)
    guess = F.floor((v - lo) / w)
    left = lo + guess.cast("double") * w
    right = lo + (guess + F.lit(1)).cast("double") * w
    fixed = (
        F.when(v < left, guess - F.lit(1))
        .when(v >= right, guess + F.lit(1))
        .otherwise(guess)
    )
    inside = (v >= lo) & (v <= _lit(axis.hi)) & ~F.isnan(v)
    return F.when(inside, F.least(F.greatest(fixed, F.lit(0)), F.lit(axis.n - 1)))


def bin_left(index: str | Column, axis: Axis) -> Column:
    """Left edge ``lo + i * width`` of bin ``i``."""
    return _lit(axis.lo) + _col(index).cast("double") * _lit(axis.width)


def bin_centre(index: str | Column, axis: Axis) -> Column:
    """Centre ``(lo + i * width) + width / 2`` of bin ``i``."""
    return bin_left(index, axis) + _lit(axis.width / 2)


def ring_index(distance: str | Column, width: float, max_distance: float) -> Column:
    """Index of the distance ring ``(a, a + width]`` (the first closed); null beyond ``max_distance``."""
    d = _col(distance)
    i = F.greatest(F.ceil(d / _lit(width)) - F.lit(1), F.lit(0))
    return F.when((d >= 0) & (d <= _lit(max_distance)), i)


def depth_slice(z: str | Column, width: float, gap: float) -> Column:
    """1-based depth slice of ``-z`` over ``(0, gap]``: ``ceil(-z / width)``; null outside."""
    depth = -_col(z)
    return F.when((depth > 0) & (depth <= _lit(gap)), F.ceil(depth / _lit(width)))


def transverse_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """``sqrt(dx * dx + dy * dy)``, written the same way everywhere so equal distances compare equal."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)
