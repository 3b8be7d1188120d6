"""Log-likelihood ratio expressions (Dunning 1993) as Spark columns.

Two forms are offered:

* ``stable_llr`` -- G^2 of the 2x2 contingency table written with ``log1p``.
  Counts are cast to double before any product, so ``c1 * c2`` cannot
  overflow, and no likelihood is multiplied out, so nothing underflows.
* ``direct_llr`` -- the likelihoods multiplied out as double products before
  their logs are taken.  Frequent words underflow to a score of 0; this form
  exists to reproduce rankings made that way.

All divisions go through ``try_divide`` so ANSI mode never raises on a zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("double")


def _is_finite(x: Column) -> Column:
    # Spark orders NaN above every number, so it must be tested on its own.
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def observed_cells(c12, c1, c2, n) -> tuple[Column, Column, Column, Column]:
    """Observed counts of the 2x2 table: (w1 w2, w1 other, other w2, other other)."""
    c12, c1, c2, n = _d(c12), _d(c1), _d(c2), _d(n)
    return c12, c1 - c12, c2 - c12, n - c1 - c2 + c12


def stable_llr(c12, c1, c2, n) -> Column:
    """``max(0, 2 * sum O * log1p((O - E) / E))`` over cells with ``O > 0``.

    ``O - E`` is ``+d`` on the diagonal and ``-d`` off it, with
    ``d = c12 - c1 * c2 / n``, which keeps the small differences exact where
    ``ln(O / E)`` would lose them.  The score is 0 when ``n <= 0`` or a cell is
    negative (counts that cannot form a table, including join misses).
    """
    o11, o12, o21, o22 = observed_cells(c12, c1, c2, n)
    c1d, c2d, nd = _d(c1), _d(c2), _d(n)
    e11 = F.try_divide(c1d * c2d, nd)
    e12 = F.try_divide(c1d * (nd - c2d), nd)
    e21 = F.try_divide((nd - c1d) * c2d, nd)
    e22 = F.try_divide((nd - c1d) * (nd - c2d), nd)
    delta = o11 - e11

    def term(o: Column, diff: Column, e: Column) -> Column:
        return F.when(o > 0, o * F.log1p(F.try_divide(diff, e))).otherwise(F.lit(0.0))

    total = (term(o11, delta, e11) + term(o12, -delta, e12)
             + term(o21, -delta, e21) + term(o22, delta, e22))
    invalid = (nd <= 0) | (o11 < 0) | (o12 < 0) | (o21 < 0) | (o22 < 0)
    # With every cell non-negative, a cell with O > 0 has E > 0, so each term
    # is finite; a NULL from a zero division can only come from an invalid row.
    score = F.greatest(F.lit(0.0), F.lit(2.0) * total)
    return F.when(invalid, F.lit(0.0)).otherwise(F.coalesce(score, F.lit(0.0)))


def probabilities(c12, c1, c2, n) -> tuple[Column, Column, Column]:
    """``p = c2/n``, ``p1 = c12/c1``, ``p2 = (c2-c12)/(n-c1)``.

    A zero denominator gives 0.5, 0.25 and ``(c2-c12)/2`` instead.  Values
    outside [0, 1] are kept as computed.
    """
    c12, c1, c2, n = _d(c12), _d(c1), _d(c2), _d(n)
    p = F.when(n == 0, F.lit(0.5)).otherwise(F.try_divide(c2, n))
    p1 = F.when(c1 == 0, F.lit(0.25)).otherwise(F.try_divide(c12, c1))
    p2 = F.when(n - c1 == 0, (c2 - c12) / F.lit(2.0)).otherwise(F.try_divide(c2 - c12, n - c1))
    return p, p1, p2


def _likelihood(k: Column, m: Column, x: Column) -> Column:
    """``x^k * (1-x)^(m-k)`` multiplied out as a double (``0^0 = 1``)."""
    return F.pow(x, k) * F.pow(F.lit(1.0) - x, m - k)


def direct_llr(c12, c1, c2, n, p=None, p1=None, p2=None) -> Column:
    """``-2 * [ln L(c12,c1,p) + ln L(c2-c12,n-c1,p) - ln L(c12,c1,p1) - ln L(c2-c12,n-c1,p2)]``.

    The likelihoods are products of powers, so they underflow to 0 for
    frequent words; the score is then 0, as it is whenever a likelihood is
    not positive or the result is not finite.
    """
    if p is None:
        p, p1, p2 = probabilities(c12, c1, c2, n)
    c12, c1, c2, n = _d(c12), _d(c1), _d(c2), _d(n)
    likelihoods = [
        _likelihood(c12, c1, p),
        _likelihood(c2 - c12, n - c1, p),
        _likelihood(c12, c1, p1),
        _likelihood(c2 - c12, n - c1, p2),
    ]
    usable = F.lit(True)
    for lk in likelihoods:
        usable = usable & _is_finite(lk) & (lk > 0)
    logs = [F.log(lk) for lk in likelihoods]
    score = F.lit(-2.0) * (logs[0] + logs[1] - logs[2] - logs[3])
    return F.when(usable & _is_finite(score), score).otherwise(F.lit(0.0))


def ranking_score(llr: Column | str, digits: int = 6) -> Column:
    """The score compared when ranking: rounded so that float noise cannot reorder ties."""
    llr = F.col(llr) if isinstance(llr, str) else llr
    return F.round(llr, digits)
