"""Distribution tails for model statistics (t and F), evaluated on the driver.

These turn a handful of finished model statistics into p-values; no data
passes through them.
"""

from __future__ import annotations

import math

_EPS = 4e-16
_TINY = 1e-300


def _log_beta(a: float, b: float) -> float:
    """ln B(a, b); large arguments don't cancel, as log-gammas of their sum would."""
    small, large = sorted((a, b))
    if large < 50:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def stirling(z: float) -> float:
        return 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5)

    rise = ((large - 0.5) * math.log1p(small / large) + small * (math.log(large + small) - 1)
            + stirling(large + small) - stirling(large))
    return math.lgamma(small) - rise


def _beta_tail(x: float, y: float, a: float, b: float) -> float:
    """I_x(a, b) for x below the mean a / (a + b), by a continued fraction (modified Lentz).

    The fraction uses ``a * y - b * x``, which stays exact where 1 - x would round.
    """
    def term(m: int) -> tuple[float, float]:
        top = (a + m - 1) * (a + b + m - 1) * m * (b - m) * x * x / (a + 2 * m - 1) ** 2
        low = (m + m * (b - m) * x / (a + 2 * m - 1)
               + (a + m) * (a * y - b * x + 1 + m * (1 + y)) / (a + 2 * m + 1))
        return top, low

    value = a * (a * y - b * x + 1) / (a + 1)
    c, d = value, 0.0
    for m in range(1, 100_000):
        top, low = term(m)
        d = 1 / ((low + top * d) or _TINY)
        c = (low + top / c) or _TINY
        value *= c * d
        if abs(c * d - 1) < _EPS:
            break
    log_x = math.log(x) if x < 0.5 else math.log1p(-y)
    log_y = math.log(y) if y < 0.5 else math.log1p(-x)
    return math.exp(a * log_x + b * log_y - _log_beta(a, b)) / value


def regularized_beta(x: float, y: float, a: float, b: float) -> float:
    """I_x(a, b), the regularized incomplete beta function; ``y`` is 1 - x, given unrounded."""
    if x <= 0.0:
        return 0.0
    if y <= 0.0:
        return 1.0
    return _beta_tail(x, y, a, b) if b * x < a * y else 1.0 - _beta_tail(y, x, b, a)


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return math.nan
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / (df + t * t), t * t / (df + t * t), df / 2.0, 0.5)


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with ``d1`` and ``d2`` degrees of freedom."""
    if math.isnan(f) or d1 <= 0 or d2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return regularized_beta(d2 / (d2 + d1 * f), d1 * f / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
