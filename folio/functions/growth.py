"""The yearly growth at which dated payments reach a given value."""

from __future__ import annotations

import numpy as np

# Factors are told apart to this share of themselves; sums are trusted to this share of their terms.
PRECISION = 1e-8
ROUNDING = 1e-13


def growth_factor(deposits, years, value: float, least: float, most: float) -> float | None:
    """The factor ``g`` for which the sum of ``deposits * g ** years`` equals ``value``.

    Payments in both directions can have several such factors between ``least`` and ``most``;
    the one closest to 1 is returned. None if no factor fits or all do.
    """
    deposits, years = np.asarray(deposits, float), np.asarray(years, float)
    grows = (years > 0) & (deposits != 0)
    if not grows.any():
        return None
    amounts = np.append(deposits[grows], deposits[~grows].sum() - value)
    ages = np.append(years[grows], 0.0)
    # Growth above 1 is seen from the oldest deposit, as shrinking back in time: so no power overflows.
    below = np.exp(_zeros(amounts, ages, np.log(least)))
    above = np.exp(-_zeros(amounts, ages.max() - ages, -np.log(most)))
    found = np.clip(np.concatenate([below, above]), least, most)
    return float(found[np.argmin(np.abs(found - 1))]) if len(found) else None


def _zeros(amounts: np.ndarray, rates: np.ndarray, start: float) -> np.ndarray:
    """Every x in ``[start, 0]`` where the sum of ``amounts * exp(rates * x)`` is zero; rates are not negative.

    Halves the range again and again and drops the parts that can't hold a zero: those whose
    middle is farther from zero than the greatest slope can bridge, and those where the sum only
    rises or only falls and has one sign at both ends.
    """
    rising, falling = np.maximum(amounts, 0) * rates, np.maximum(-amounts, 0) * rates
    low, high = np.array([start * (1 + PRECISION)]), np.array([0.0])
    while len(low) and high[0] - low[0] > PRECISION:
        middle = (low + high) / 2
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
        at_low, at_middle, at_high = (np.exp(np.outer(x, rates)) for x in (low, (low + high) / 2, high))
        noise = ROUNDING * (at_high @ np.abs(amounts))
        slopes = at_low @ rising - at_high @ falling, at_high @ rising - at_low @ falling
        bridged = (high - low) / 2 * np.maximum(*np.abs(slopes))
        ends = at_low @ amounts, at_high @ amounts
        one_way = (slopes[0] > 0) | (slopes[1] < 0)
        one_sign = (ends[0] * ends[1] > 0) & (np.minimum(*np.abs(ends)) > noise)
        keep = (np.abs(at_middle @ amounts) <= bridged + noise) & ~(one_way & one_sign)
        low, high = low[keep], high[keep]
    return (low + high) / 2
