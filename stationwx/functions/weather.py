"""Expressions for humidity, compass directions and physical bounds."""

from __future__ import annotations

from stationwx.config import Bound
from stationwx.functions.numeric import round_even
from stationwx.functions.quoting import double

# Magnus coefficients for saturation vapour pressure over water (Alduchov and Eskridge, 1996).
MAGNUS_A = 17.625
MAGNUS_B = 243.04

# Below this mean resultant length, the directions cancel out and the circular mean is undefined.
MIN_RESULTANT_LENGTH = 1e-9


def relative_humidity(temperature: str, dew_point: str) -> str:
    """Compute relative humidity (%) from temperature and dew point in Celsius, capped at 100."""

    def log_pressure(celsius: str) -> str:
        return f"try_divide({double(MAGNUS_A)} * ({celsius}), {double(MAGNUS_B)} + ({celsius}))"

    exponent = f"{log_pressure(dew_point)} - {log_pressure(temperature)}"
    return f"if({exponent} > 0, 100D, 100 * exp({exponent}))"


def east_component(direction: str) -> str:
    """Return the east component of the unit vector for a direction in degrees."""
    return f"sin(radians(({direction}) % 360))"


def north_component(direction: str) -> str:
    """Return the north component of the unit vector for a direction in degrees."""
    return f"cos(radians(({direction}) % 360))"


def normalize_direction(degrees: str) -> str:
    """Wrap an angle to [0, 360) and round it to two decimals. North is always 0."""
    return f"({round_even(f'pmod({degrees}, 360D)')} % 360)"


def steadiness(east: str, north: str, count: str) -> str:
    """Compute the mean resultant length of ``count`` unit vectors from their summed components."""
    return f"if({count} > 0, least(hypot({east}, {north}) / {count}, 1D), NULL)"


def circular_mean(east: str, north: str, count: str) -> str:
    """Compute the circular mean of ``count`` unit vectors; null if there are none or they cancel."""
    angle = normalize_direction(f"degrees(atan2({east}, {north}))")
    return f"if({steadiness(east, north, count)} >= {double(MIN_RESULTANT_LENGTH)}, {angle}, NULL)"


def signed_angle_diff(start: str, end: str) -> str:
    """Return the signed angle in degrees from ``start`` to ``end``, treating 180 as clockwise."""
    clockwise = f"pmod(({end}) - ({start}), 360D)"
    return f"if({clockwise} > 180 + 1e-9D, {clockwise} - 360, {clockwise})"


def out_of_bounds(value: str, bound: Bound) -> str:
    """Check whether a value is outside its valid range. Evaluates to null for null input."""
    return f"({value} < {double(bound.low)} OR {value} > {double(bound.high)})"


def apply_bound(value: str, bound: Bound) -> str:
    """Clip an out-of-range value or set it to null, depending on the bound. Nulls stay null."""
    if not bound.clip:
        return f"if({out_of_bounds(value, bound)}, NULL, {value})"
    low, high = double(bound.low), double(bound.high)
    return f"if({value} < {low}, {low}, if({value} > {high}, {high}, {value}))"
