"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from stationwx.functions.quoting import double, string

# Matches plain decimal numbers only. Spark's cast would also accept "12f", "0x1p3" and "NaN".
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

TIE_TOLERANCE = 1e-9


def to_number(text: str) -> str:
    """Parse a string as a finite double, returning null on failure."""
    return finite_or_null(to_double(text))


def to_numbers(texts: str) -> str:
    """Apply :func:`to_number` to each element of an array."""
    return f"transform(transform({texts}, text -> {to_double('text')}), x -> {finite_or_null('x')})"


def normalize_numeric_text(text: str) -> str:
    """Normalize numeric strings so that equal numbers, such as '0' and '-0.00', compare equal."""
    return f"coalesce(CAST({to_number(text)} + 0D AS STRING), {text})"


def round_even(value: str, digits: int = 2) -> str:
    """Round half to even, treating values within ``TIE_TOLERANCE`` of a midpoint as ties.

    The tolerance keeps a rounded sum independent of the summation order across tasks.
    """
    scale = double(10**digits)
    scaled = f"(({value}) * {scale})"
    nearest_half = f"(rint({scaled} * 2) / 2)"
    tolerance = double(TIE_TOLERANCE * 10**digits)
    snapped = (
        f"if(abs({scaled} - {nearest_half}) <= {tolerance}, {nearest_half}, {scaled})"
    )
    # Adding zero normalizes -0.0 to 0.0. Doubles beyond 1e15 have no decimal precision to round.
    return f"if(abs({value}) < 1e15D, rint({snapped}) / {scale} + 0D, {value})"


def percent(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or null if the total is zero."""
    return f"try_divide(100D * ({part}), {total})"


def to_double(text: str) -> str:
    """Parse a string as a double, returning infinity on overflow and null if it is not numeric."""
    return (
        f"try_cast(if({text} RLIKE {string(NUMBER_PATTERN)}, {text}, NULL) AS DOUBLE)"
    )


def finite_or_null(number: str) -> str:
    """Return the double if it is finite, otherwise null."""
    # Zero times infinity is NaN. Unlike a conditional, this lets Spark evaluate the input only once.
    return f"nanvl({number} + 0 * {number}, NULL)"
