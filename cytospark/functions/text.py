"""Text forms used by the output files."""

from __future__ import annotations

import math
from decimal import Decimal


def shortest_double_text(value: float) -> str:
    """A double as Java writes it, with the shortest digits that read back to
    the same double: plain notation with at least one digit after the point
    for magnitudes in [0.001, 1e7), otherwise ``<d>.<digits>E<exponent>``;
    ``NaN``, ``Infinity`` and ``-Infinity`` for the special values.

    Python's ``repr`` gives the shortest round-trip digits on every platform;
    the JVM's ``Double.toString`` does so only from Java 19 on.
    """
    if value is None:
        return None
    v = float(value)
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    exact = Decimal(repr(v))
    if 1e-3 <= abs(v) < 1e7:
        text = format(exact, "f")
        return text if "." in text else text + ".0"
    sign, digits, exponent = exact.as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    power = len(digits) - 1 + exponent
    return f"{'-' if sign else ''}{text[0]}.{text[1:] or '0'}E{power}"
