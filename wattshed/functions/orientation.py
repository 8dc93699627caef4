"""Exact orientation predicate (which side of a line a point is on) for finite doubles, evaluated in the JVM.

The orientation is the sign of a determinant. Double precision is sufficient when the determinant exceeds its
error bound (Shewchuk, "Adaptive precision floating-point arithmetic and fast robust geometric predicates",
1997), which holds unless the point's distance from the line is below about 1e-16 times the line's length. In that
case, the determinant is expanded and summed in integer arithmetic, which avoids rounding and underflow.

Points are pairs of SQL expressions, and each function returns a SQL expression.
"""

from __future__ import annotations

Point = tuple[str, str]

# The determinant's error bound is this fraction of its two products' magnitudes, plus an absolute term for underflow.
RELATIVE_ERROR = 2.0**-51
ABSOLUTE_ERROR = 2.0**-1000
# Base-2 exponent of the smallest positive double.
LEAST_EXPONENT = -1074
# Mantissas are split into halves of this many bits so that the sum of all partial products fits in a long.
HALF_BITS = 28


def orientation(a: Point, b: Point, p: Point) -> str:
    """Build SQL that returns 1 if ``p`` is left of the line from ``a`` to ``b``, -1 if right, and 0 if collinear."""
    (ax, ay), (bx, by), (px, py) = a, b, p
    products = [
        (ax, by),
        (bx, py),
        (px, ay),
        (f"-({ay})", bx),
        (f"-({by})", px),
        (f"-({py})", ax),
    ]
    return f"coalesce({fast_orientation(a, b, p)}, {_sign_of_sum(_partial_products(products))})"


def fast_orientation(a: Point, b: Point, p: Point) -> str:
    """Build the floating-point fast path of :func:`orientation`, which returns null if the sign is uncertain."""
    (ax, ay), (bx, by), (px, py) = a, b, p
    left = f"({bx} - {ax}) * ({py} - {ay})"
    right = f"({by} - {ay}) * ({px} - {ax})"
    error_bound = (
        f"{RELATIVE_ERROR}D * (abs({left}) + abs({right})) + {ABSOLUTE_ERROR}D"
    )
    # Overflow can produce NaN, which Spark treats as greater than any error bound.
    return f"if(abs(nanvl({left} - {right}, 0D)) > {error_bound}, if({left} > {right}, 1, -1), int(NULL))"


def _partial_products(products: list[tuple[str, str]]) -> str:
    """Expand products into an array of (exponent, digits) terms whose ``digits * 2 ** exponent`` have the same sum.

    The logarithm may be off by one in either direction, so a mantissa has between 53 and 55 bits.
    """
    exponent = f"greatest(int(floor(log2(abs(v)))) - 53, {LEAST_EXPONENT})"
    decomposed = (
        f"struct({exponent} AS exponent, bigint(v / pow(2D, {exponent})) AS mantissa)"
    )
    (f_high, f_low), (g_high, g_low) = (
        (
            f"shiftright({factor}.mantissa, {HALF_BITS})",
            f"({factor}.mantissa & {2**HALF_BITS - 1}L)",
        )
        for factor in "fg"
    )
    digits = [
        f"{f_low} * {g_low}",
        f"{f_high} * {g_low} + {f_low} * {g_high}",
        f"{f_high} * {g_high}",
    ]
    terms = ", ".join(
        f"struct(f.exponent + g.exponent + {position * HALF_BITS} AS exponent, {value} AS digits)"
        for position, value in enumerate(digits)
    )
    left, right = (
        f"transform(array({', '.join(factors)}), v -> {decomposed})"
        for factors in zip(*products)
    )
    return f"flatten(zip_with({left}, {right}, (f, g) -> array({terms})))"


def _sign_of_sum(terms: str) -> str:
    """Build SQL for the exact sign of a sum, adding the terms in ascending exponent order.

    Any nonzero bits shifted out form a positive remainder smaller than one unit.
    """
    shift = "least(term.exponent - sum.exponent, 63)"
    carry = f"shiftright(sum.digits, {shift})"
    return f"""aggregate(
        sort_array({terms}),
        struct({2 * LEAST_EXPONENT} AS exponent, 0L AS digits, false AS has_rest),
        (sum, term) -> struct(
            term.exponent AS exponent,
            {carry} + term.digits AS digits,
            sum.has_rest OR shiftleft({carry}, {shift}) <> sum.digits AS has_rest),
        sum -> if(sum.digits < 0L, -1, if(sum.digits > 0L OR sum.has_rest, 1, 0)))"""
