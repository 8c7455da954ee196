"""Shared helpers for the DuckDB reference SQL that defines the expected results of each package's queries."""


def exact_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for the ratio of two integers, rounded half away from zero to ``digits`` decimal places."""
    scaled_ratio = f"(2 * abs({numerator}) * {10**digits} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"CAST(sign({numerator}) * sign({denominator}) * ({scaled_ratio}) AS DOUBLE) / {10**digits}"


def to_millionths(value: str) -> str:
    """Build SQL that converts a number to integer millionths via its string representation."""
    return (
        f"CAST(CAST(CAST({value} AS VARCHAR) AS DECIMAL(30, 6)) * 1000000 AS HUGEINT)"
    )


def exact_mean(value: str, digits: int) -> str:
    return exact_ratio(
        f"sum({to_millionths(value)})", f"count({value}) * 1000000", digits
    )


def exact_round(value: str, digits: int) -> str:
    return exact_ratio(to_millionths(value), "1000000", digits)
