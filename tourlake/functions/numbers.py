"""SQL expressions for deterministic ratios that do not depend on Spark's summation order."""


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide two integers as decimals and round half away from zero. Return null on division by zero.

    Rounding a floating-point average instead would turn 70.005 into 70.00.
    """
    quotient = f"try_divide(CAST({numerator} AS decimal(19, 0)), CAST({denominator} AS decimal(18, 0)))"
    return f"round({quotient}, {scale})"


def rounded_mean(column: str, scale: int) -> str:
    """Aggregate an integer column to its mean, ignoring nulls and rounding half away from zero."""
    return (
        f"CAST({rounded_ratio(f'sum({column})', f'count({column})', scale)} AS double)"
    )


def percent(part: str, whole: str) -> str:
    """Compute an unrounded percentage. Multiplying first makes equal fractions compare equal."""
    return f"try_divide(100D * {part}, {whole})"
