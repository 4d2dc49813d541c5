"""SQL expressions for money. Amounts are summed and compared as integer cents, so row order cannot affect results."""

# Slightly above 0.5, so an exact half cent still rounds away from zero despite floating-point error.
_HALF_CENT = "0.50000001D"


def cents(dollar_amount: str) -> str:
    """Convert dollars to integer cents, rounding half away from zero."""
    return f"CAST(100 * ({dollar_amount}) + signum({dollar_amount}) * {_HALF_CENT} AS BIGINT)"


def cents_to_dollars(cent_amount: str) -> str:
    """Convert integer cents to dollars."""
    return f"(({cent_amount}) / 100D)"
