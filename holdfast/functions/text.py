"""SQL expressions that parse numbers and categorical values from raw strings."""

from holdfast.functions.sql import literal

_WHITE_SPACE = r"\p{IsWhite_Space}*+"


def plain_decimal(text: str) -> str:
    """Parse a decimal like `` -12.50 ``. Anything else, such as blanks, ``NaN`` or ``1,204.50``, returns null."""
    return rf"IF({text} RLIKE r'^ *+-?[0-9]++(\.[0-9]++)? *+\z', CAST({text} AS DOUBLE) + 0D, NULL)"


def plain_integer(text: str) -> str:
    """Parse a 32-bit integer like `` 42 ``. Anything else returns null."""
    return rf"IF({text} RLIKE r'^ *+[-+]?[0-9]++ *+\z', try_cast({text} AS INT), NULL)"


def equals_trimmed(column: str, expected: str) -> str:
    """Check whether the column equals ``expected``, ignoring surrounding Unicode whitespace. False for null."""
    padded_match = rf"{column} RLIKE r'^{_WHITE_SPACE}\Q{expected}\E{_WHITE_SPACE}\z'"
    return f"(({column} = {literal(expected)} OR contains({column}, {literal(expected)}) AND {padded_match}) IS TRUE)"


def is_yes(column: str) -> str:
    """Check whether the column equals ``yes``, ignoring case and surrounding Unicode whitespace. False for null."""
    regex_match = rf"{column} RLIKE r'^{_WHITE_SPACE}(?i:yes){_WHITE_SPACE}\z'"
    return f"(({column} = 'Yes' OR NOT startswith({column}, 'No') AND {regex_match}) IS TRUE)"
