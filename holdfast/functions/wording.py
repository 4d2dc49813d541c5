"""SQL expressions that match phrases and extract customer ids and numbers from English or Spanish free text."""

from collections.abc import Iterable

from holdfast.functions.sql import literal

_NOTHING_BEFORE = r"(?<![\p{L}\p{N}])"
_NOTHING_AFTER = r"(?![\p{L}\p{N}])"

# A dot or comma followed by exactly three digits is a thousands separator; otherwise it is a decimal separator.
_NUMBER_PARTS = (
    r"([0-9]++(?:[.,][0-9]{3}(?![0-9]))*+)(?:[.,]([0-9]++))?+(?![.,][0-9])([kK]?+)"
)
_NUMBER = rf"(?<![0-9])(?<![0-9][.,]){_NUMBER_PARTS}(?![\p{{L}}%-])"
_NUMBER_IN_CONTEXT = rf"(?i)(?:{_NOTHING_BEFORE}top |[\p{{L}}$])?{_NUMBER}(?: (?:customers|clientes){_NOTHING_AFTER})?"


def contains_any_phrase(text: str, phrases: Iterable[str]) -> str:
    """Check whether the text contains any of the phrases, ignoring case, with no adjacent letter or digit."""
    escaped = (
        "".join(rf"\x{{{ord(character):x}}}" for character in phrase)
        for phrase in phrases
    )
    return f"({text} RLIKE {literal('(?iu)' + _NOTHING_BEFORE + '(?:' + '|'.join(escaped) + ')' + _NOTHING_AFTER)})"


def extract_customer_ids(text: str) -> str:
    """Extract the distinct customer ids from the text, normalised to upper case."""
    pattern = literal(f"{_NOTHING_BEFORE}[0-9]{{5}}-[A-Za-z]{{5}}{_NOTHING_AFTER}")
    return f"array_distinct(transform(regexp_extract_all(coalesce({text}, ''), {pattern}, 0), found -> upper(found)))"


def extract_numbers(text: str) -> str:
    """Extract numbers in order of appearance, parsing ``1500``, ``1,500``, ``1.500,00`` and ``1.5k`` as equal.

    Each result is a struct of ``value``, ``is_dollars`` (``$5``) and ``is_count`` (an integer written as ``top 5``,
    ``5 customers`` or ``5 clientes``). Numbers directly followed by a letter, hyphen or percent sign are ignored.
    """
    int_part, decimals, k_suffix = (
        f"regexp_extract(found, {literal(_NUMBER_PARTS)}, {group})"
        for group in (1, 2, 3)
    )
    value = f"DOUBLE(concat(translate({int_part}, '.,', ''), '.', {decimals}, IF({k_suffix} = '', '0', '0e3')))"
    is_count = f"found RLIKE '(?i)^top |^[0-9].* c' AND {value} = rint({value})"
    number = f"struct({value} AS value, startswith(found, '$') AS is_dollars, {is_count} AS is_count)"
    return f"transform(regexp_extract_all(coalesce({text}, ''), {literal(_NUMBER_IN_CONTEXT)}, 0), found -> {number})"
