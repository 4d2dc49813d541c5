"""Merge and replace text spans, given as end-exclusive code point offsets."""

from collections.abc import Iterable

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[Span], replacement: str) -> str:
    """Merge the spans, then replace each merged span in ``text`` with ``replacement``."""
    boundaries = [
        0,
        *(boundary for span in merge_spans(spans) for boundary in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
