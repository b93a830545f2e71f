"""Text spans as half-open ``[start, end)`` ranges of code point offsets."""

from collections.abc import Iterable
from typing import NamedTuple

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A matched range of text, labelled with its kind."""

    kind: str
    start: int
    end: int


def apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits. Overlapping edits are merged and use the first one's replacement."""
    parts, pos = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= pos:
            parts += text[pos:start], replacement
        pos = max(pos, end)
    return "".join([*parts, text[pos:]])


def build_mask_edits(spans: Iterable[Span]) -> list[tuple[int, int, str]]:
    """Build edits that replace each span with a ``[KIND]`` placeholder."""
    return [(span.start, span.end, f"[{span.kind.upper()}]") for span in spans]
