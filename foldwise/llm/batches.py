"""Cutting batches of texts into slices whose size doesn't depend on how long single texts are."""

from __future__ import annotations

from collections.abc import Iterator


def slices(texts: list[str], chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive slices, each closed by the text that fills ``chars`` characters."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= chars or i == len(texts) - 1:
            yield start, i + 1
            start, total = i + 1, 0
