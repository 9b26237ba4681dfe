"""Plain versions of what the operators compute, for comparison."""

from __future__ import annotations

import re


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def similar_groups(documents: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Per key the size of its shingle set, and the smallest key that links reach from it."""
    sets = {key: shingles(text, size) for key, text in documents}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}
