"""Remembering what a function returns for a word.

Texts repeat their words, so an exact result per word is computed once and
looked up afterwards. The memory is bounded: it is emptied when full, and long
words are never kept.
"""

from __future__ import annotations

from collections.abc import Callable

MOST_WORDS = 400_000
LONGEST_KEPT = 48


class WordMemory(dict):
    """``memory[word]`` is ``compute(word)``, remembered for up to ``most`` short words."""

    def __init__(self, compute: Callable[[str], object], most: int = MOST_WORDS):
        super().__init__()
        self.compute = compute
        self.most = most

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value
