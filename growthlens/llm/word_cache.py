"""The token ids of words, found once per worker for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

#: Words kept before the cache starts anew, and characters of the longest word
#: kept. Both bound a worker's memory.
CACHED_WORDS, LONGEST_CACHED = 1_000_000, 32


class WordCache(dict[str, bytes]):
    """Looks up the bytes of a word's ids; ``encode`` finds those of new words."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids
