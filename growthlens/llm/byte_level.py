"""Token ids of byte-level vocabularies, for texts of any kind and length."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level vocabularies of this kind part a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Runs of white space on which the pattern would have to try back too often.
LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{4096,}")


class ByteLevelEncoder:
    """Encodes with a vocabulary given as the rank of each token's bytes.

    ``added`` lists tokens that a text may hold literally, with their ids.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]) -> None:
        self._parted = tiktoken.Encoding("parted", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit numbers. White space before a word gives its
        last character to what follows, so longer runs are encoded up to there."""
        found, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += [self._parted.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      self._whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        found.append(self._parted.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(found).astype("<u4") if at else found[0].astype("<u4")


@lru_cache(1)
def load_ranks(ranks_file: str, added_token: str) -> ByteLevelEncoder:
    """An encoder for a file of tokens in base64 and their ids, one per line;
    ``added_token`` gets the id after the last."""
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return ByteLevelEncoder(ranks, {added_token: len(ranks)})
