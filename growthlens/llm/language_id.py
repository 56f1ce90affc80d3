"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, most frequent
first. A text gets the language whose profile its own list resembles most:
the distance sums, over the text's n-grams, how far each is out of place.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
LONGEST_GRAM = 3
UNDETERMINED = "und"
#: So many scored texts must there be of a length to judge others by them.
LEAST_SCORED = 20
#: Texts of a known language reach this share of the median score at their
#: length; letter noise and most other languages stay below it.
LEAST_SHARE = 0.45


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def gram_codes(text: str | None) -> np.ndarray:
    """Codes of all n-grams of a text's lower-cased words, with repeats.

    Runs of anything but letters count as one space; n-grams may begin or end
    with it but not span it.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]])
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    grams = [points[points != 0]]
    for n in range(2, LONGEST_GRAM + 1):
        inner = np.ones(max(len(points) - n + 1, 0), bool)
        code = np.zeros(len(inner), np.int64)
        for i in range(n):
            part = points[i:len(points) - n + 1 + i]
            code = code << 21 | part
            if 0 < i < n - 1:
                inner &= part != 0
        grams.append(code[inner & (code != 0)])
    return np.concatenate(grams)


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    return codes[np.lexsort((codes, -counts))[:PROFILE_SIZE]]


class RankProfiles:
    """The n-gram profiles of the languages learned from."""

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.languages = sorted(profiles)
        self._sorted = []
        for language in self.languages:
            order = np.argsort(profiles[language])
            self._sorted.append((profiles[language][order], order))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Best language and 1 minus its distance as a share of the largest
        possible; equal distances go to the first language by name."""
        codes = gram_codes(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        own = ranked(*np.unique(codes, return_counts=True))
        places = np.arange(len(own))
        distances = []
        for known, ranks in self._sorted:
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            off = np.where(known[at] == own, np.abs(ranks[at] - places), PROFILE_SIZE)
            distances.append(np.minimum(off, PROFILE_SIZE).sum() / (PROFILE_SIZE * len(own)))
        best = int(np.argmin(distances))
        return self.languages[best], 1.0 - float(distances[best])


def _known(labelled: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of all rows that have both."""
    return labelled.where("lang is not null and text is not null").select("lang", "text")


def learn_profiles(labelled: DataFrame) -> RankProfiles:
    """Profiles from all rows of ``text`` and non-null ``lang``.

    Every n-gram of every text is counted. Only the profiles reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            langs = batch["lang"].to_pylist()
            codes = [gram_codes(t) for t in batch["text"].to_pylist()]
            for lang in set(langs):
                grams, n = np.unique(np.concatenate([c for c, x in zip(codes, langs) if x == lang]),
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                    names=["lang", "gram", "n"])

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (_known(labelled).mapInArrow(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place"))
    profiles: dict[str, list[int]] = {}
    for row in top.select("lang", "gram").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return RankProfiles({lang: np.array(grams, np.int64) for lang, grams in profiles.items()})


class KnownLanguages:
    """Tells texts in one of the learned languages from all others.

    ``medians`` holds the median score of labelled texts by the bit length of
    their number of characters; other lengths are judged by those next to them.
    """

    def __init__(self, profiles: RankProfiles, medians: dict[int, float]) -> None:
        self._profiles, self._sizes = profiles, sorted(medians)
        self._least = [LEAST_SHARE * medians[size] for size in self._sizes]

    def accepts(self, text: str | None) -> bool:
        """Whether a text has a letter and resembles a learned language about
        as much as labelled texts of its length do. Where too few are labelled
        to tell, or none, every text with a letter is accepted."""
        if not self._profiles.languages:
            return any(map(str.isalpha, text or ""))
        language, score = self._profiles.identify(text)
        if language == UNDETERMINED:
            return False
        return not self._sizes or score >= np.interp(len(text).bit_length(), self._sizes, self._least)


def learn_known_languages(labelled: DataFrame, profiles: RankProfiles) -> KnownLanguages:
    """Score all texts that ``profiles`` were learned from.

    Their beginnings are scored too, so that short texts are measured by short
    ones even if all labelled texts are long. Only medians reach the driver.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch["text"].to_pylist():
                for part in {text, *(text[:4 << i] for i in range(7))}:
                    language, value = profiles.identify(part)
                    if language != UNDETERMINED:
                        found[len(part).bit_length(), round(100 * value)] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.int64()), pa.array([k[1] for k in found], pa.int64()),
                 pa.array(list(found.values()), pa.int64())], names=["size", "percent", "n"])

    medians = (_known(labelled).mapInArrow(score, "size long, percent long, n long").groupBy("size")
               .agg(F.percentile("percent", 0.5, F.col("n")).alias("median"), F.sum("n").alias("n"))
               .where(F.col("n") >= LEAST_SCORED).collect())
    return KnownLanguages(profiles, {row["size"]: row["median"] / 100 for row in medians})


def identify_languages(docs: DataFrame, profiles: RankProfiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from whole texts.

    Null texts and texts without a letter get ``und`` and 0. Only ``doc_id``
    and ``text`` are read; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.identify(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth, by checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
