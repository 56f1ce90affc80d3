"""Document fingerprints by winnowing, in Spark's own functions.

Every run of ``GRAM`` words is hashed; of each ``WINDOW`` neighbouring hashes
the smallest is kept, the rightmost of equals, with its position. Any two
texts that share a passage of at least GRAM + WINDOW - 1 words therefore keep
a common hash, and the positions tell where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 4

#: Runs of digits and of alphabetic scripts (Latin to Sinhala, Georgian to
#: extended Greek), without the punctuation among them. Any other letter, as in
#: scripts without spaces, is a word.
WORD = r"[0-9a-z[\u00B5-\u0DFF\u10A0-\u1FFF&&[\p{L}\p{M}\p{N}]]]+|[\p{L}\p{M}\p{N}]"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with column ``name``: an array of (hash, position) structs in
    order of position, which counts words from 0.

    Case and punctuation don't matter unless a text has no words, when the
    text itself is hashed. A text shorter than a gram is hashed whole. Null
    counts as empty. A column that has the chosen name is replaced.
    """
    words, packed, least = (f"_{name}_{part}" for part in ("words", "packed", "least"))
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    # Hash above, position from the end below: the minimum of two packed
    # numbers is the smaller hash or, of equals, the one further right.
    df = (df.withColumn(words, F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)))
          .withColumn(words, F.expr(f"if(size({words}) = 0, array(lower(coalesce(`{text}`, ''))), {words})"))
          .withColumn(packed, F.expr(
              f"transform(sequence(0, greatest(size({words}) - {GRAM}, 0)), i -> "
              f"shiftleft(cast(hash(slice({words}, i + 1, {GRAM})) as bigint), 32) + (4294967295 - i))")))
    covered = 1
    while covered < WINDOW:
        step = min(covered, WINDOW - covered)
        df = df.withColumn(least, F.expr(
            f"zip_with({packed}, slice({packed}, {step + 1}, greatest(size({packed}) - {step}, 0)),"
            f" (a, b) -> least(a, b))")).withColumn(packed, F.col(least))
        covered += step
    kept = (f"array_distinct(slice({packed}, 1, greatest(size({packed}) - {WINDOW - 1}, 1)))")
    return (df.withColumn(name, F.expr(
        f"transform({kept}, v -> struct(cast(shiftright(v, 32) as int) as hash,"
        f" cast(4294967295 - (v & 4294967295) as int) as position))"))
        .drop(words, packed, least))


def likeness(one: str, other: str) -> Column:
    """Share of the hashes of two fingerprints that both have, 0 to 1."""
    return F.expr(f"size(array_intersect({one}.hash, {other}.hash)) / size(array_union({one}.hash, {other}.hash))")


def digest(fingerprint: str) -> Column:
    """A fingerprint as 32 hexadecimal digits; equal fingerprints have equal digests."""
    return F.md5(F.to_json(fingerprint))
