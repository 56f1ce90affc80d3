"""Dropping documents by a decision on their text, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_texts(docs: DataFrame, keep: Callable[[str | None], bool]) -> DataFrame:
    """The rows whose ``text`` (null included) ``keep`` accepts; all columns stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(t.as_py()) for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
