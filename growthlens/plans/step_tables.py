"""Tables that change together, one step at a time.

Every step writes its rows to new folders, which no reader sees until the
step's file names them. The file is created last and never replaced, so a stop
at any point leaves the tables as they were before the step, and of two steps
begun at once one fails and can be repeated.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from growthlens.plans.files import FileSystem

STEPS = "_steps"


class StepTables:
    """The tables in ``folder`` as of its last complete step."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder.rstrip("/")
        self._fs = FileSystem(spark, folder)
        self.notes: dict = {}
        self._tables: dict[str, list[str]] = {}
        steps = sorted((n for n in self._fs.children(f"{self._folder}/{STEPS}") if n.endswith(".json")), reverse=True)
        #: Number of the step that is written next.
        self.next_step = int(steps[0].split(".")[0]) + 1 if steps else 1
        for name in steps:
            text = self._fs.read_text(f"{self._folder}/{STEPS}/{name}")
            if text.endswith("}\n"):  # else the writer stopped half-way
                state = json.loads(text)
                self.notes, self._tables = state["notes"], state["tables"]
                break

    def folders(self, table: str) -> list[str]:
        return self._tables.get(table, [])

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All rows of ``table``; none if it has not been written."""
        if not self.folders(table):
            return self._spark.createDataFrame([], schema)
        paths = [f"{self._folder}/{f}" for f in self.folders(table)]
        return self._spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def write(self, table: str, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write ``rows`` to a new folder and return its name for :meth:`finish`."""
        name = f"{table}/{self.next_step:08d}-{uuid.uuid4().hex}"
        writer = rows.write.mode("error")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{self._folder}/{name}")
        return name

    def finish(self, tables: dict[str, list[str]], notes: dict | None = None) -> None:
        """Complete the step: ``tables`` now consist of the given folders, all
        others stay as they are."""
        after = self._tables | tables
        notes = self.notes | (notes or {})
        self._fs.write_text(f"{self._folder}/{STEPS}/{self.next_step:08d}.json",
                            json.dumps({"tables": after, "notes": notes}) + "\n", replace=False)
        self.next_step, self._tables, self.notes = self.next_step + 1, after, notes
