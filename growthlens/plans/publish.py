"""One run that reads every raw table and publishes the clean tables, their
quarantines, the shared facts and the report tables.

Layout: every run writes a snapshot folder ``<target>/run=<run id>/`` with one
Parquet table per name. A table is written to a private staging folder and
renamed into place only when complete, so no reader ever sees it half
written. A run marks itself complete with ``_COMPLETE`` once every table is
in place; :func:`latest_run` and :func:`read_published` only read complete
runs.

Restarting after a stop resumes the newest run if it is incomplete and its
source files are still the same: tables already in place are kept, the rest
are written, so nothing is written twice and no run mixes two inputs.

Each stage reads the tables the previous stage wrote, which cuts lineage:
a lost executor only recomputes work since the last written table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import acquisition, cohorts, engagement, monetization, quality, sessions
from growthlens.plans.files import FileSystem
from growthlens.plans.step_tables import StepTables
from growthlens.plans.tables import ShopTables
from growthlens.sources import clean

STARTED, COMPLETE = "_STARTED", "_COMPLETE"

# Clean tables: name -> attribute of ShopTables.
CLEAN_TABLES = {
    "load_campaigns": "campaigns",
    "load_ad_stats": "ad_stats",
    "load_app_users": "users",
    "load_activity": "activity",
    "merge_purchase_changes": "orders",
    "load_purchase_lines": "lines",
    "load_products": "products",
}
QUARANTINES: dict[str, Callable[[ShopTables], DataFrame]] = {
    "quarantine_ad_stats": lambda t: clean.quarantined_ad_stats(t.raw("ad_stats")),
    "quarantine_activity": lambda t: clean.quarantined_activity(t.raw("activity")),
    "quarantine_purchase_lines": lambda t: clean.quarantined_purchase_lines(
        t.raw("purchase_lines")),
}
FACT_TABLES = {
    "build_user_days": "user_days",
    "build_order_facts": "order_facts",
    "build_user_facts": "user_facts",
    "build_campaign_totals": "campaign_totals",
}
REPORTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "data_quality_report": quality.data_quality_report,
    "marketing_kpi_report": acquisition.marketing_kpi_report,
    "channel_scorecard": acquisition.channel_scorecard,
    "engagement_trend": engagement.engagement_trend,
    "monetization_trend": monetization.monetization_trend,
    "cohort_matrix": cohorts.cohort_matrix,
    "segment_revenue": cohorts.segment_revenue,
}
# How each clean table is laid out on disk: clean activity is split into one
# folder per activity date; AQE's rebalance keeps the files of each date few
# and evenly sized.
PARTITION_COLUMNS = {"load_activity": "activity_date"}


def _run_dir(target: str, run_id: str) -> str:
    return f"{target.rstrip('/')}/run={run_id}"


def _runs(fs: FileSystem, target: str) -> list[dict]:
    """What each run under ``target`` noted at its start, newest first."""
    starts = [f"{target.rstrip('/')}/{name}/{STARTED}" for name in fs.children(target) if name.startswith("run=")]
    return sorted((json.loads(fs.read_text(path)) for path in starts if fs.exists(path)),
                  key=lambda run: run["started"], reverse=True)


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Id of the complete run under ``target`` that started last."""
    fs = FileSystem(spark, target)
    return next((run["id"] for run in _runs(fs, target)
                 if fs.exists(f"{_run_dir(target, run['id'])}/{COMPLETE}")), None)


def read_published(spark: SparkSession, target: str, name: str,
                   run_id: str | None = None) -> DataFrame:
    """A published table of the newest (or the given) complete run."""
    run_id = run_id or latest_run(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"no complete run under {target}")
    return spark.read.parquet(f"{_run_dir(target, run_id)}/{name}")


def _start_run(fs: FileSystem, target: str, source: str, run_id: str | None) -> str:
    """Id of the run to write: the given one, else the newest if it is
    incomplete and read the same source files, else a new one."""
    runs = _runs(fs, target)
    if run_id is None and runs and runs[0]["source"] == source and not fs.exists(
            f"{_run_dir(target, runs[0]['id'])}/{COMPLETE}"):
        return runs[0]["id"]
    now = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%fZ")
    known = next((run for run in runs if run["id"] == run_id), None)
    if known is None:
        run_id = run_id or now
        fs.write_text(f"{_run_dir(target, run_id)}/{STARTED}",
                      json.dumps({"id": run_id, "started": now, "source": source}))
    elif known["source"] != source:
        raise ValueError(f"the source files have changed since run {run_id} started")
    return run_id


class _Publisher:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.fs, self.root = spark, FileSystem(spark, root), root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` unless this run already has it, and
        return the written table, its columns in the order of ``df``."""
        final = self.path(name)
        if not self.fs.exists(f"{final}/_SUCCESS"):
            staging = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
            part = PARTITION_COLUMNS.get(name)
            writer = (df.hint("rebalance", part) if part else df).write.mode("error")
            if part:
                writer = writer.partitionBy(part)
            writer.parquet(staging)
            self.fs.rename(staging, final)
        return self.spark.read.parquet(final).select(df.columns)


def unwritten_table(t: ShopTables, name: str) -> DataFrame:
    """The clean, fact, session or report table ``name``, computed from the tables of ``t``."""
    attribute = (CLEAN_TABLES | FACT_TABLES).get(name)
    reports = REPORTS | {"sessionize_activity": sessions.sessionize_activity}
    return getattr(t, attribute) if attribute else reports[name](t)


def publish_table(spark: SparkSession, source_dir: str, name: str, folder: str) -> DataFrame:
    """Write one clean, fact, session or report table to ``folder``, with its
    quarantine if it has one, and return the written table.

    A table already there is kept as long as the source files stay the same, so
    that a stopped job can be repeated, and replaced once they have changed."""
    store, source = StepTables(spark, folder), FileSystem(spark, source_dir).digest(source_dir)
    t = ShopTables.from_raw(spark, source_dir)
    table = unwritten_table(t, name)
    if store.notes.get(name) != source:
        quarantine = name.replace("load_", "quarantine_")
        build = {name: table} | ({quarantine: QUARANTINES[quarantine](t)} if quarantine in QUARANTINES else {})
        written = {n: [store.write(n, df.hint("rebalance", PARTITION_COLUMNS[n]) if n in PARTITION_COLUMNS else df,
                                   PARTITION_COLUMNS.get(n))] for n, df in build.items()}
        store.finish(written, {name: source})
    return store.read(name, table.schema)


def publish_reports(spark: SparkSession, source_dir: str, target: str,
                    run_id: str | None = None) -> DataFrame:
    """Publish every clean, quarantine, fact and report table of one run.

    Returns one row per query-named table with its row count.
    """
    fs = FileSystem(spark, target)
    source = FileSystem(spark, source_dir).digest(source_dir)
    pub = _Publisher(spark, _run_dir(target, _start_run(fs, target, source, run_id)))
    t = ShopTables.from_raw(spark, source_dir)
    written: dict[str, DataFrame] = {}

    for name, attr in CLEAN_TABLES.items():
        written[name] = pub.publish(name, getattr(t, attr))
    for name, build in QUARANTINES.items():
        pub.publish(name, build(t))
    # Facts and reports read the written clean tables, not the raw input.
    for name, attr in CLEAN_TABLES.items():
        t.use(attr, written[name])
    for name, attr in FACT_TABLES.items():
        written[name] = pub.publish(name, getattr(t, attr))
        t.use(attr, written[name])
    for name, report in REPORTS.items():
        written[name] = pub.publish(name, report(t))

    counts = [(name, written[name].count()) for name in written]
    if not fs.exists(f"{pub.root}/{COMPLETE}"):
        fs.write_text(f"{pub.root}/{COMPLETE}", json.dumps(dict(counts), indent=1))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
