"""The publishing run writes every table once, completes, and resumes."""

from __future__ import annotations

import os

import pytest

from growthlens import jobs
from growthlens.plans import publish
from growthlens.plans.step_tables import StepTables
from growthlens.sources import clean
from growthlens.sources.raw import RAW_SCHEMAS
from tests.shop import money, write_shop


def test_publish_and_resume(spark, tmp_path):
    source = str(tmp_path / "raw")
    write_shop(spark, source)
    target = str(tmp_path / "published")
    out = {r.table_name: r.rows for r in publish.publish_reports(spark, source, target,
                                                                  run_id="r1").collect()}
    assert len(out) == 18
    assert out["load_app_users"] == 6 and out["build_order_facts"] == 5
    assert out["data_quality_report"] == 17
    run = os.path.join(target, "run=r1")
    assert os.path.exists(os.path.join(run, "_COMPLETE"))
    assert os.path.isdir(os.path.join(run, "quarantine_ad_stats"))
    assert publish.latest_run(spark, target) == "r1"
    staged = sorted(os.listdir(os.path.join(run, "_staging")))
    assert staged == []
    # A second run with the same id finds every table in place and rewrites none.
    again = {r.table_name: r.rows for r in publish.publish_reports(spark, source, target,
                                                                    run_id="r1").collect()}
    assert again == out
    assert sorted(os.listdir(os.path.join(run, "_staging"))) == []
    assert publish.read_published(spark, target, "channel_scorecard").count() == out[
        "channel_scorecard"]


def test_stopped_run_is_resumed_unless_its_source_changed(spark, tmp_path, monkeypatch):
    source, target = str(tmp_path / "raw"), str(tmp_path / "published")
    write_shop(spark, source)

    def stop(t):
        raise RuntimeError("stopped")

    def stopped_run(run_id=None):
        with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
            m.setitem(publish.QUARANTINES, "quarantine_ad_stats", stop)
            publish.publish_reports(spark, source, target, run_id)

    stopped_run("z-first")
    kept = os.stat(os.path.join(target, "run=z-first", "load_activity", "_SUCCESS")).st_mtime_ns
    assert publish.latest_run(spark, target) is None
    publish.publish_reports(spark, source, target)
    assert publish.latest_run(spark, target) == "z-first"
    assert os.stat(os.path.join(target, "run=z-first", "load_activity", "_SUCCESS")).st_mtime_ns == kept

    stopped_run()
    spark.read.parquet(f"{source}/products.parquet").limit(1).write.parquet(f"{source}/more.parquet")
    with pytest.raises(ValueError, match="changed"):
        publish.publish_reports(spark, source, target, "z-first")
    publish.publish_reports(spark, source, target)
    assert len([n for n in os.listdir(target) if n.startswith("run=")]) == 3
    # The newest run counts, whatever its name.
    assert publish.latest_run(spark, target) != "z-first"


def test_single_table_is_written_with_its_quarantine(spark, tmp_path):
    source, folder = str(tmp_path / "raw"), str(tmp_path / "tables")
    write_shop(spark, source)
    table = jobs.load_activity(spark, source, folder)
    assert table.columns == clean.ACTIVITY_COLUMNS
    assert sorted(n for n in os.listdir(folder) if n[0] != "_") == ["load_activity", "quarantine_activity"]
    assert jobs.sessionize_activity(spark, source, folder).count() > 0
    assert StepTables(spark, folder).folders("sessionize_activity")


def test_single_table_follows_its_source(spark, tmp_path):
    source, folder = str(tmp_path / "raw"), str(tmp_path / "tables")
    write_shop(spark, source)
    assert jobs.load_products(spark, source, folder).count() == 2
    written = StepTables(spark, folder).folders("load_products")
    jobs.load_products(spark, source, folder)
    assert StepTables(spark, folder).folders("load_products") == written
    more = spark.createDataFrame([(3, "Toys", "A ball", money("5.00"), money("1.00"))], RAW_SCHEMAS["products"])
    more.write.mode("append").parquet(f"{source}/products.parquet")
    # A writer that stopped half-way leaves a step file without an end.
    (tmp_path / "tables" / "_steps" / "00000002.json").write_text('{"tables": {"load_pro')
    assert jobs.load_products(spark, source, folder).count() == 3
    assert jobs.load_products(spark, source, folder).count() == 3
