"""The configured flow runs the switched-on steps and reuses stored features."""

from __future__ import annotations

from sensorframe.plans import flow, pipeline


def test_flow_without_models_reports_its_steps(spark, small_dir):
    config = {"ingest": True, "build_features": True, "evaluate": False}
    log = {r.model: r.value for r in flow.run_configured_flow(spark, small_dir, config).collect()}
    assert set(log) == {"ingest", "build_features"}
    features = pipeline.resume_features(spark, small_dir)
    assert log["build_features"] == features.count() > 0
    again = {r.model: r.value for r in flow.run_configured_flow(spark, small_dir, config).collect()}
    assert again == log
