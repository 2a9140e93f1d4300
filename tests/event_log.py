"""Helpers for collecting task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_rows_read(
    action: Callable[[], object], spark: SparkSession, log_dir: Path
) -> int:
    """Run ``action``, logging events to a new ``log_dir``, and sum its tasks' input rows."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(action, spark, log_dir)
    )


def collect_task_metrics(
    action: Callable[[], object], spark: SparkSession, log_dir: Path
) -> list[dict]:
    """Run ``action``, logging events to a new ``log_dir``, and return each task's metrics."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
