"""Spark session configuration for the library's jobs."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than the default cache size of 100, so all would be recompiled each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("wattshed").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they are shipped with the tasks that call them.

    Executors then need numpy and pyarrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
