"""Where jobs write their tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyspace.session import checkpoint_dir

OUTPUT_DIR_KEY = "tallyspace.output.dir"


def output_dir(spark: SparkSession) -> str:
    """The folder jobs write tables to: ``tallyspace.output.dir`` or ``<checkpoint dir>/tables``."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/tables"
