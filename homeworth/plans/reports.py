"""Log job reports and write them to the job's output directory."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import SparkSession

from homeworth.sources import storage

Report = dict[str, Any]

logger = logging.getLogger("homeworth")


def publish_report(spark: SparkSession, output: str, report: Report) -> Report:
    """Write and log ``report.json``. Jobs do this last, so the file also serves as a completion marker."""
    storage.write_json(spark, f"{output}/report.json", report)
    logger.info("%s: %s", output, report)
    return report
