"""Orchestrate the daily pipeline from landed files to warehouse tables."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weathermart.config import UK_RULES, Rules
from weathermart.jobs.gold import PublishBlockedError, build_gold
from weathermart.jobs.measures import measure_gold, measure_silver
from weathermart.jobs.silver import build_silver
from weathermart.jobs.staging import stage_sources
from weathermart.sources.feeds import DEFAULT_FEED_FILES, FeedFiles
from weathermart.sources.scratch import scratch_scope
from weathermart.sources.sinks import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRefresh:
    """A full refresh. Each stage overwrites its output, so an interrupted run is safe to repeat.

    The fields up to ``rules`` are passed to ``stage_sources``, ``build_silver`` and
    ``build_gold``. A failed stage is retried up to ``retries`` times, ``retry_seconds`` apart,
    which also gives late files time to land. Check failures are deterministic and are not retried.
    """

    landing: str
    staging: str
    silver_dir: str
    warehouse: Warehouse
    checks_path: str | None = None
    names: FeedFiles = DEFAULT_FEED_FILES
    retail_format: str = "parquet"
    multiline: bool = False
    rules: Rules = UK_RULES
    retries: int = 2
    retry_seconds: float = 60.0

    def run(self, spark: SparkSession) -> DataFrame:
        """Run the stages in order, stopping on failure; return metrics for the seven datasets."""
        stages = {
            "staging": lambda: stage_sources(
                spark,
                self.landing,
                self.staging,
                self.names,
                self.retail_format,
                self.multiline,
            ),
            "silver": lambda: build_silver(
                spark, self.staging, self.silver_dir, self.rules
            ),
            "gold": lambda: build_gold(
                spark, self.silver_dir, self.warehouse, self.checks_path
            ),
        }
        for name, stage in stages.items():
            self._run_stage(spark, name, stage)
        return measure_silver(spark, self.silver_dir).union(
            measure_gold(spark, self.warehouse)
        )

    def _run_stage(
        self, spark: SparkSession, name: str, stage: Callable[[], object]
    ) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                with scratch_scope(spark):
                    stage()
            except Exception as error:
                if not retries_left or isinstance(error, PublishBlockedError):
                    raise
                log.exception(
                    "%s failed; trying again in %g s", name, self.retry_seconds
                )
                time.sleep(self.retry_seconds)
            else:
                log.info("%s finished", name)
                return
