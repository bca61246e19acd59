"""Job run log, stored as one small JSON file per event so entries survive a crash on any file system."""

import datetime
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources import storage

logger = logging.getLogger(__name__)

_SCHEMA = "run_id string, run_date date, logged_at timestamp, stage string, outcome string, detail string"


class RunLog:
    """Event log for one run. As a context manager, logs the ``run`` stage as started, then succeeded or failed."""

    def __init__(
        self, spark: SparkSession, output: str, run_date: datetime.date | None = None
    ) -> None:
        self._spark = spark
        self._folder = f"{output}/run_log"
        self._run_date = run_date or datetime.date.today()
        self._run_id = uuid.uuid4().hex

    def record(self, stage: str, outcome: str, detail: str | None = None) -> None:
        """Log the outcome of a stage."""
        entry = {
            "run_id": self._run_id,
            "run_date": self._run_date.isoformat(),
            "logged_at": datetime.datetime.now(datetime.timezone.utc).isoformat(),
            "stage": stage,
            "outcome": outcome,
            "detail": detail,
        }
        logger.info("run %s of %s: %s %s", self._run_id, self._run_date, stage, outcome)
        file_name = (
            f"{self._run_date}-{self._run_id}-{stage.replace('/', '-')}-{outcome}.json"
        )
        storage.write_text(
            self._spark, f"{self._folder}/{file_name}", json.dumps(entry)
        )

    def __enter__(self) -> "RunLog":
        self.record("run", "started")
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is None:
            self.record("run", "succeeded")
        else:
            self.record("run", "failed", f"{kind.__name__}: {error}")


def read_run_log(spark: SparkSession, output: str) -> DataFrame:
    """Read all events logged under ``output``. A killed run has a start event but no final outcome."""
    return spark.read.schema(_SCHEMA).json(f"{output}/run_log")
