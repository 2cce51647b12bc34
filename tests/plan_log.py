"""Capture the physical plans of all executed queries, including intermediate writes, from Spark's event log."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}
EXCLUDED_EVENTS = (
    "TaskStart TaskEnd StageSubmitted StageCompleted JobStart JobEnd".split()
)


def get_event_log_config(log_dir: Path) -> dict[str, str]:
    aqe_update_event = (
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
    )
    excluded_patterns = [
        aqe_update_event,
        *(f"SparkListener{event_type}" for event_type in EXCLUDED_EVENTS),
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(excluded_patterns),
    }


class QueryPlanLog:
    """Tail the event log of a session configured with `get_event_log_config`. `watch` is thread-safe."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        (self._file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
        self._read_bytes = 0
        self._steps = defaultdict(set)
        self._reading = Lock()

    @contextmanager
    def watch(self) -> Iterator[set[str]]:
        """Yield a set that is populated on exit with the names of operators run by this thread and its workers."""
        tag, operator_names = uuid.uuid4().hex, set()
        self._context.addJobTag(tag)
        try:
            yield operator_names
        finally:
            self._context.removeJobTag(tag)
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with self._reading:
            self._catch_up()
            operator_names |= self._steps.pop(tag)

    def _catch_up(self) -> None:
        with self._file.open("rb") as log:
            log.seek(self._read_bytes)
            for line in log:
                if not line.endswith(b"\n"):
                    return
                self._read_bytes += len(line)
                if b"SQLExecutionStart" in line[:100]:
                    event = json.loads(line)
                    for tag in event["jobTags"]:
                        self._steps[tag].update(
                            _iter_operator_names(event["sparkPlanInfo"])
                        )


def _iter_operator_names(node: dict) -> Iterator[str]:
    yield node["nodeName"].strip()
    for child in node["children"]:
        yield from _iter_operator_names(child)
