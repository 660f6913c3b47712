"""Input and late-row metrics for a windowed streaming stage."""

import json
import logging
import threading

from pyspark.sql.streaming import StreamingQuery

from tripline.sources.files import HadoopFileSystem

_LOG = logging.getLogger(__name__)


class ProgressTracker:
    """Tracks a stage's micro-batch progress reports and persists late-row counts in ``late_counts_dir``.

    ``rows`` is the number of rows read in this run, and ``latest`` is their maximum event time in microseconds.
    """

    def __init__(self, late_counts_dir: HadoopFileSystem):
        self.rows = 0
        self.latest: int | None = None
        self._late = late_counts_dir
        self._last_batch = -1
        self._lock = threading.Lock()

    def catch_up(self, query: StreamingQuery) -> None:
        """Process the progress reports added since the last call. Spark retains only the most recent 100."""
        with self._lock:
            new_reports = []
            for java_progress in reversed(query._jsq.recentProgress()):
                report = json.loads(java_progress.json())
                if report["batchId"] <= self._last_batch:
                    break
                if "addBatch" in report["durationMs"]:
                    new_reports.append(report)
            for report in reversed(new_reports):
                self._take(report)

    def late_rows(self) -> int:
        """Return the number of late rows dropped across all runs. Pre-aggregated rows count as one."""
        return sum(int(self._late.read_text(name)) for name in self._late.children())

    def _take(self, report: dict) -> None:
        self._last_batch = report["batchId"]
        for metric in report.get("observedMetrics", {}).values():
            self.rows += metric.get("rows") or 0
            self.latest = max(
                {self.latest, metric.get("latest")} - {None}, default=None
            )
        dropped_count = sum(
            operator["numRowsDroppedByWatermark"]
            for operator in report["stateOperators"]
        )
        if dropped_count and not self._late.exists(str(self._last_batch)):
            _LOG.warning(
                "Micro-batch %d dropped %d rows whose windows had closed",
                self._last_batch,
                dropped_count,
            )
            self._late.write_text(str(self._last_batch), str(dropped_count))
