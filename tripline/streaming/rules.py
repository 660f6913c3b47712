"""Preview and deploy analyst-defined SQL rules on streaming topics."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tripline import schemas
from tripline.config import ALLOWED_DELAY, DEFAULT_RULES, Rules
from tripline.functions.scoring import chain_time
from tripline.intel import InlineIntel, Intel
from tripline.operators.alerts import with_shape
from tripline.operators.custom_rules import InvalidRuleError, SqlRuleEngine
from tripline.sources.topics import Topic
from tripline.streaming.clock import EVENT_TIME, register_logged_time
from tripline.streaming.intake import MessageValidator
from tripline.streaming.job import Job, Sink
from tripline.streaming.preview import Preview


@dataclass(frozen=True)
class StreamingRule:
    """A rule that runs ``sql`` over the topics in ``sources``, with built-in functions and an optional ``functions`` file.

    Each topic is exposed as a table with ``-`` replaced by ``_``, such as ``web_logs``. It has the declared fields,
    ``record_id`` (the message ID) and ``arrived_at``. ``attack_chains`` has the fields of all schema variants, the
    record's variant as ``shape``, and its event time as ``timestamp``. Windows on ``timestamp`` close once event time
    is ``delay`` past their end. Spark treats times before 1970 as late; to include them, window on ``event_time`` and
    select ``logged_time(window.end)``. Messages timestamped more than ``max_lead`` after their arrival are rejected.
    """

    sql: str
    sources: Mapping[str, Topic]
    functions: str | None = None
    intel: Intel = field(default_factory=InlineIntel)
    rules: Rules = DEFAULT_RULES
    delay: timedelta = ALLOWED_DELAY
    max_lead: timedelta | None = None

    def deploy(self, job: Job, sink: Topic) -> None:
        """Publish the results and quarantine rejected messages. ``InvalidRuleError`` is raised before any output."""
        validators = self._screens()
        self._start(job, self._findings(job, validators), sink.publish)
        for name, validator in validators.items():
            validator.quarantine(job, name)

    def preview(self, job: Job, echo_rows: int = 0) -> Preview:
        """Preview the rule's results as they arrive, using a separate checkpoint and publishing nothing."""
        preview_job = job.child(f"trial-{uuid.uuid4().hex}")
        findings = self._findings(preview_job, self._screens())
        preview = Preview(preview_job, findings.schema, echo_rows)
        self._start(preview_job, findings, preview.show)
        return preview

    def _screens(self) -> dict[str, MessageValidator]:
        return {
            name: MessageValidator(source, schemas.TOPICS[name], self.max_lead)
            for name, source in self.sources.items()
        }

    def _findings(
        self, job: Job, validators: Mapping[str, MessageValidator]
    ) -> DataFrame:
        tables = {}
        time_column = EVENT_TIME if "logged_time" in self.sql.lower() else "timestamp"
        if time_column == EVENT_TIME:
            register_logged_time(job.spark)
        for name, validator in validators.items():
            events = validator.events()
            if name == schemas.CHAIN_TOPIC:
                events = with_shape(events).withColumn("timestamp", chain_time())
            tables[name.replace("-", "_")] = job.on_event_time(
                events, self.delay, time_column
            )
        engine = SqlRuleEngine(job.spark, tables, self.intel, self.rules)
        if self.functions:
            engine.add_functions_from(self.functions)
        return engine.run(self.sql)

    @staticmethod
    def _start(job: Job, findings: DataFrame, sink: Sink) -> None:
        try:
            job.start_timed("rule", findings, sink)
        except AnalysisException as error:
            raise InvalidRuleError(
                f"The rule cannot run on a stream: {str(error).strip().splitlines()[0]}"
            ) from error
