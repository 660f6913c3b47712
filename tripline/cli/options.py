"""Shared CLI options and helpers that resolve them to topics, lookups and config objects."""

import argparse
import json
from collections.abc import Collection
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tripline import schemas
from tripline.config import (
    ALLOWED_DELAY,
    ALLOWED_LEAD,
    DEFAULT_RULES,
    RiskWeights,
    Rules,
)
from tripline.intel import InlineIntel, Intel, load_intel
from tripline.operators.stores import IntelStore
from tripline.sources.compaction import TARGET_BYTES
from tripline.sources.topics import Topic, open_topic
from tripline.streaming.detection import OutputTopics, TimingConfig
from tripline.streaming.job import RunMode

TOPIC_HELP = "A TOPIC is kafka://SERVERS/NAME, a folder of JSON lines, or ARCHIVE#NAME for messages kept in Parquet."


class Options(argparse.Namespace):
    """Parsed command-line arguments and the command's Spark session."""

    spark: SparkSession

    def topic(self, option_name: str) -> Topic:
        """Open the topic set by ``option_name``."""
        return open_topic(self.spark, getattr(self, option_name))

    def topics(
        self, topic_names: Collection[str] = schemas.LOG_TOPICS
    ) -> dict[str, Topic]:
        """Open the topics in ``topic_names`` that were set on the command line. At least one is required."""
        option_names = {name: name.replace("-", "_") for name in topic_names}
        topics = {
            name: self.topic(option)
            for name, option in option_names.items()
            if getattr(self, option)
        }
        if not topics:
            raise SystemExit(
                f"Name at least one of {', '.join(f'--{name}' for name in topic_names)}."
            )
        return topics

    def outputs(self) -> OutputTopics:
        """Open the three output topics of a detection stack."""
        return OutputTopics(*map(self.topic, OutputTopics._fields))

    def lookups(self) -> Intel:
        """Load indicators from an intel store or Parquet table, defaulting to the built-in lists."""
        if not self.intel:
            return InlineIntel()
        version, stored_intel = IntelStore(self.spark, self.intel).lookups()
        return (
            stored_intel if version else load_intel(self.spark.read.parquet(self.intel))
        )

    def timing(self, default_window: timedelta) -> TimingConfig:
        """Build the timing config, using ``default_window`` if no window duration was set."""
        return TimingConfig(self.window or default_window, self.delay, self.max_lead)


def _rules(path: str) -> Rules:
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    weights = RiskWeights(**overrides.pop("weights", {}))
    return Rules(
        weights=weights,
        **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()},
    )


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _make_topic_option(help_text: str, required: bool = True) -> dict:
    return {"metavar": "TOPIC", "required": required, "help": help_text}


OPTIONS = {
    "checkpoint": {
        "required": True,
        "help": "folder for progress and state; reuse it to resume",
    },
    "mode": {
        "choices": [mode.value for mode in RunMode],
        "default": RunMode.LIVE.value,
        "help": "how long to run",
    },
    "quarantine": {
        "help": "folder for rejected messages (default: inside the checkpoint)"
    },
    "source": _make_topic_option("the topic to read"),
    "sink": _make_topic_option("the topic to write"),
    "drops": _make_topic_option("the topic of file events"),
    "audit": _make_topic_option("the topic for every alert and whether it paged"),
    **{
        name: _make_topic_option(f"where the {name} go")
        for name in OutputTopics._fields
    },
    **{
        name: _make_topic_option(
            f"the topic of {name.replace('-', ' ')}", required=False
        )
        for name in schemas.TOPICS
    },
    "kind": {
        "choices": list(schemas.TOPICS),
        "default": schemas.WEB_TOPIC,
        "help": "what the source carries",
    },
    "archive": {"required": True, "help": "folder that holds the input tables"},
    "table": {"required": True, "help": "folder of the table to write"},
    "number": {
        "required": True,
        "type": int,
        "help": "number of this load; a repeated number changes nothing",
    },
    "day": {"type": date.fromisoformat, "help": "redo only this UTC day"},
    "model": {"required": True, "help": "folder of a request model"},
    "sql": {"required": True, "type": Path, "help": "file that holds the rule"},
    "intel": {
        "help": "table of indicator, kind and label, or output of load-intel (default: the built-in lists)"
    },
    "rules": {
        "type": _rules,
        "default": DEFAULT_RULES,
        "help": "JSON file of rule values and weights to change",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "time to act as the present (default: the wall clock)",
    },
    "window": {"type": seconds, "metavar": "SECONDS", "help": "length of a window"},
    "delay": {
        "type": seconds,
        "metavar": "SECONDS",
        "default": ALLOWED_DELAY,
        "help": "wait for out-of-order rows",
    },
    "max-lead": {
        "type": lambda text: None if text == "off" else seconds(text),
        "metavar": "SECONDS",
        "default": ALLOWED_LEAD,
        "help": "quarantine messages dated this long after they arrive (default: 300; off trusts all clocks)",
    },
    "poll": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "pause between micro-batches (default: 0.2; ingest: 60)",
    },
    "functions": {
        "help": "Python file whose public, annotated functions the rule may call"
    },
    "service": {
        "required": True,
        "help": "HTTP endpoint, or Parquet table of source_ip and reputation",
    },
    "store": {"required": True, "help": "folder that load-intel keeps up to date"},
    "target-bytes": {
        "type": int,
        "default": TARGET_BYTES,
        "help": "size to aim for in each file",
    },
    "show": {
        "type": int,
        "metavar": "ROWS",
        "default": 20,
        "help": "rows to print per micro-batch",
    },
}
