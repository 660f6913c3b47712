"""Event-time handling: watermarks, and heartbeat ticks that advance them when sources are idle or exhausted.

Spark initialises watermarks to the Unix epoch and drops older rows, but unset clocks report years like 1601. Jobs
therefore window on ``EVENT_TIME``, a copy of the timestamp shifted forward by about 2,000 years.
"""

import itertools
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, when

from tripline.frames import union_by_name
from tripline.functions.times import to_interval_string, to_micros, shift_time
from tripline.schemas import STRING, make_schema
from tripline.sources.folders import FileDataset

EVENT_TIME = "event_time"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EVENT_TIME_OFFSET = timedelta(days=720_000)
# A delay so large that no data row can advance the watermark, and a final tick that closes every window.
_WATERMARK_DELAY = timedelta(days=36_500_000)
_END_OF_TIME = to_micros(_WATERMARK_DELAY)


def window(
    width: timedelta, slide: timedelta | None = None, of: str = EVENT_TIME
) -> Column:
    """Build windows over event time, or over the shorter windows in column ``of``, aligned to the unshifted epoch."""
    slide = slide or width
    return F.window(
        of,
        to_interval_string(width),
        to_interval_string(slide),
        to_interval_string(_EVENT_TIME_OFFSET % slide),
    )


def with_window_time(df: DataFrame) -> DataFrame:
    """Replace the ``window`` column with ``window_time``, the window end without the event-time offset."""
    return df.withColumn(
        "window", shift_time("window.end", -_EVENT_TIME_OFFSET)
    ).withColumnRenamed("window", "window_time")


def register_logged_time(spark: SparkSession) -> None:
    """Register the SQL function ``logged_time``, which removes the offset from an event time such as a window end."""
    body = f"timestamp_micros(unix_micros(moment) - {to_micros(_EVENT_TIME_OFFSET)}L)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION logged_time(moment TIMESTAMP_LTZ) RETURN {body}"
    )


class EventTimeClock:
    """A directory of tick files, each a heartbeat signalling that event time has reached a given timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self._ticks = FileDataset(spark, path, make_schema(value=STRING), "text")
        self._streams = itertools.count()

    def tick(self, timestamp: datetime | int) -> None:
        """Advance event time to ``timestamp``, given as a datetime or as epoch microseconds."""
        epoch_micros = str(
            timestamp if isinstance(timestamp, int) else to_micros(timestamp - _EPOCH)
        )
        if not self._ticks.files.exists(epoch_micros):
            self._ticks.files.write_text(epoch_micros, epoch_micros)

    def end(self) -> None:
        """Signal the end of input."""
        self.tick(_END_OF_TIME)

    def has_ended(self) -> bool:
        """Check whether the end of input was signalled, in this run or an earlier one."""
        return self._ticks.files.exists(str(_END_OF_TIME))

    def watermarked(
        self, df: DataFrame, delay: timedelta, time_column: str, held: bool
    ) -> DataFrame:
        """Apply a watermark to ``df`` on ``time_column``, either ``EVENT_TIME`` or ``timestamp``.

        Ticks always advance the watermark; data rows do so only if ``held`` is false. Each micro-batch reports its
        row count (``rows``) and maximum timestamp (``latest``) as observed metrics.
        """
        extra_delay = _WATERMARK_DELAY if held else timedelta()
        # Give ticks placeholder values for non-nullable columns, or the first tick would change the state schema.
        required_fields = [field for field in df.schema if not field.nullable]
        ticks = self._ticks.stream(paced=False).selectExpr(
            f"timestamp_micros(bigint(value) + {to_micros(extra_delay)}L) AS timestamp",
            "true AS is_tick",
            *(
                f"CAST(0 AS {field.dataType.simpleString()}) AS {field.name}"
                for field in required_fields
            ),
        )
        with_ticks = union_by_name([df, ticks])
        if time_column == EVENT_TIME:
            with_ticks = with_ticks.withColumn(
                EVENT_TIME, shift_time("timestamp", _EVENT_TIME_OFFSET)
            )
        is_data = col("is_tick").isNull()
        metrics = count_if(is_data).alias("rows"), F.max(
            when(is_data, unix_micros("timestamp"))
        ).alias("latest")
        # Spark pushes filters down past a watermark, but not past observe(). Without this barrier only rule hits
        # would advance the watermark, and an isolated attack would go unreported until the next one.
        observed = with_ticks.withWatermark(
            time_column, to_interval_string(delay + extra_delay)
        ).observe(f"timed_{next(self._streams)}", *metrics)
        return observed.filter(is_data).drop("is_tick")
