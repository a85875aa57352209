"""Helpers for starting and supervising streaming queries."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER_INTERVAL = "2 minutes"

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

# Predicate over all of an application's streams that returns True when they should be stopped.
StopCondition = Callable[[list[StreamingQuery]], bool]

_POLL_SECONDS = 0.1


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query or resume it from its checkpoint, triggering a micro-batch every `interval`."""
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def has_committed(stream: StreamingQuery) -> bool:
    """Return whether the stream has completed a non-empty micro-batch since it started."""
    return any(progress.numInputRows for progress in stream.recentProgress)


def supervise_streams(
    streams: Iterable[StreamingQuery], stop_condition: StopCondition | None = None
) -> None:
    """Wait for all streams to terminate, or stop them once `stop_condition` is met.

    If a stream fails during startup or execution, stop the others and propagate its exception.
    """
    with ExitStack() as cleanup:
        started_streams = []
        for stream in streams:
            cleanup.callback(stream.stop)
            started_streams.append(stream)
        active_streams = started_streams
        while active_streams and not (
            stop_condition and stop_condition(started_streams)
        ):
            active_streams = [
                stream
                for stream in active_streams
                if not stream.awaitTermination(_POLL_SECONDS)
            ]
