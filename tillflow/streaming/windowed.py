"""The consumer's live aggregate: revenue per event-time window and category.

``complete`` (the default) re-emits every window each trigger; late rows still
update their window and no state is ever dropped, so state grows with the
number of windows seen. ``update`` and ``append`` let the watermark evict
closed windows and drop rows arriving after their window closed, which keeps
state bounded on long runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.operators.windows import windowed_revenue


def windowed_revenue_stream(
    decoded: DataFrame, size: str = "1 minute", delay: str = "1 minute"
) -> DataFrame:
    """Streaming windowed revenue with an event-time watermark of ``delay``."""
    return windowed_revenue(decoded.withWatermark("timestamp", delay), size)


def stream_windowed_revenue(
    decoded: DataFrame,
    out_dir: str,
    checkpoint: str,
    mode: str = "complete",
    size: str = "1 minute",
    delay: str = "1 minute",
    trigger: str | None = "30 seconds",
    available_now: bool = False,
):
    """Start the windowed aggregate in ``complete``, ``update`` or ``append`` mode.

    Each trigger's output lands in ``out_dir/epoch=<id>``; read it back with
    ``sinks.latest_snapshot`` (complete), ``sinks.latest_per_key`` (update)
    or as a plain folder (append, one row per closed window).
    """
    from tillflow.streaming import sinks

    agg = windowed_revenue_stream(decoded, size, delay)
    return sinks.snapshot_per_epoch(agg, out_dir, checkpoint, mode, trigger, available_now)
