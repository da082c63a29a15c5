"""SQL helpers for feed timestamps, which are timezone-naive and interpreted as UTC."""

from datetime import timedelta


def interval(duration: timedelta) -> str:
    """Format ``duration`` as a SQL interval literal."""
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def periods_since_epoch(timestamp: str, period: timedelta) -> str:
    """Return SQL counting whole periods from the epoch to ``timestamp``. A cast would use the session time zone."""
    return f"(({timestamp} - TIMESTAMP_NTZ '1970-01-01') div {interval(period)})"


def as_instant(timestamp: str) -> str:
    """Return SQL converting ``timestamp`` to ``TIMESTAMP_LTZ``, the type required for watermarks."""
    return (
        f"timestamp_micros({periods_since_epoch(timestamp, timedelta(microseconds=1))})"
    )
