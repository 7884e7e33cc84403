"""Sessionize each employee's punches by inactivity gap. Sessions can span midnight."""

from datetime import timedelta

from pyspark.sql import DataFrame

from shiftledger.operators.ranges import merge_spans

SESSION_GAP = timedelta(hours=11)


def to_single_punch_sessions(punches: DataFrame) -> DataFrame:
    """Convert each employee punch to a single-punch session."""
    return punches.selectExpr(
        "empid", "log_date AS session_start", "log_date AS session_end", "1L AS punches"
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each employee's sessions that are at most `gap` apart. The result is independent of merge order."""
    return merge_spans(
        sessions, ["empid"], "session_start", "session_end", gap, sums=("punches",)
    )
