"""Start a streaming write, wait for it, and stop it after an optional time limit."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_caught_up(writer: DataStreamWriter, path: str | None = None,
                        time_limit: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop.

    With ``time_limit`` (seconds) the run stops early; the checkpoint keeps
    its place so the next run resumes without loss or repeats.  Errors in
    the query surface as exceptions.
    """
    w = writer.trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    if time_limit is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(float(time_limit))
        if not finished:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
