"""Running streaming queries: restarts on failure, bounded runs, and stopping midway."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)


def run_with_restarts(start: Callable[[], StreamingQuery], attempts: int = 3, delay_s: float = 10.0,
                      bounded: bool = True, sleep: Callable[[float], None] = time.sleep) -> None:
    """Run a streaming query, restarting it from its checkpoint when it fails.

    ``attempts`` counts every start; attempts are ``delay_s`` seconds apart.
    After the last failed attempt the failure is raised.  A ``bounded`` run
    stops when everything available is processed; any other goes on until it
    is stopped.
    """
    for attempt in range(1, attempts + 1):
        query = start()
        try:
            if not bounded:
                query.awaitTermination()
            else:
                query.processAllAvailable()
                query.stop()
            return
        except StreamingQueryException as err:
            try:
                query.stop()
            except Exception:
                log.debug("stopping the failed query raised", exc_info=True)
            if attempt == attempts:
                raise
            log.warning("stream attempt %d of %d failed, restarting in %ss: %s", attempt, attempts, delay_s, err)
            sleep(delay_s)


def stop_after_commits(query: StreamingQuery, batches: int = 1, timeout_s: float = 600.0) -> int:
    """Stop a running query once it has committed ``batches`` micro-batches.

    Returns the id of the last committed batch seen.
    """
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        # Idle triggers report progress too, but add no batch.
        done = [p for p in query.recentProgress if "addBatch" in p["durationMs"]]
        if len(done) >= batches:
            query.stop()
            return done[-1]["batchId"]
        if not query.isActive:
            raise RuntimeError("the query ended before committing the requested batches")
        time.sleep(0.2)
    query.stop()
    raise TimeoutError("no committed micro-batch within the time limit")
