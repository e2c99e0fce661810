"""Finding a job function by name across the plan modules."""

from __future__ import annotations

from barflow.plans import feeds, jobs, logs, prices, registry, streams, topic

MODULES = [prices, feeds, topic, logs, registry, jobs, streams]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
