"""Run parametrized test cases concurrently, since a single small query leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_cases(
    request: pytest.FixtureRequest, make_check: Callable[..., Callable[[], None]]
) -> Iterator[dict[str, Future]]:
    """Submit a check to a thread pool for each selected test case that uses the calling fixture.

    Use with ``yield from`` in a module-scoped fixture. ``make_check`` takes a case's parameters
    and returns the callable to run. Each case then waits on the future keyed by its node ID, so
    failures are still reported individually.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case.nodeid: pool.submit(make_check(**case.callspec.params)) for case in cases
    }
    pool.shutdown(cancel_futures=True)
