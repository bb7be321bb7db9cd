"""Run parametrized test cases concurrently, since small jobs leave most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

_MAX_CONCURRENT_CASES = 4


def precompute_results(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[Callable]:
    """Yield a replacement for ``compute`` that returns precomputed results. Use as a fixture body.

    ``compute`` is submitted to a thread pool with the parameters of every selected test that uses
    the fixture. Any exception is re-raised in the test that requests that result.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [item.callspec.params for item in dependent_tests]
    with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
        futures = {
            frozenset(case.items()): pool.submit(compute, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)
