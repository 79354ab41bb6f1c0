"""Polling helper for tests of asynchronous streaming queries."""

import time
from collections.abc import Callable


def wait_until(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert (
            time.monotonic() < deadline
        ), f"still not so after {timeout_seconds} seconds"
        time.sleep(0.2)
