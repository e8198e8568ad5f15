"""A pytest plugin that runs independent tests concurrently on a shared Spark session.

Small Spark jobs spend most of their time waiting, so running several at once speeds up the suite
considerably. Results are still reported per test. Tests that modify shared state must be marked
``alone``. Pass ``--one-by-one`` to run serially when debugging.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from tests.support import make_table_opener

MAX_WORKERS = 6


class ConcurrentTestPlugin:
    def __init__(self):
        self._pool = ThreadPoolExecutor(MAX_WORKERS)
        self._started: dict[pytest.Item, Future] = {}

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem):
        if not _can_run_concurrently(pyfuncitem):
            wait(self._started.values())
            return None
        if not self._started:
            for item in filter(_can_run_concurrently, pyfuncitem.session.items):
                self._started[item] = self._pool.submit(
                    item.obj, **_resolve_test_arguments(item, pyfuncitem._request)
                )
        self._started[pyfuncitem].result()
        return True

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtest_teardown(self, nextitem):
        if nextitem is None:
            self.pytest_sessionfinish()

    @pytest.hookimpl(tryfirst=True)
    def pytest_sessionfinish(self):
        self._pool.shutdown(cancel_futures=True)


def _can_run_concurrently(item) -> bool:
    return item.path.is_relative_to(
        Path(__file__).parent
    ) and not item.get_closest_marker("alone")


def _resolve_test_arguments(item, request) -> dict:
    """Resolve a test's parameters, isolated temp directories and remaining fixtures, which must be session-scoped."""
    test_args = dict(item.callspec.params) if hasattr(item, "callspec") else {}
    if "source_dir" in test_args:
        test_args["source_dir"] = request.getfixturevalue(test_args["source_dir"])
    test_args["tmp_path"] = request.getfixturevalue("tmp_path_factory").mktemp("test")
    test_args["target"] = str(test_args["tmp_path"] / "warehouse")
    test_args["stored"] = make_table_opener(
        request.getfixturevalue("spark"), test_args["target"]
    )
    param_names = inspect.signature(item.obj).parameters
    return {
        name: test_args[name] if name in test_args else request.getfixturevalue(name)
        for name in param_names
    }
