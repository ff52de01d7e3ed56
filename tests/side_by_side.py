"""Run a module's independent tests in a thread pool, since they mostly wait when inputs are small.

Tests marked `side_by_side` must not change settings or use function-scoped fixtures.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 6
_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="module", autouse=True)
def run_marked_tests(request):
    """Run the module's marked tests concurrently before the rest, and stash their futures."""
    kwargs_by_item = {}
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("side_by_side"):
            params = item.callspec.params if hasattr(item, "callspec") else {}
            fixtures = inspect.signature(item.function).parameters.keys() - params
            kwargs_by_item[item] = params | {
                name: request.getfixturevalue(name) for name in fixtures
            }
    with ThreadPoolExecutor(THREADS) as pool:
        for item, kwargs in kwargs_by_item.items():
            item.stash[_FUTURE_KEY] = pool.submit(item.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report a marked test's stashed result instead of running it again."""
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True
