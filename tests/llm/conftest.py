from concurrent.futures import Future
from pathlib import Path

import pytest

from tests.conftest import run_concurrently


@pytest.fixture(scope="package", autouse=True)
def outcomes(request) -> dict[str, Future]:
    """Run tests concurrently across the whole package, since each module is small."""
    tests = [
        test
        for test in request.session.items
        if test.path.parent == Path(__file__).parent
    ]
    return run_concurrently(tests, request)
