"""Check that every intermediate result of a corpus operator has a scalable query plan."""

import pytest

from tests.support.plans import assert_scalable, inspecting_intermediates


@pytest.fixture(autouse=True)
def scalable_intermediates():
    with inspecting_intermediates(assert_scalable):
        yield
