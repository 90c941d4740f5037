"""Test data builders, brute-force reference implementations and assertion helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.expectations")
