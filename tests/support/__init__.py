"""Shared test utilities: input tables, brute-force reference implementations of the jobs and row comparison."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
