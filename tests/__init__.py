"""Test suite for the library. Enables pytest assertion rewriting in the comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
