"""Tests for the library. All accounts, payments and messages are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
