"""Test suite for lakeloom."""

import pytest

pytest.register_assert_rewrite("tests.support")
