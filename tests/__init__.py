"""Tests for the library. All identities, messages, keys and passwords are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
