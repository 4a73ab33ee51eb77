import pytest

pytest.register_assert_rewrite("tests.cross_check")
