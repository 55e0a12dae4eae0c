"""Tests for the row comparison helper that the other tests rely on."""

import pytest

from tests.support import assert_same_rows

ROWS = [("a", 1, 0.5), ("a", 1, 0.5), ("b", None, float("nan"))]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows([ROWS[2], ("a", 1, 0.5 + 1e-13), ROWS[0]], ROWS)


@pytest.mark.parametrize(
    "first_rows",
    [
        [],
        [("a", 1, 0.5)] * 2,
        [("A", 1, 0.5)],
        [("a", None, 0.5)],
        [("a", 1, 0.500001)],
        [("a", 1, None)],
        [("a", 1)],
    ],
    ids=["missing", "extra", "text", "null", "number", "null number", "width"],
)
def test_detects_row_mismatches(first_rows):
    with pytest.raises(AssertionError):
        assert_same_rows(first_rows + ROWS[1:], ROWS)
