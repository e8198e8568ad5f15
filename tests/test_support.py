"""Verify that assert_same_rows, which the other tests rely on, detects differences."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 2], [1, 2, 2]),
        ([1], [1, 1]),
        ([1], [1.0]),
        ([1.0], [1.00001]),
        (["", "a"], [None, "a"]),
        ([[1, 2]], [[2, 1]]),
        ([2**63 - 1], [2**63 - 2]),
    ],
)
def test_assert_same_rows_detects_differences(left, right):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"value": left}), pa.table({"value": right}))


def test_assert_same_rows_ignores_row_order_and_floating_point_error():
    assert_same_rows(
        pa.table({"value": [0.1 + 0.2, None]}), pa.table({"value": [None, 0.3]})
    )
