import pytest

from tests.comparing import assert_same_rows


def test_ignores_row_order_and_float_rounding_error():
    assert_same_rows([("b", None), ("a", 0.1 + 0.2)], [("a", 0.3), ("b", None)])


@pytest.mark.parametrize(
    "other",
    [[], [("a", 1.0)] * 2, [("a", 1.000001)], [("a", None)], [("b", 1.0)], [("a",)]],
)
def test_raises_on_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
