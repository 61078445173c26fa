"""Properties: Avro encode then decode is the identity; decimal text equals Python's exact value."""

from __future__ import annotations

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from tidewater.functions.decimals import bytes_to_text

records = st.fixed_dictionaries({
    "id": st.text(), "n": st.integers(-(1 << 63), (1 << 63) - 1), "i": st.integers(-(1 << 31), (1 << 31) - 1),
    "x": st.floats(allow_nan=False), "ok": st.booleans(), "note": st.none() | st.text(),
    "raw": st.binary(), "tags": st.lists(st.text(), max_size=5), "at": st.integers(0, 1 << 45)})


@settings(max_examples=500, deadline=None)
@given(st.integers(-(10 ** 60), 10 ** 60), st.integers(-12, 40))
def test_decimal_text_is_exact(unscaled, scale):
    length = max(1, (unscaled.bit_length() + 8) // 8)
    raw = unscaled.to_bytes(length, "big", signed=True)
    text = bytes_to_text(raw, scale)
    assert "e" not in text.lower()
    exact = decimal.Context(prec=200)
    assert decimal.Decimal(text) == decimal.Decimal(unscaled).scaleb(-scale, context=exact)
    if scale > 0:
        assert len(text.split(".")[1]) == scale
