"""Null fields of chat records are empty texts of their layout's turns."""

import pytest

from usagelens.llm.chat_format import turns_of


# Made-up chat records.
@pytest.mark.parametrize("record, turns", [
    ({"prompt": "x", "response": None}, [("user", "x"), ("assistant", "")]),
    ({"prompt": None, "response": None}, [("user", ""), ("assistant", "")]),
    ({"messages": [{"role": "user", "content": None}]}, [("user", "")]),
    ({"messages": None}, []),
    ({"messages": []}, []),
    ({"messages": None, "prompt": "x", "response": None}, [("user", "x"), ("assistant", "")]),
    ({"role": "user", "text": "x", "name": None}, [("user", "x")]),
    ({"text": None}, [("", "")]),
])
def test_null_fields(record, turns):
    assert turns_of(record) == turns


@pytest.mark.parametrize("unheard", ["of", [["of"]], {"a.b": "of"}])
def test_a_filled_field_of_no_layout_is_an_error(unheard):
    with pytest.raises(ValueError, match="no mapping"):
        turns_of({"prompt": "x", "response": "y", "unheard": unheard})
