"""SQL expressions that pack many short strings into one to reduce shuffle and storage size.

In an array of structs, offsets and padding take several times the space of the strings themselves. A packed string
contains *items*, and an item contains *parts*, each encoded by :func:`encode_part`. Items sort in the same order as
the equivalent structs.
"""

from __future__ import annotations

PART_SEPARATOR = "char(0)"
ITEM_SEPARATOR = "char(1)"
# Order-preserving escape sequences for the separators and the escape character itself.
_ESCAPES = [(f"char({code})", f"concat(char(2), '{code}')") for code in (2, 1, 0)]


def encode_part(text: str) -> str:
    """Encode a nullable string as a non-empty part that contains no separators."""
    for raw, escaped in _ESCAPES:
        text = f"replace({text}, {raw}, {escaped})"
    return f"coalesce(concat('v', {text}), 'n')"


def _split_part(text: str, separator: str, index: int | str) -> str:
    return f"substring_index(substring_index({text}, {separator}, {index} + 1), {separator}, -1)"


def item(packed: str, index: int | str) -> str:
    """Extract the item at a zero-based index, which must be in range."""
    return _split_part(packed, ITEM_SEPARATOR, index)


def decode_part(packed_item: str, index: int) -> str:
    """Decode one part of an item to a nullable string. The index is zero-based and must be in range."""
    part = _split_part(packed_item, PART_SEPARATOR, index)
    text = f"substring({part}, 2)"
    for raw, escaped in reversed(_ESCAPES):
        text = f"replace({text}, {escaped}, {raw})"
    return f"IF(startswith({part if index else packed_item}, 'v'), {text}, NULL)"
