"""Hashed features for the span classifier: word shape, characters and context words."""

from __future__ import annotations

import re
import zlib

N_FEATURES = 2**18

# The number of leading features that encode only a span's kind and shape.
N_GENERAL_FEATURES = 2

_TOKEN = re.compile(r"\w+|[^\w\s]")
_DIGITS_AS_NINES = str.maketrans("012345678", "9" * 9)
_EDGE_PADDING = ["<edge>"] * 3


def span_features(kind: str, value: str, before: str, after: str) -> list[int]:
    """Return a span's hashed feature indices, given its text and the context on either side."""
    shape = re.sub(
        r"[^\W\d]+", lambda match: "X" if match[0].istitle() else "x", value
    ).translate(_DIGITS_AS_NINES)
    left, right = (
        _TOKEN.findall(text.lower().translate(_DIGITS_AS_NINES))
        for text in (before, after)
    )
    (left_3, left_2, left_1), (right_1, right_2) = (_EDGE_PADDING + left)[-3:], (
        right + _EDGE_PADDING
    )[:2]
    features = [
        "any",
        f"shape {shape}",
        f"left {left_1}",
        f"left {left_2} {left_1}",
        f"far {left_2}",
        f"far {left_3}",
    ]
    features += [
        f"right {right_1}",
        f"right {right_1} {right_2}",
        f"between {left_1} {right_1}",
    ]
    words = re.findall(r"\w+", value.lower())
    for position, word in (("first", words[0]), ("last", words[-1])):
        features += [
            f"{position} {word}",
            f"{position} starts {word[:3]}",
            f"{position} ends {word[-3:]}",
        ]
    return [
        zlib.crc32(f"{kind} {feature}".encode()) % N_FEATURES for feature in features
    ]
