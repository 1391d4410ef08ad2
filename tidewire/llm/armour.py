"""Extract the Base64 body between the BEGIN and END lines of ASCII armour, regardless of surrounding formatting.

Keys appear in comments, diffs, logs, string literals and JSON. Rather than handle every such format, this
module produces a few candidate bodies, and a candidate is accepted only if its bytes parse as a key.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

# Pads an unescaped Base64 character to the length of its escape sequence, so offsets are preserved.
FILLER = "\ue000"

_ESCAPE = re.compile(
    r"(?<!\\)\\++(?:[nrt/]|u00(?:0[ad]|2[bf]|3d))|&#(?:1[03]|x0?[ad]);|<br ?/?>", re.I
)
_ESCAPED_DIGITS = {"/": "/", "u002f": "/", "u002b": "+", "u003d": "="}

_BOUNDARY = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]{1,40}-----")
_BASE64_RUN = re.compile(f"[A-Za-z0-9+/={FILLER}]+")
_MIN_FULL_LINE_CHARS = 40
# Without an END line, the body is a sequence of closely spaced full lines plus a final short one.
_UNTERMINATED_BODY = re.compile(
    rf"(?s)(?>.{{0,200}}?[A-Za-z0-9+/={FILLER}]{{{_MIN_FULL_LINE_CHARS},}})*+(?:\W{{0,16}}{_BASE64_RUN.pattern})?"
)

# Headers defined by RFC 1421 (PEM) and RFC 4880 (OpenPGP).
_CIPHER = re.compile(r"DEK-Info: *([\w-]+), *([0-9A-Fa-f]+)")
_HEADER = re.compile(
    rf"Proc-Type: *4, *\w+|{_CIPHER.pattern}|(?:Version|Comment|Hash|Charset): .*"
)


class ArmouredBlock(NamedTuple):
    """An armoured block's span, its candidate Base64 bodies, and the cipher and hex IV from its headers."""

    start: int
    end: int
    readings: set[str]
    encryption: tuple[str, str] | None


def unescape(text: str) -> str:
    """Unescape whitespace and Base64 characters, preserving the length of the text."""

    def replace_escape(match: re.Match) -> str:
        name = match[0].lstrip("\\").lower()
        if name in _ESCAPED_DIGITS:
            return _ESCAPED_DIGITS[name].rjust(len(match[0]), FILLER)
        return ("" if name in ("r", "t") else "\n").rjust(len(match[0]))

    return _ESCAPE.sub(replace_escape, text)


def find_armour(text: str) -> Iterator[ArmouredBlock]:
    """Yield the armoured blocks in text already processed by ``unescape``."""
    for begin, next_boundary in pairwise([*_BOUNDARY.finditer(text), None]):
        if begin[1] != "BEGIN":
            continue
        if next_boundary and next_boundary[1] == "END":
            body_end, end = next_boundary.span()
        else:
            body_end = end = _UNTERMINATED_BODY.match(
                text, begin.end(), next_boundary.start() if next_boundary else len(text)
            ).end()
        body = text[begin.end() : body_end]
        prefix = text[max(begin.start() - 3, 0) : begin.start()]
        cipher_match = _CIPHER.search(body)
        candidates = _extract_base64_candidates(
            _HEADER.sub("", body).replace(FILLER, ""),
            prefix[len(prefix.rstrip("+/")) :],
        )
        yield ArmouredBlock(
            begin.start(), end, candidates, cipher_match and cipher_match.groups()
        )


def _extract_base64_candidates(body: str, line_prefix: str) -> set[str]:
    """Build candidates from all Base64 runs and, unless lines were merged, from each line's longest or last run.

    ``line_prefix`` is a diff or comment marker that precedes each line without a space. Repeated short runs and
    lines before the first full line are dropped too. The start of the END line is tried both included and excluded.
    """
    lines = [
        _BASE64_RUN.findall(line.lstrip().removeprefix(line_prefix))
        for line in body.split("\n")
    ]
    run_counts = Counter(run for runs in lines for run in runs)
    lines = [
        [
            run
            for run in runs
            if len(run) >= _MIN_FULL_LINE_CHARS
            or (run_counts[run] == 1 and run.strip("+/"))
        ]
        for runs in lines
    ]
    n_full_runs = [
        sum(len(run) >= _MIN_FULL_LINE_CHARS for run in runs) for runs in lines
    ]
    start = next((i for i, count in enumerate(n_full_runs) if count), 0)
    strategies = (
        ["".join]
        if max(n_full_runs) > 1
        else ["".join, partial(max, key=len), itemgetter(-1)]
    )
    return {
        "".join(map(strategy, filter(None, lines[start:stop])))
        for strategy in strategies
        for stop in (None, -1)
    }
