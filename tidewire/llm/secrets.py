"""Secret scanning with structural validation.

Matches of the three base patterns are always reported. Any other Base64 or hex string is only a candidate:
it is decoded recursively and reported if its bytes parse as a private key, a signed JWT or Basic auth
credentials. Certificates, public keys, images and random identifiers are therefore not flagged.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.armour import FILLER, find_armour, unescape
from tidewire.llm.jobs import make_text_udf
from tidewire.llm.key_formats import is_encrypted_key, detect_private_key_kind
from tidewire.llm.spans import rows_matching, sort_spans

# Maps each base kind to (pattern, capture group to check, minimum length of that group).
_BASE_DETECTORS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
BASE_KINDS = tuple(_BASE_DETECTORS)
_KEY_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
    "pgp_key",
)
KINDS = (*BASE_KINDS, *_KEY_KINDS, "jwt", "basic_login")

# Every text with a finding matches this pattern, so other texts can be skipped.
_PREFILTER_PATTERN = r"(?i:password|passwd|secret|token|api_?key|basic )|AKIA|-----BEGIN|[\w+/\\-]{32}|e[wy][\w-]{13,}\."

_DIGIT = rf"[\w+/{FILLER}-]"
_BREAK = r"[ \r]*+\n[ \t]*+"
_BASE64_LINE = re.compile(rf"{_DIGIT}{{60,}}+={{0,2}}", re.A)
_BASE64_LINES = re.compile(
    rf"(?<!{_DIGIT})(?:{_DIGIT}{{60,}}+{_BREAK}(?={_DIGIT}))++{_DIGIT}++={{0,2}}", re.A
)
_PADDED_BASE64 = re.compile(r"(?:[^=]{4})*+(?:[^=]{2}==|[^=]{3}=)?")
_HEX = re.compile(r"[0-9a-fA-F]{64,}")
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{13,}+)\.([\w-]*+)\.([\w-]{32,}+)", re.A)
_BASIC_AUTH = re.compile(r"\bBasic ([A-Za-z0-9+/]{8,}={0,2})", re.A | re.I)
_NOT_BASE64 = re.compile(rf"[\s={FILLER}]")

# Valid signature lengths in bytes for the algorithms in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": (64,),
        "ES256K": (64,),
        "ES384": (96,),
        "ES512": (132,),
        "EdDSA": (64, 114),
    },
}

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class _Candidate(NamedTuple):
    """A candidate span with either a confirmed secret ``kind`` or possible decoded ``contents`` to inspect."""

    start: int
    end: int
    kind: str | None = None
    contents: Iterable[bytes] = ()


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with each text's spans of ``KINDS``, sorted by start. ``spans.redact`` removes them.

    Base matches are leftmost and non-overlapping within each kind; an ``assign`` span includes the variable
    name. Null and empty texts have no spans. Each row is scanned independently, without truncation or a
    shuffle, so duplicate rows get identical results, empty input produces empty output, and streaming
    DataFrames are supported.
    """
    scan_udf = make_text_udf(docs.sparkSession, _scan, _SPANS_TYPE)
    return docs.withColumn("secrets", sort_spans(scan_udf(F.col("text")), KINDS))


def _scan(texts: pa.Array) -> pa.Array:
    findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for row in rows_matching(texts, _PREFILTER_PATTERN):
        text = texts[row].as_py()
        for kind, (pattern, group, min_length) in _BASE_DETECTORS.items():
            findings[row] += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if len(match[group]) >= min_length
            ]
        last_reported_end = 0
        for candidate in sorted(
            _find_candidates(text), key=lambda span: (span.start, -span.end)
        ):
            if candidate.end > last_reported_end and (
                kind := _classify_candidate(candidate)
            ):
                findings[row].append((kind, candidate.start, candidate.end))
                last_reported_end = candidate.end
    return pa.array(findings, _SPANS_TYPE)


def _find_candidates(text: str) -> Iterator[_Candidate]:
    text = unescape(text)
    for match in _JWT.finditer(text):
        if _is_signed_jwt(_from_base64(match[1]), _from_base64(match[3])):
            yield _Candidate(*match.span(), "jwt")
    for match in _BASIC_AUTH.finditer(text):
        if re.fullmatch(rb"[\w.@+-]{2,}:[!-~]{3,}", _from_base64(match[1])):
            yield _Candidate(*match.span(1), "basic_login")
    for start, end, payloads, encryption in find_armour(text):
        decoded = (
            _from_base64(payload)
            for payload in payloads
            if _PADDED_BASE64.fullmatch(payload)
        )
        is_encrypted = encryption and any(
            is_encrypted_key(content, *encryption) for content in decoded
        )
        yield _Candidate(
            start,
            end,
            "encrypted_key" if is_encrypted else None,
            map(_from_base64, sorted(payloads)),
        )
    for pattern, decode in (
        (_BASE64_LINES, _from_base64),
        (_BASE64_LINE, _from_base64),
        (_HEX, _from_hex),
    ):
        for match in pattern.finditer(text):
            yield _Candidate(*match.span(), contents=[decode(match[0])])


def _classify_candidate(candidate: _Candidate) -> str | None:
    """Return the candidate's secret kind, if any, searching nested encodings. Each layer is shorter, so this terminates."""
    stack, seen = [candidate], set()
    while stack:
        candidate = stack.pop()
        if candidate.kind:
            return candidate.kind
        for content in candidate.contents:
            if content not in seen:
                seen.add(content)
                if kind := detect_private_key_kind(content):
                    return kind
                stack += _find_candidates(content.decode("latin-1"))
    return None


def _from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding and line breaks."""
    digits = _NOT_BASE64.sub("", encoded)
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _from_hex(encoded: str) -> bytes:
    return bytes.fromhex(encoded[: len(encoded) // 2 * 2])


def _is_signed_jwt(header: bytes, signature: bytes) -> bool:
    try:
        return len(signature) in _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
