"""Personal data detection rules: candidate span patterns, plus the patterns used by the regex and context labelers."""

from __future__ import annotations

import re
from dataclasses import dataclass

STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Court Dr Drive Lane Ln Place Rd Road Square St Street Terrace Way"
MONTHS = "January February March April May June July August September October November December"
_NAME_CONTEXT_WORDS = """
    ask attn author contact dear dr frau herr madame monsieur mr mrs ms name name.is prof regards señor señora signed
    sincerely thanks written.by
"""


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _context_pattern(words: str) -> str:
    """Build a regex that matches any of ``words``, with at most three other words between it and the span."""
    return rf"(?iU)\b{_any_of(words)}\b(?:\W+\w+){{0,3}}\W*\z"


# Keywords indicating that the following number or name does not refer to a person.
NEGATIVE_CONTEXT_PATTERN = _context_pattern(
    "build invoice isbn licensed order release serial sku ticket tracking version"
)


@dataclass(frozen=True)
class DetectionRule:
    """Patterns for detecting one kind of personal data.

    ``hint`` is a cheap prefilter. In texts that match it, ``loose`` finds candidate spans (using its capture
    group, if any). The other patterns run in Spark: the regex labeler uses ``strict`` and ``malformed``, and
    ``cue`` is matched against the text before the span. If ``luhn`` is set, the regex labeler uses the Luhn checksum.
    """

    hint: str
    loose: re.Pattern
    cue: str
    strict: str | None = None
    malformed: str | None = None
    luhn: bool = False


_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
# Latin, Greek and Cyrillic letters. The name pattern also covers forms like O'Brien, McDonald and Jean-Luc.
_CAPITAL, _SMALL = (
    f"[{''.join(filter(is_case, map(chr, range(0x500))))}]"
    for is_case in (str.isupper, str.islower)
)
_NAME_PATTERN = rf"{_CAPITAL}(?:(?:['’]|a?c){_CAPITAL})?{_SMALL}{{1,30}}(?:-{_CAPITAL}{_SMALL}{{1,30}})?"
_YEAR_PATTERN = r"(?:19|20)\d\d"

RULES = {
    "email": DetectionRule(
        hint=r"[\[(](at|dot)[\])]| dot ",
        loose=re.compile(
            rf"(?<![\w.+-])[\w.+-]++(?:{_AT}[\w-]++(?:{_DOT}[\w-]++)++| ?[\[(]at[\])] ?[\w-]++(?:\.\w++)++)"
        ),
        cue=_context_pattern("contact correo courriel email mail reach write"),
        strict=r"[\[(]at[\])]|\W(?:com|de|edu|es|fr|net|org|uk)\z",
    ),
    "ip": DetectionRule(
        hint="[0-9]",
        loose=re.compile(
            r"(?<![\w:])[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}(?![\w:])"
        ),
        cue=_context_pattern("address client host ip ipv6"),
        strict=r"::|^(?:\w+:){7}",
        malformed=r"^(?:\w+:){2,6}\w+\z|::.*::",
    ),
    "card": DetectionRule(
        hint="[0-9]",
        loose=re.compile(r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])"),
        cue=_context_pattern(
            "amex card carte karte kreditkarte mastercard tarjeta visa"
        ),
        luhn=True,
    ),
    "phone": DetectionRule(
        hint="[0-9]",
        loose=re.compile(
            r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![\w-])"
        ),
        cue=_context_pattern(
            "call cell fax handy mobile phone tel telefon telephone teléfono téléphone"
        ),
        strict=r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}\z|^0\d(?:[ .]\d\d){4}\z",
        malformed=(
            r"^(?:\D*\d){0,6}\z|^\d{3}-\d\d-\d{4}\z|^\d{4}-\d\d-\d\d\z|^\d\d[./-]\d\d[./-]\d{4}\z"
            rf"|^\(?{_YEAR_PATTERN}(?:\D+{_YEAR_PATTERN})+\z"
        ),
    ),
    "national_id": DetectionRule(
        hint="[0-9]",
        loose=re.compile(r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
        cue=_context_pattern("security ssn taxpayer"),
        strict=r"^\d{3}-\d\d-",
        malformed=r"^\d{3}.00|0000\z",
    ),
    "name": DetectionRule(
        hint=f"{_CAPITAL}{_SMALL}+ {_CAPITAL}",
        loose=re.compile(rf"(?<![\w'’-])(?=({_NAME_PATTERN} {_NAME_PATTERN})(?!\w))"),
        cue=rf"(?iU)\b{_any_of(_NAME_CONTEXT_WORDS)}\b[.:,]?\s\z",
        malformed=r"^(\S+) \1\z",
    ),
    "address": DetectionRule(
        hint="[0-9]",
        loose=re.compile(rf"(?<![\w.-])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}(?!\w)"),
        cue=_context_pattern(
            "address adresse deliver dirección live lives resides ship"
        ),
        strict=rf" {_any_of(STREET_SUFFIXES)}\z",
    ),
    "birth_date": DetectionRule(
        hint="[0-9]",
        loose=re.compile(
            rf"(?<![\w./-])(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./][0-9]{{1,2}}[./][0-9]{{4}}"
            rf"|[0-9]{{1,2}} {_any_of(MONTHS)} [0-9]{{4}}|{_any_of(MONTHS)} [0-9]{{1,2}}, [0-9]{{4}})(?![\w-])"
        ),
        cue=_context_pattern("birth birthday born dob geboren nacida nacido né née"),
        malformed=r"(?<!\d)(?!19|20)\d{4}",
    ),
}
