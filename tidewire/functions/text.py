"""String expressions for channel lists, names and payload sizes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel_names(channel_list: Column, trim: bool = False) -> Column:
    """Split a comma-separated list into an array of distinct channel names.

    Trailing empty names are dropped and other empty names are kept, so ``"a,,b,"`` has three
    names, ``","`` none and ``""`` one. Spaces are part of a name unless ``trim`` is set.
    """
    if trim:
        channel_list = F.regexp_replace(F.trim(channel_list), " *, *", ",")
    names = F.rtrim(channel_list, F.lit(","))
    return F.when(
        (names != "") | (channel_list == ""), F.array_distinct(F.split(names, ","))
    ).otherwise(F.array().cast("array<string>"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. ``lower`` would also convert the Kelvin sign to a k."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this doesn't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def payload_bytes(payload: Column | str = "payload") -> Column:
    """Return the payload size in UTF-8 bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("bigint")


def fingerprint(*columns: str) -> Column:
    """Hash columns with SHA-256 to avoid shuffling long values. Nulls and empty strings hash differently."""

    def encode_with_length_prefix(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )

    return F.unhex(F.sha2(F.concat(*map(encode_with_length_prefix, columns)), 256))
