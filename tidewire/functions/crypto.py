"""Payload encryption and message signatures.

An encrypted payload is the Base64 encoding of the IV, the AES-256 ciphertext and, for GCM, the tag. The
AES key is the SHA-256 of the cipher key, which must therefore be a long random secret and not a password.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

GCM = "GCM"
CBC = "CBC"
# Sentinel value: read the mode from each message's ``cipher_mode`` column.
PER_MESSAGE = "per-message"
CIPHERS = (GCM, CBC, PER_MESSAGE)

# Sizes in bytes. GCM adds a 12-byte IV and a 16-byte tag; CBC has an IV block and at least one ciphertext block.
GCM_OVERHEAD = 28
_AES_BLOCK_BYTES = 16
_SHA256_BLOCK_BYTES = 64


def secret_value(spark: SparkSession, secret: bytes) -> Column:
    """Return a constant column whose value is hidden from query plans.

    A literal would appear in ``explain`` output, error messages and the event log. A scalar subquery
    on a one-row table exposes only its column name.
    """
    return spark.createDataFrame(
        pa.table({"secret": pa.array([secret], pa.binary())})
    ).scalar()


def derive_aes_key(spark: SparkSession, cipher_key: str) -> Column:
    """Derive the AES key from a constant cipher key."""
    return secret_value(spark, hashlib.sha256(cipher_key.encode()).digest())


def aes_key_of(cipher_key: Column | str) -> Column:
    """Derive an AES key per row from a cipher key column."""
    return F.unhex(F.sha2(cipher_key, 256))


def encrypt_to_base64(plaintext: Column, key: Column, mode: str = GCM) -> Column:
    """Encrypt with a fresh random IV and encode as Base64 without line breaks. Nulls are preserved."""
    if mode not in (GCM, CBC):
        raise ValueError(f"mode must be {GCM} or {CBC}, not {mode!r}")
    return F.replace(
        F.base64(F.aes_encrypt(plaintext, key, F.lit(mode))), F.lit("\r\n")
    )


def from_base64(payload: Column) -> Column:
    """Decode padded Base64, ignoring line breaks. Return null for invalid input."""
    text = F.replace(F.replace(payload, F.lit("\r")), F.lit("\n"))
    # Spark's decoder tolerates spaces and missing padding, so reject those explicitly.
    return F.when(
        (F.octet_length(text) % 4 == 0) & ~text.contains(" "),
        F.try_to_binary(text, F.lit("base64")),
    )


def decrypt(data: Column, key: Column, mode: Column) -> Column:
    """Decrypt IV-prefixed bytes. Return null for corrupt data, a wrong key or non-UTF-8 plaintext.

    Any ``mode`` other than CBC is treated as GCM. CBC has no authentication tag, so a wrong key can
    yield garbage if the padding and UTF-8 checks happen to pass.
    """
    is_cbc = mode.eqNullSafe(CBC)
    size = F.length(data)
    is_valid_size = F.when(
        is_cbc, (size >= 2 * _AES_BLOCK_BYTES) & (size % _AES_BLOCK_BYTES == 0)
    ).otherwise(size >= GCM_OVERHEAD)
    plaintext = F.try_aes_decrypt(data, key, F.when(is_cbc, CBC).otherwise(GCM))
    return F.when(is_valid_size, F.try_validate_utf8(plaintext.cast("string")))


@dataclass(frozen=True)
class CipherLayout:
    """A client's encryption scheme: AES mode, key derivation and a fixed IV if the payload omits one."""

    name: str
    mode: str
    derive_key: Callable[[Column], Column] = aes_key_of
    fixed_iv: bytes = b""

    def open(self, data: Column, cipher_key: Column) -> Column:
        """Decrypt Base64-decoded bytes, returning null if they don't match this layout and key."""
        with_iv = F.concat(F.lit(self.fixed_iv), data) if self.fixed_iv else data
        return decrypt(with_iv, self.derive_key(cipher_key), F.lit(self.mode))


# Layouts produced by ``encrypt_to_base64``. GCM comes first because its authentication tag prevents false matches.
KNOWN_LAYOUTS = (CipherLayout("gcm", GCM), CipherLayout("cbc", CBC))


def decoded_length(base64_text: Column) -> Column:
    """Return the decoded size in bytes of Base64 text that has no line breaks."""
    unpadded_length = F.octet_length(F.rtrim(base64_text, F.lit("="))).cast("bigint")
    return F.shiftright(unpadded_length * 3, 2).cast("int")


def hmac_sha256(spark: SparkSession, text: Column, secret_key: str) -> Column:
    """Compute the HMAC-SHA256 (RFC 2104) as 64 lowercase hex digits."""
    key = secret_key.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        secret_value(spark, bytes(byte ^ pad for byte in padded_key))
        for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_pad, text.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner_hash), 256)
