"""Detect private keys in binary data by validating the nested length fields of their encodings."""

from __future__ import annotations

# DER tags, from X.690.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Block size in bytes of each cipher that can appear in a DEK-Info header.
_BLOCK_BYTES = {
    "AES": 16,
    "ARIA": 16,
    "BF": 8,
    "CAMELLIA": 16,
    "DES": 8,
    "IDEA": 8,
    "RC2": 8,
    "SEED": 16,
}
_SHORTEST_KEY_BYTES = 48

# Algorithm IDs (RFC 4880, RFC 6637) whose keys start with a multiprecision integer (MPI) or a curve OID, respectively.
_PGP_NUMBER_ALGORITHMS = (1, 2, 3, 16, 17)
_PGP_CURVE_ALGORITHMS = (18, 19, 22)

_DerElement = tuple[int, bytes]


def detect_private_key_kind(content: bytes) -> str | None:
    """Return the kind of private key at the start of ``content``, or None if there is no key with consistent lengths."""
    try:
        if content.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_kind(content)
        if content[0] & 0x80:
            return _detect_pgp_kind(content)
        tag, body, _ = _parse_der_element(content, 0)
        return _detect_der_kind(_parse_der_elements(body)) if tag == _SEQUENCE else None
    except (ValueError, IndexError):
        return None


def is_encrypted_key(content: bytes, cipher: str, hex_iv: str) -> bool:
    """Check that ``content`` is consistent with its ``DEK-Info`` header: a one-block IV, and block alignment for CBC."""
    block_size = _BLOCK_BYTES.get(cipher.upper().partition("-")[0])
    if (
        block_size is None
        or len(hex_iv) != 2 * block_size
        or len(content) < _SHORTEST_KEY_BYTES
    ):
        return False
    return len(content) % block_size == 0 or not cipher.upper().endswith("CBC")


def _parse_der_element(content: bytes, offset: int) -> tuple[int, bytes, int]:
    """Parse the DER element at ``offset`` and return its tag, body and end offset."""
    tag = content[offset]
    length = content[offset + 1]
    offset = offset + 2
    if length & 0x80:
        n_length_bytes = length & 0x7F
        if not 1 <= n_length_bytes <= 4:
            raise ValueError("not a definite length")
        length = int.from_bytes(content[offset : offset + n_length_bytes])
        offset = offset + n_length_bytes
    if offset + length > len(content):
        raise ValueError("an element runs past the end of its container")
    return tag, content[offset : offset + length], offset + length


def _parse_der_elements(content: bytes) -> list[_DerElement]:
    """Parse consecutive DER elements, which must span ``content`` exactly."""
    elements, offset = [], 0
    while offset < len(content):
        tag, body, offset = _parse_der_element(content, offset)
        elements.append((tag, body))
    return elements


def _detect_der_kind(fields: list[_DerElement]) -> str | None:
    """Match the fields against PKCS #1 (RFC 8017), OpenSSL's DSA layout, SEC 1 (RFC 5915) and PKCS #8 (RFC 5958)."""
    tags = [tag for tag, _ in fields]
    bodies = [body for _, body in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        tag, scheme = _parse_der_elements(bodies[0])[0]
        return (
            "encrypted_key"
            if tag == _OID and scheme.startswith(_PASSWORD_SCHEMES)
            else None
        )
    if fields[0] not in ((_INTEGER, b"\0"), (_INTEGER, b"\1")):
        return None
    if tags[:9] == [_INTEGER] * 9 and len(bodies[1]) >= 32:
        return "rsa_key"
    if tags == [_INTEGER] * 6 and len(bodies[1]) >= 64:
        return "dsa_key"
    if (
        tags[1] == _OCTETS
        and bodies[0] == b"\1"
        and 20 <= len(bodies[1]) <= 66
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_key"
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_der_elements(bodies[1])[0][0] == _OID
        and len(_parse_der_elements(bodies[2])) == 1
    ):
        return "pkcs8_key"
    return None


def _detect_openssh_kind(content: bytes) -> str | None:
    """Detect an OpenSSH key by parsing its cipher, KDF, KDF options, key count (must be 1), and public and private sections."""
    offset, fields = len(_OPENSSH_MAGIC), []
    for has_body in (True, True, True, False, True, True):
        length = int.from_bytes(content[offset : offset + 4])
        offset = offset + 4
        end = offset + length * has_body
        if end > len(content):
            return None
        fields.append(content[offset:end] if has_body else length)
        offset = end
    cipher, _, _, n_keys, _, private_section = fields
    # An unencrypted private section starts with two identical check integers.
    is_valid = len(private_section) >= 32 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    return "openssh_key" if n_keys == 1 and is_valid else None


def _detect_pgp_kind(content: bytes) -> str | None:
    """Detect a version 4 PGP secret key from its packet header (old or new format) and leading key fields."""
    if content[0] in (0x94, 0x95):
        offset = 2 + content[0] % 2
        length = int.from_bytes(content[1:offset])
    elif content[0] == 0xC5 and content[1] < 224:
        offset, length = (
            (2, content[1])
            if content[1] < 192
            else (3, (content[1] - 192) * 256 + content[2] + 192)
        )
    else:
        return None
    key = content[offset : offset + length]
    if len(key) < length or key[0] != 4:
        return None
    mpi_bits = int.from_bytes(key[6:8])
    has_mpi = (
        key[5] in _PGP_NUMBER_ALGORITHMS
        and 512 <= mpi_bits < 8 * length
        and key[8] >> (mpi_bits - 1) % 8 == 1
    )
    has_curve_oid = (
        key[5] in _PGP_CURVE_ALGORITHMS and 5 <= key[6] <= 10 and key[7] in (0x2A, 0x2B)
    )
    return "pgp_key" if has_mpi or has_curve_oid else None
