"""Pure-Python AES-256 (FIPS 197, NIST SP 800-38A/D), used to cross-check Spark's implementation. For tests only."""

import base64
import binascii
import hashlib
from functools import cache


def _gf_multiply(a: int, b: int) -> int:
    product = 0
    for bit in range(8):
        product ^= a if b >> bit & 1 else 0
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
    return product


def _compute_sbox_entry(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    unreduced = inverse ^ inverse << 1 ^ inverse << 2 ^ inverse << 3 ^ inverse << 4
    return (unreduced ^ unreduced >> 8 ^ 0x63) & 0xFF


_SBOX = bytes(map(_compute_sbox_entry, range(256)))
_INV_SBOX = bytes(_SBOX.index(byte) for byte in range(256))
_GF_MUL_TABLES = {
    factor: [_gf_multiply(byte, factor) for byte in range(256)]
    for factor in (1, 2, 3, 9, 11, 13, 14)
}


def _xor(a: bytes, b: bytes) -> bytes:
    return bytes(x ^ y for x, y in zip(a, b))


def _split_blocks(data: bytes) -> list[bytes]:
    return [data[start : start + 16] for start in range(0, len(data), 16)]


@cache
def _schedule(key: bytes) -> list[bytes]:
    words = [key[start : start + 4] for start in range(0, 32, 4)]
    for index in range(8, 60):
        word = words[-1]
        if index % 8 == 0:
            word = _xor(
                (word[1:] + word[:1]).translate(_SBOX),
                bytes([1 << (index // 8 - 1), 0, 0, 0]),
            )
        elif index % 8 == 4:
            word = word.translate(_SBOX)
        words.append(_xor(words[-8], word))
    return _split_blocks(b"".join(words))


def _shift_rows(state: bytes, direction: int) -> bytes:
    return bytes(
        state[(index + direction * 4 * (index % 4)) % 16] for index in range(16)
    )


def _mix_columns(state: bytes, factors: tuple[int, ...]) -> bytes:
    a, b, c, d = (_GF_MUL_TABLES[factor] for factor in factors)
    columns = (state[start : start + 4] * 2 for start in range(0, 16, 4))
    return bytes(
        a[x[row]] ^ b[x[row + 1]] ^ c[x[row + 2]] ^ d[x[row + 3]]
        for x in columns
        for row in range(4)
    )


def _encrypt_block(key: bytes, block: bytes) -> bytes:
    initial_key, *round_keys, final_key = _schedule(key)
    state = _xor(block, initial_key)
    for round_key in round_keys:
        state = _xor(
            _mix_columns(_shift_rows(state.translate(_SBOX), 1), (2, 3, 1, 1)),
            round_key,
        )
    return _xor(_shift_rows(state.translate(_SBOX), 1), final_key)


def _decrypt_block(key: bytes, block: bytes) -> bytes:
    initial_key, *round_keys, final_key = _schedule(key)
    state = _shift_rows(_xor(block, final_key), -1).translate(_INV_SBOX)
    for round_key in reversed(round_keys):
        state = _shift_rows(
            _mix_columns(_xor(state, round_key), (14, 11, 13, 9)), -1
        ).translate(_INV_SBOX)
    return _xor(state, initial_key)


def _apply_ctr_mode(key: bytes, iv: bytes, data: bytes) -> bytes:
    return b"".join(
        _xor(block, _encrypt_block(key, iv + counter.to_bytes(4)))
        for counter, block in enumerate(_split_blocks(data), 2)
    )


def _compute_gcm_tag(key: bytes, iv: bytes, ciphertext: bytes) -> bytes:
    hash_subkey = int.from_bytes(_encrypt_block(key, bytes(16)))
    digest = 0
    for block in [*_split_blocks(ciphertext), (8 * len(ciphertext)).to_bytes(16)]:
        term = digest ^ int.from_bytes(block.ljust(16, b"\0"))
        shifted = hash_subkey
        digest = 0
        for bit in reversed(range(128)):
            digest ^= shifted if term >> bit & 1 else 0
            shifted = shifted >> 1 ^ (0xE1 << 120 if shifted & 1 else 0)
    return _xor(digest.to_bytes(16), _encrypt_block(key, iv + (1).to_bytes(4)))


def encrypt_cbc(key: bytes, iv: bytes, plaintext: bytes) -> bytes:
    padding = 16 - len(plaintext) % 16
    cipher_blocks = [iv]
    for block in _split_blocks(plaintext + bytes([padding]) * padding):
        cipher_blocks.append(_encrypt_block(key, _xor(block, cipher_blocks[-1])))
    return b"".join(cipher_blocks[1:])


def encrypt_payload(
    plaintext: bytes, cipher_key: str, mode: str | None, iv: bytes
) -> str:
    key = hashlib.sha256(cipher_key.encode()).digest()
    if mode == "CBC":
        return base64.b64encode(iv + encrypt_cbc(key, iv, plaintext)).decode()
    ciphertext = _apply_ctr_mode(key, iv[:12], plaintext)
    return base64.b64encode(
        iv[:12] + ciphertext + _compute_gcm_tag(key, iv[:12], ciphertext)
    ).decode()


@cache
def unseal(payload: str, cipher_key: str, mode: str | None) -> str | None:
    """Decrypt a Base64 payload and return the plaintext, or None if decoding or decryption fails."""
    key = hashlib.sha256(cipher_key.encode()).digest()
    try:
        data = base64.b64decode(
            payload.replace("\r", "").replace("\n", "").encode(), validate=True
        )
        if mode != "CBC":
            iv = data[:12]
            ciphertext = data[12:-16]
            tag = data[-16:]
            has_valid_tag = (
                len(data) >= 28 and _compute_gcm_tag(key, iv, ciphertext) == tag
            )
            return (
                _apply_ctr_mode(key, iv, ciphertext).decode() if has_valid_tag else None
            )
        if len(data) < 32 or len(data) % 16:
            return None
        cipher_blocks = _split_blocks(data)
        padded = b"".join(
            _xor(_decrypt_block(key, block), previous)
            for previous, block in zip(cipher_blocks, cipher_blocks[1:])
        )
        padding = padded[-1]
        has_valid_padding = 1 <= padding <= 16 and padded.endswith(
            bytes([padding]) * padding
        )
        return padded[:-padding].decode() if has_valid_padding else None
    except (binascii.Error, UnicodeDecodeError):
        return None
