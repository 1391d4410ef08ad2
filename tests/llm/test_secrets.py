"""Tests for secret detection. All keys and tokens are synthetic, with valid structure and random contents."""

import base64
import hashlib
import json
import random
import re
import textwrap
from functools import reduce

from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tidewire.llm import queries
from tidewire.llm.secrets import find_secrets
from tidewire.llm.spans import redact

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def b64(content):
    return base64.b64encode(content).decode()


def encode_pem(label, content, line_break="\n"):
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(content), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, signature_bytes):
    parts = (header, b'{"sub":"nobody"}', random_bytes(signature_bytes))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, random_bytes(size)) for size in (128, 3, 128, 64, 64, 64, 64, 64)),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, random_bytes(32))),
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(32)),
    encode_der(0xA0, encode_der(6, random_bytes(8))),
)
ENCRYPTED_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(4, random_bytes(96)),
)
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), b"abcdabcd" + random_bytes(128))
)


def test_only_candidates_that_parse_are_reported(spark):
    kind_by_secret = {
        encode_pem("RSA PRIVATE KEY", RSA_KEY): "rsa_key",
        encode_pem("PRIVATE KEY", PKCS8_KEY, "\\n"): "pkcs8_key",
        encode_pem("OPENSSH PRIVATE KEY", OPENSSH_KEY): "openssh_key",
        b64(ENCRYPTED_KEY): "encrypted_key",
        EC_KEY.hex().upper(): "ec_key",
        "\n".join(textwrap.wrap(b64(RSA_KEY), 76)): "rsa_key",
        b64(encode_pem("EC PRIVATE KEY", EC_KEY).encode()): "ec_key",
        make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32): "jwt",
        make_jwt(b'{ "alg": "RS256" }', 256): "jwt",
    }
    non_secrets = [
        b64(random_bytes(600)),
        encode_pem(
            "PUBLIC KEY",
            encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33))),
        ),
        encode_pem("RSA PRIVATE KEY", RSA_KEY[:-9]),
        encode_pem("RSA PRIVATE KEY", RSA_KEY[:9] + b"\1" + RSA_KEY[10:]),
        encode_pem("OPENSSH PRIVATE KEY", OPENSSH_KEY[:-1]),
        make_jwt(b'{"alg":"HS256"}', 40),
        make_jwt(b'{"typ":"not signed"}', 32),
        "Basic understanding",
    ]
    texts = [
        f"é 😀 {candidate} end" for candidate in [*kind_by_secret, *non_secrets]
    ] + [f"Basic {b64(b'nobody:made-up')}"]
    redacted_df = find_secrets(documents(spark, texts)).withColumn(
        "redacted", redact(F.col("text"), F.col("secrets"))
    )
    expected = (
        [f"é 😀 <{kind}> end" for kind in kind_by_secret.values()]
        + texts[len(kind_by_secret) : -1]
        + ["Basic <basic_login>"]
    )
    assert [
        row.redacted for _, row in sorted(collect_by_id(redacted_df).items())
    ] == expected


def make_armour_variants(pem):
    """Return variants of a PEM block as it might appear in code, configuration, diffs, logs and HTML."""
    lines = pem.split("\n")
    templates = ["# {}", "//{}", " * {}", "+{}", "> > {}", '    "{}\\n" +', "'{}',"]
    templates += ['out.append("{}");', "echo {} >> key"]
    variants = ["\n".join(map(template.format, lines)) for template in templates]
    variants += [
        "\n".join(
            f"12:00:{second:02} INFO worker{second} {line}"
            for second, line in enumerate(lines)
        )
    ]
    variants += [separator.join(lines) for separator in ("\r\n", " ", "<br/>", "&#10;")]
    return variants + [
        json.dumps(pem).replace("/", "\\/").replace("+", "\\u002B"),
        json.dumps(json.dumps(pem)),
    ]


def make_encrypted_pem(cipher, iv_bytes, content):
    headers = f"-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{random_bytes(iv_bytes).hex().upper()}\n\n"
    return encode_pem("RSA PRIVATE KEY", content).replace("-----\n", headers, 1)


def collect_secret_spans(spark, texts):
    return [
        list(map(tuple, row.secrets))
        for _, row in sorted(
            collect_by_id(find_secrets(documents(spark, texts))).items()
        )
    ]


def test_detects_pem_keys_embedded_in_code_logs_and_markup(spark):
    pgp = b"\4" + random_bytes(4) + b"\1\x08\0\x80" + random_bytes(900)
    private_keys = {
        encode_pem("RSA PRIVATE KEY", RSA_KEY): "rsa_key",
        encode_pem("PRIVATE KEY", PKCS8_KEY): "pkcs8_key",
        encode_pem("OPENSSH PRIVATE KEY", OPENSSH_KEY): "openssh_key",
        encode_pem(
            "PGP PRIVATE KEY BLOCK", b"\x95" + len(pgp).to_bytes(2) + pgp
        ): "pgp_key",
        make_encrypted_pem("AES-128-CBC", 16, random_bytes(624)): "encrypted_key",
        make_encrypted_pem("DES-EDE3-CBC", 8, random_bytes(584)): "encrypted_key",
    }
    non_secrets = [
        encode_pem(
            "PUBLIC KEY",
            encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(270))),
        ),
        encode_pem(
            "CERTIFICATE",
            encode_der(
                0x30,
                encode_der(0x30, encode_der(2, random_bytes(9)), ALGORITHM_IDENTIFIER),
                ALGORITHM_IDENTIFIER,
                encode_der(3, random_bytes(257)),
            ),
        ),
        encode_pem("PGP PUBLIC KEY BLOCK", b"\x99" + len(pgp).to_bytes(2) + pgp),
        encode_pem("RSA PRIVATE KEY", random_bytes(600)),
        make_encrypted_pem("AES-128-CBC", 16, random_bytes(620)),
        make_encrypted_pem("AES-128-CBC", 8, random_bytes(624)),
    ]
    secret_texts = {
        text: kind
        for pem, kind in private_keys.items()
        for text in make_armour_variants(pem)
    }
    non_secret_texts = [
        text for pem in non_secrets for text in make_armour_variants(pem)
    ]
    expected = [
        [(kind, text.index("-----"), text.rindex("-----") + 5)]
        for text, kind in secret_texts.items()
    ]
    assert collect_secret_spans(
        spark, [*secret_texts, *non_secret_texts]
    ) == expected + [[]] * len(non_secret_texts)


def test_detects_keys_with_nested_encoding_or_missing_footer(spark):
    pem = encode_pem("RSA PRIVATE KEY", RSA_KEY)
    encoded_keys = [
        reduce(lambda text, _: b64(text.encode()), range(depth), pem)
        for depth in (3, 4, 12)
    ]
    encoded_keys += [
        b64(b"\xff" * 40 + b64(pem.encode().hex().encode()).encode()),
        pem.rpartition("\n")[0],
    ]
    assert collect_secret_spans(spark, encoded_keys) == [
        [("rsa_key", 0, len(text))] for text in encoded_keys
    ]
    assert collect_secret_spans(
        spark, [f"{b64(random_bytes(90))}\n{b64(RSA_KEY)}"]
    ) == [[("rsa_key", 121, 121 + len(b64(RSA_KEY)))]]


def test_baseline_spans_match_reference_regexes(spark, data_dir, tmp_path):
    patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        ("access", r"AKIA[A-Z0-9]+", 16),
        ("hex", r"[0-9a-f]+", 32),
    ]
    rng = random.Random(1)
    parts = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "ABC123",
        "0123456789abcdef",
        "é",
        "x",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1500)] + [None]
    texts += [row.text for row in queries.read_table(spark, data_dir).collect()]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert "Exchange" not in get_executed_plan(result_df)
    for doc_id, row in collect_by_id(result_df).items():
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, texts[doc_id] or "")
            if len(match[match.re.groups]) >= min_length
        )
        assert row.spans == ",".join(span for _, _, span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[1] == rank for s in spans) for rank in range(3)
        ]


def test_handles_edge_case_rows_and_adversarial_texts(spark):
    adversarial_texts = [
        "ey" * 200_000,
        "-----BEGIN KEY-----" * 20_000,
        "token" + " " * 200_000,
        make_jwt(b"[" * 50_000, 32),
    ]
    adversarial_texts += [
        "\\" * 200_000,
        "-----BEGIN KEY-----" + "zz " * 90_000,
        ("Z" * 70 + " " * 900) * 300,
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            make_edge_case_rows()
            + [(20 + n, text) for n, text in enumerate(adversarial_texts)],
        )
    )
    assert [row.secrets for row in find_secrets(docs).collect()] == [[]] * (
        len(make_edge_case_rows()) + len(adversarial_texts)
    )
    assert find_secrets(docs.limit(0)).count() == 0
