"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tripmill.llm.queries import secret_spans
from tripmill.llm.secret_scan import find_secrets, redact_secrets, scan_secrets

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encode_wrapped_base64(data, width=10**6):
    return "\n".join(textwrap.wrap(base64.b64encode(data).decode(), width))


def encode_pem(data, label="PRIVATE KEY"):
    return f"-----BEGIN {label}-----\n{encode_wrapped_base64(data, 64)}\n-----END {label}-----"


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_algorithm_identifier(suffix):
    return encode_der(
        0x30, encode_der(6, bytes.fromhex("2a864886f70d01" + suffix)), encode_der(5)
    )


RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
KEYS = {
    "pkcs1": RSA_KEY,
    "dsa": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_algorithm_identifier("0101"),
        encode_der(4, RSA_KEY),
    ),
    "encrypted_pkcs8": encode_der(
        0x30, encode_algorithm_identifier("050d"), encode_der(4, random_bytes(125))
    ),
    "openssh": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_length_prefixed(b"none", b"none", b""),
        encode_length_prefixed(RSA_KEY, RSA_KEY),
    ),
    "openpgp": b"\xc5\xc0\x08\x04" + random_bytes(199) + b"\xb4\x06nobody",
}


def find_validated_secrets(secret):
    text = f"é😀 see: {secret}\nand so on"
    return [
        (text[s.start : s.end], s.kind, s.detail)
        for s in find_secrets(text)
        if s.detail
    ]


@pytest.mark.parametrize("encoding", KEYS)
def test_detects_private_key_in_every_text_encoding(encoding):
    key = KEYS[encoding]
    pem_variants = [
        encode_pem(key),
        encode_pem(key).replace("\n", "\\n"),
        encode_wrapped_base64(encode_pem(key).encode()),
    ]
    for encoded in (
        *pem_variants,
        encode_wrapped_base64(key),
        encode_wrapped_base64(key, 64),
        key.hex(),
        key.hex().upper(),
    ):
        assert find_validated_secrets(encoded) == [(encoded, "private_key", encoding)]


def test_detects_ascii_armoured_keys_with_headers_and_checksum():
    def encode_with_headers(data, header, checksum=""):
        begin_line, _, rest = encode_pem(data).partition("\n")
        return f"{begin_line}\n{header}\n\n" + rest.replace(
            "-----END", f"{checksum}-----END"
        )

    cipher_header = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}"
    pgp_key = encode_with_headers(KEYS["openpgp"], "Version: 2", "=AbCd\n")
    encrypted_key = encode_with_headers(RSA_KEY[:96], cipher_header)
    assert find_validated_secrets(pgp_key) == [(pgp_key, "private_key", "openpgp")]
    assert find_validated_secrets(encrypted_key) == [
        (encrypted_key, "private_key", "encrypted_pem")
    ]
    assert (
        find_validated_secrets(encode_with_headers(RSA_KEY[:95], cipher_header)) == []
    )


def test_jwt_signature_length_must_match_header_algorithm():
    token = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)
    assert find_validated_secrets(token) == [(token, "signed_token", "HS256")]
    for header, size in (
        ({"alg": "HS256"}, 31),
        ({"alg": ["none"]}, 32),
        ({"type": "JWT"}, 32),
    ):
        assert find_validated_secrets(make_jwt(header, size)) == []


def test_ignores_public_and_malformed_keys():
    public_key = encode_der(
        0x30, encode_algorithm_identifier("0101"), encode_der(3, random_bytes(200))
    )
    wrong_inner_length = RSA_KEY[:8] + b"\x3f" + RSA_KEY[9:]
    malformed = [
        RSA_KEY[:-1],
        RSA_KEY + b"\0",
        wrong_inner_length,
        KEYS["openssh"][:-1],
        random_bytes(300),
    ]
    for data in (public_key, *malformed):
        assert (
            find_validated_secrets(encode_pem(data))
            == find_validated_secrets(encode_wrapped_base64(data))
            == find_validated_secrets(data.hex())
            == []
        )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 API_Key' : 'abc.12", [("assign", 2, 20)]),
        ("token=abcde passwd\t=abcdefg to\N{KELVIN SIGN}en=abcdefg", []),
        ("token=token: abcdefg", []),
        ("AKIA" + "A" * 15 + " xAKIA" + "B" * 16, [("access", 21, 41)]),
        ("f" * 23 + " secret=" + "0" * 24, [("assign", 24, 55), ("hex", 31, 55)]),
    ],
)
def test_pattern_boundary_cases(text, spans):
    assert [secret[:3] for secret in find_secrets(text)] == spans


def test_scans_and_redacts_edge_case_rows(spark):
    filler = "eyJ" * 10**5 + " -----BEGIN A----- " * 10**4 + "Zm9v" * 10**5
    secret_text = f'token = "{"a1" * 20}" and {encode_pem(RSA_KEY)}.'
    texts = [None, "", "plain", secret_text, secret_text, f"{filler} password: made-up"]
    docs = with_conflicting_columns(documents(spark, texts), "secrets")
    scanned, redacted = collect_sorted(scan_secrets(docs)), collect_sorted(
        redact_secrets(docs, marker="#")
    )

    assert [len(row["secrets"]) for row in scanned] == [0, 0, 0, 3, 3, 1]
    expected = [*texts[:3], *['token = "#" and #.'] * 2, f"{filler} password: #"]
    assert [row["text"] for row in redacted] == expected
    assert preserves_conflicting_columns(scanned + redacted)
    assert (
        scan_secrets(docs.limit(0)).collect()
        == redact_secrets(docs.limit(0)).collect()
        == []
    )


def test_report_digests_match_reference_regexes(spark, typical_dir):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?i)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    texts = (
        pq.read_table(f"{typical_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted(secret_spans(spark, typical_dir))
    for text, row in zip(texts, rows, strict=True):
        matches = [
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        spans = ",".join(span for _, span in sorted(matches))
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in patterns] == [
            spans.count(kind) for kind in patterns
        ]
    assert any(row["spans"] for row in rows)
