"""Validate private keys and signed JWTs by parsing their encodings to rule out false positives."""

import base64
import json
import re

# DER tags, and the expected tag sequence for each private key format.
_INTEGER, _OBJECT_ID, _SEQUENCE = 0x02, 0x06, 0x30
_KEY_LAYOUTS = {
    "pkcs1": re.compile(rb"\x02{9}\x30?"),
    "dsa": re.compile(rb"\x02{6}"),
    "sec1": re.compile(rb"\x02\x04\xa0?\xa1?"),
    "pkcs8": re.compile(rb"\x02\x30\x04\xa0?\x81?"),
    "encrypted_pkcs8": re.compile(rb"\x30\x04"),
}

# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and .1.12.
_ENCRYPTION_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Header bytes (old and new format) and versions of an OpenPGP secret key packet.
_PGP_SECRET_KEY_HEADERS = (b"\x94", b"\x95", b"\x96", b"\xc5")
_PGP_VERSIONS = (b"\x04", b"\x05", b"\x06")

# Valid JWT signature lengths in bytes, by algorithm. RSA signature length equals the key size.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(64, 2049)
    ),
}


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if malformed."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if ``data`` is exactly one private key, otherwise None."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh" if _is_openssh_key(data) else None
    if data.startswith(_PGP_SECRET_KEY_HEADERS):
        packets = _parse_pgp_packets(data)
        return "openpgp" if packets and packets[0].startswith(_PGP_VERSIONS) else None
    outer = _parse_der_fields(data) if data[:1] == bytes([_SEQUENCE]) else []
    fields = _parse_der_fields(outer[0][1]) if len(outer) == 1 else []
    tags = bytes(tag for tag, _ in fields)
    key_format = next(
        (name for name, layout in _KEY_LAYOUTS.items() if layout.fullmatch(tags)), None
    )
    if key_format is None or not all(
        content for tag, content in fields if tag <= _SEQUENCE
    ):
        return None
    if tags[0] != _INTEGER:
        return (
            key_format
            if _parse_algorithm_oid(fields[0][1]).startswith(_ENCRYPTION_OIDS)
            else None
        )
    if key_format == "pkcs8" and not (
        _parse_algorithm_oid(fields[1][1]) and len(_parse_der_fields(fields[2][1])) == 1
    ):
        return None
    return key_format if fields[0][1] in (b"\0", b"\1") else None


def detect_jwt_algorithm(header: str, signature: str) -> str | None:
    """Return the JWT header's algorithm if the signature length is valid for it, otherwise None."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return (
            algorithm
            if len(decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
            else None
        )
    except (ValueError, LookupError, TypeError, RecursionError):
        return None


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Return DER (tag, content) pairs, or an empty list unless they span ``data`` exactly."""
    fields, position = [], 0
    while position + 2 <= len(data):
        tag = data[position]
        length = data[position + 1]
        position = position + 2
        if length > 0x7F:
            end = position + length - 0x80
            length = int.from_bytes(data[position:end], "big")
            position = end
        fields.append((tag, data[position : position + length]))
        position += length
    return fields if position == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    fields = _parse_der_fields(identifier)
    return fields[0][1] if fields and fields[0][0] == _OBJECT_ID else b""


def _parse_pgp_packets(data: bytes) -> list[bytes]:
    """Return OpenPGP packet bodies, or an empty list unless the packets span ``data`` exactly."""
    bodies, position = [], 0
    while position + 2 < len(data) and data[position] & 0x80:
        header, first_octet, second_octet = data[position : position + 3]
        if not header & 0x40:
            start = position + 1 + (1 << (header & 3))
            length = int.from_bytes(data[position + 1 : start], "big")
        elif first_octet < 192:
            start, length = position + 2, first_octet
        elif first_octet < 255:
            start = position + 3
            length = ((first_octet - 192) << 8) + second_octet + 192
        else:
            start = position + 6
            length = int.from_bytes(data[position + 2 : position + 6], "big")
        position = start + length
        bodies.append(data[start:position])
    return bodies if position == len(data) else []


def _is_openssh_key(data: bytes) -> bool:
    """Validate the layout: cipher, KDF, KDF options, key count of 1, public key, private key."""
    position = len(_OPENSSH_MAGIC)
    for is_count in (False, False, False, True, False, False):
        value = int.from_bytes(data[position : position + 4], "big")
        if is_count and value != 1:
            return False
        position += 4 if is_count else 4 + value
    return position == len(data)
