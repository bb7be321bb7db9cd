"""Detect credentials in text using regex patterns and structural validation of encoded data.

Password assignments, access key ids and long hex strings are reported on a regex match alone. Every
base64 or hex sequence is also decoded, but is reported only if `key_formats` can parse it as a
private key or signed token, or if it contains one. This excludes images, checksums and certificates.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tripmill.functions.columns import quoted
from tripmill.llm.batches import map_texts
from tripmill.llm.frames import unique_column_name, sanitize_text
from tripmill.llm.key_formats import (
    decode_base64,
    detect_private_key_format,
    detect_jwt_algorithm,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_STANDALONE_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Line breaks may be escaped, as they are inside a JSON string.
_WHITESPACE = re.compile(r"(?:\s|\\[rn])+")
_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([^-]+(?:-[^-]+)*)-----END \1-----"
)
# Inside a PEM block: headers and a trailing checksum, then the cipher header of an encrypted key.
_PEM_METADATA = re.compile(r"^ *(?:[\w-]+: .*|=\S{4}\s*$)", re.MULTILINE)
_CIPHER = re.compile(r"DEK-Info: [\w-]+-CBC,((?:[0-9A-F]{16}){1,2})\b")
_ENCODED = re.compile(
    r"[\w+/-]{40,}(?:\r?\n[\w+/-]{40,})*(?:\r?\n[\w+/-]+)?={0,2}", re.ASCII
)
_LINE = re.compile(r"\S+")
_HEX = re.compile("(?:[0-9A-Fa-f]{2}){32,}")
_TOKEN = re.compile(r"(e(?<![\w-]e)[wy][\w-]{10,})\.[\w-]*\.([\w-]+)", re.ASCII)


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code point positions, and ``end`` is exclusive.

    ``value_start`` is where the credential itself begins, after a prefix such as ``password=``.
    ``detail`` is the key's format or the token's algorithm.
    """

    kind: str
    start: int
    end: int
    value_start: int
    detail: str | None = None


def scan_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add or replace a ``secrets`` column listing each text's `Secret` findings.

    Findings are sorted by start offset, then by `KINDS` order. Matches of one pattern never overlap,
    but findings of different kinds may. All rows are preserved, including duplicates, with no
    shuffle. Texts are scanned in full. Null and empty texts produce an empty list.
    """
    schema = "array<struct<kind: string, start: int, end: int, value_start: int, detail: string>>"
    return docs.withColumn(
        "secrets", map_texts(find_secrets, schema, sanitize_text(text))
    )


def redact_secrets(
    docs: DataFrame, *, marker: str = "<SECRET>", text: str = "text"
) -> DataFrame:
    """Replace each credential found by `scan_secrets` with ``marker``, keeping any name prefix.

    Overlapping findings share one marker. All rows and columns are preserved, and texts without
    findings, including nulls, are unchanged.
    """

    def redact_text(content: str) -> str | None:
        parts, position = [], 0
        for secret in sorted(
            find_secrets(content), key=lambda finding: finding.value_start
        ):
            if secret.value_start >= position:
                parts += content[position : secret.value_start], marker
            position = max(position, secret.end)
        return "".join([*parts, content[position:]]) if parts else None

    temp_col = unique_column_name(docs, "redacted")
    redacted_df = docs.withColumn(
        temp_col, map_texts(redact_text, "string", sanitize_text(text))
    )
    return redacted_df.withColumn(text, coalesce(temp_col, quoted(text))).drop(temp_col)


def find_secrets(text: str) -> list[Secret]:
    """Return all findings in a text, sorted by start offset and then by `KINDS` order."""
    findings = [*_find_pattern_secrets(text), *_find_structured_secrets(text)]
    return sorted(findings, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _find_pattern_secrets(text: str) -> Iterator[Secret]:
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Secret("assign", *match.span(), match.start(1))
    for kind, pattern in _STANDALONE_PATTERNS.items():
        yield from (
            Secret(kind, *match.span(), match.start())
            for match in pattern.finditer(text)
        )


def _find_structured_secrets(text: str) -> Iterator[Secret]:
    for match in _TOKEN.finditer(text):
        if algorithm := detect_jwt_algorithm(*match.groups()):
            yield Secret("signed_token", *match.span(), match.start(), algorithm)
    position = 0
    for match in _PEM_BLOCK.finditer(text):
        if key_format := _detect_pem_key_format(match[2].replace("\\n", "\n")):
            yield from _find_encoded_secrets(text, position, match.start())
            yield Secret("private_key", *match.span(), match.start(), key_format)
            position = match.end()
    yield from _find_encoded_secrets(text, position, len(text))


def _detect_pem_key_format(body: str) -> str | None:
    """Detect the key format of a PEM body. Encrypted bodies must align to the cipher block size."""
    data = decode_base64(_WHITESPACE.sub("", _PEM_METADATA.sub("", body)))
    if cipher := _CIPHER.search(body):
        return (
            "encrypted_pem" if data and len(data) % (len(cipher[1]) // 2) == 0 else None
        )
    return detect_private_key_format(data)


def _find_encoded_secrets(text: str, start: int, end: int) -> Iterator[Secret]:
    """Yield secrets found in raw base64 or hex sequences.

    A multiline sequence may be a single line-wrapped value, possibly followed by a word of prose,
    or one value per line.
    """
    for match in _ENCODED.finditer(text, start, end):
        line_spans = [line.span() for line in _LINE.finditer(text, *match.span())]
        candidates = (
            _decode_secret(text, match.start(), stop) for _, stop in line_spans[-2:]
        )
        if len(line_spans) > 1 and (secret := next(filter(None, candidates), None)):
            yield secret
            line_spans = [span for span in line_spans if span[0] > secret.end]
        yield from filter(None, (_decode_secret(text, *span) for span in line_spans))


def _decode_secret(text: str, start: int, end: int) -> Secret | None:
    encoded = _WHITESPACE.sub("", text[start:end])
    hex_digits = encoded.removeprefix("0x")
    data = (
        bytes.fromhex(hex_digits)
        if _HEX.fullmatch(hex_digits)
        else decode_base64(encoded)
    )
    if key_format := detect_private_key_format(data):
        return Secret("private_key", start, end, start, key_format)
    nested_secret = next(_find_structured_secrets(data.decode("latin-1")), None)
    return nested_secret and Secret(
        nested_secret.kind, start, end, start, nested_secret.detail
    )
