"""Detect private keys and signed JWTs by validating their structure rather than pattern matching.

Random bytes almost never have consistent nested length fields, and public keys and certificates
have different fields from private keys, so any candidate that parses is treated as a secret.
"""

import base64
import binascii
import json

# DER tags (ITU-T X.690). CONSTRUCTED is the flag bit for values that contain nested values.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
MAX_NESTING = 16
# Leading field tags of each private key format: RFC 8017, OpenSSL DSA, RFC 5958 and RFC 5915.
KEY_LAYOUTS = {
    "rsa_private_key": (INTEGER,) * 9,
    "dsa_private_key": (INTEGER,) * 6,
    "pkcs8_private_key": (INTEGER, SEQUENCE, OCTET_STRING),
    "ec_private_key": (INTEGER, OCTET_STRING),
}
KEY_VERSIONS = (b"\x00", b"\x01")
MIN_KEY_BYTES = 16
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
OPENSSH_MAGIC = b"openssh-key-v1\x00"
# Valid signature lengths in bytes for each JWT algorithm (RFC 7518, 8037 and 8812).
RSA_SIGNATURE_BYTES = range(128, 2049)
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], RSA_SIGNATURE_BYTES
    ),
}


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, otherwise ``None``."""
    try:
        return (
            _detect_openssh_key_type(data)
            if data.startswith(OPENSSH_MAGIC)
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def is_signed_jwt(candidate: str) -> bool:
    """Check for a non-empty payload and a signature length that matches the header's algorithm."""
    header, payload, signature = map(from_base64, candidate.split("."))
    try:
        valid_lengths = SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return bool(payload) and len(signature) in valid_lengths


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return ``b""`` for an invalid length."""
    try:
        return base64.urlsafe_b64decode(text.rstrip("=") + "==")
    except binascii.Error:
        return b""


def from_hex(text: str) -> bytes:
    try:
        return bytes.fromhex(text.removeprefix("0x"))
    except ValueError:
        return b""


def _detect_der_key_type(data: bytes) -> str | None:
    ((tag, content),) = _parse_der_values(data)
    tags, fields = zip(*_parse_der_values(content))
    if tag != SEQUENCE:
        return None
    if tags == (SEQUENCE, OCTET_STRING):
        (scheme_tag, scheme), *_ = _parse_der_values(fields[0])
        is_encrypted = scheme_tag == OBJECT_ID and scheme.startswith(PBE_OID_PREFIXES)
        return "encrypted_private_key" if is_encrypted else None
    if fields[0] not in KEY_VERSIONS or max(map(len, fields)) < MIN_KEY_BYTES:
        return None
    return next(
        (
            key_type
            for key_type, layout in KEY_LAYOUTS.items()
            if tags[: len(layout)] == layout
        ),
        None,
    )


def _parse_der_values(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into DER ``(tag, content)`` pairs, recursively validating lengths."""
    values, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        if offset + length > len(data) or depth > MAX_NESTING:
            raise ValueError("A value runs past the one that holds it")
        content = data[offset : offset + length]
        offset = offset + length
        if tag & CONSTRUCTED:
            _parse_der_values(content, depth + 1)
        values.append((tag, content))
    return values


def _detect_openssh_key_type(data: bytes) -> str | None:
    """Validate the OpenSSH layout: cipher, KDF, KDF options, key count 1, public and private key."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    key_count_offset = skip_strings(len(OPENSSH_MAGIC), 3)
    has_one_key = int.from_bytes(data[key_count_offset : key_count_offset + 4]) == 1
    is_fully_consumed = skip_strings(key_count_offset + 4, 2) == len(data)
    return "openssh_private_key" if has_one_key and is_fully_consumed else None
