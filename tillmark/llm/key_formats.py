"""Structural validation of private keys and signed tokens.

Signatures and key values are not verified cryptographically. Every declared length must fit exactly
within its container, which practically never happens with random bytes.
"""

import base64
import binascii
import json
import re
from collections.abc import Iterator

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each JSON Web Signature algorithm family.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256K?": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    "[RP]S(256|384|512)": range(128, 2049),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is a complete PKCS#1, PKCS#8, SEC1, DSA or OpenSSH private key.

    Public keys and certificates do not match.
    """
    try:
        return (
            _is_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _is_der_key(data)
        )
    except ValueError:
        return False


def is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Return whether three base64 segments have the structure of a signed JWT.

    Requires a JSON header, non-empty claims and a signature size that matches the header's ``alg``.
    """
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
    except (ValueError, TypeError, KeyError, RecursionError):
        return False
    signature_size = len(decode_base64(signature))
    return bool(decode_base64(claims)) and any(
        re.fullmatch(pattern, str(algorithm)) and signature_size in valid_sizes
        for pattern, valid_sizes in _SIGNATURE_BYTES.items()
    )


def _is_der_key(data: bytes) -> bool:
    if not data.startswith(bytes([_SEQUENCE])):
        return False
    _check_nested_lengths(data)
    [(_, body)] = _parse_der_elements(data)
    fields = _parse_der_elements(body)
    tags = [tag for tag, _ in fields]
    if tags == [
        _SEQUENCE,
        _OCTETS,
    ]:  # Encrypted PKCS#8: a scheme with parameters, then the key.
        return [tag for tag, _ in _parse_der_elements(fields[0][1])] == [
            _OBJECT_ID,
            _SEQUENCE,
        ]
    has_version = tags[:1] == [_INTEGER] and fields[0][1] in (b"\0", b"\1")
    is_pkcs1_or_dsa = tags[:9] == [_INTEGER] * 9 or tags == [_INTEGER] * 6
    is_pkcs8 = tags[1:3] == [_SEQUENCE, _OCTETS] and fields[1][1].startswith(
        bytes([_OBJECT_ID])
    )
    is_sec1 = tags[1:2] == [_OCTETS] and len(fields[1][1]) >= 20
    return has_version and (is_pkcs1_or_dsa or is_pkcs8 or is_sec1)


def _check_nested_lengths(data: bytes) -> None:
    stack = [(0, len(data))]
    while stack:
        children = _iter_der_spans(data, *stack.pop())
        stack += [(start, stop) for tag, start, stop in children if tag & _CONSTRUCTED]


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    return [
        (tag, data[start:stop])
        for tag, start, stop in _iter_der_spans(data, 0, len(data))
    ]


def _iter_der_spans(
    data: bytes, offset: int, stop: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the tag, content start and content end of each DER element in ``data[offset:stop]``.

    The elements must fill the range exactly.
    """
    while offset < stop:
        tag, size = data[offset : offset + 2]
        offset += 2
        if size & 0x80:
            n_bytes = size & 0x7F
            size = int.from_bytes(data[offset : offset + n_bytes], "big")
            offset = offset + n_bytes
        if offset + size > stop:
            raise ValueError("a length runs past its container")
        yield tag, offset, offset + size
        offset += size


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count, public keys, private data."""
    offset = _skip_strings(data, len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4], "big")
    return n_keys > 0 and _skip_strings(data, offset + 4, n_keys + 1) == len(data)


def _skip_strings(data: bytes, offset: int, count: int) -> int:
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
        if offset > len(data):
            raise ValueError("a length runs past its container")
    return offset
