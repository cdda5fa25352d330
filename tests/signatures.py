"""Test keys and certificates, and a signature verifier that shares no code with the signer."""

import base64
import hashlib
import io
import re
import zipfile
from itertools import groupby
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from tests.builders import collect_sorted_rows

# Insecure, test-only RSA key built from two well-known Mersenne primes.
P, Q, EXPONENT = 2**521 - 1, 2**607 - 1, 65537

# DER-encoded algorithm identifiers for RSA and RSA with SHA-256, and the SHA-256 DigestInfo prefix.
_RSA_ALGORITHM_ID = bytes.fromhex("300d06092a864886f70d0101010500")
_RSA_SHA256_ALGORITHM_ID = bytes.fromhex("300d06092a864886f70d01010b0500")
_SHA256_DIGEST_INFO_PREFIX = bytes.fromhex("3031300d060960864801650304020105000420")


def _encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = len(body).to_bytes(1 + (len(body) > 255))
    return bytes([tag, *[128 + len(length)] * (len(body) > 127)]) + length + body


def _encode_der_integer(value: int) -> bytes:
    return _encode_der(0x02, value.to_bytes(value.bit_length() // 8 + 1))


def _encode_pem(label: str, der: bytes) -> str:
    return f"-----BEGIN {label}-----\n{base64.encodebytes(der).decode()}-----END {label}-----\n"


def private_key_pem() -> str:
    d = pow(EXPONENT, -1, (P - 1) * (Q - 1))
    key_fields = (0, P * Q, EXPONENT, d, P, Q, d % (P - 1), d % (Q - 1), pow(Q, -1, P))
    key = _encode_der(0x04, _encode_der(0x30, *map(_encode_der_integer, key_fields)))
    return _encode_pem(
        "PRIVATE KEY", _encode_der(0x30, _encode_der_integer(0), _RSA_ALGORITHM_ID, key)
    )


def certificate_pem(modulus: int = P * Q) -> str:
    public_key_info = _encode_der(
        0x30,
        _RSA_ALGORITHM_ID,
        _encode_der(
            0x03,
            b"\0",
            _encode_der(
                0x30, _encode_der_integer(modulus), _encode_der_integer(EXPONENT)
            ),
        ),
    )
    name = _encode_der(0x30)
    validity = _encode_der(0x30, *[_encode_der(0x17, b"240101000000Z")] * 2)
    tbs_certificate = _encode_der(
        0x30,
        _encode_der_integer(1),
        _RSA_SHA256_ALGORITHM_ID,
        name,
        validity,
        name,
        public_key_info,
    )
    return _encode_pem(
        "CERTIFICATE",
        _encode_der(
            0x30,
            tbs_certificate,
            _RSA_SHA256_ALGORITHM_ID,
            _encode_der(0x03, b"\0unsigned"),
        ),
    )


def certificate_row(ruc: str) -> dict:
    return {"ruc": ruc, "pem": private_key_pem() + certificate_pem()}


def verify_signed_xml(signed: bytes) -> ElementTree.Element:
    """Verify the digest and signature, then return the parsed document."""
    document = ElementTree.fromstring(signed)
    text = signed.decode()
    unsigned = re.sub(r"\A<\?xml.*?\?>|<Signature .*</Signature>", "", text)
    digest = base64.b64decode(document.findtext(".//{*}DigestValue"))
    assert digest == hashlib.sha256(unsigned.encode()).digest()

    signed_info = ElementTree.canonicalize(
        re.search("<SignedInfo.*</SignedInfo>", text)[0]
    )
    signature = base64.b64decode(document.findtext(".//{*}SignatureValue"))
    padded = pow(int.from_bytes(signature), EXPONENT, P * Q).to_bytes(len(signature))
    expected = (
        b"\0"
        + _SHA256_DIGEST_INFO_PREFIX
        + hashlib.sha256(signed_info.encode()).digest()
    )
    assert padded == b"\x00\x01" + expected.rjust(len(signature) - 2, b"\xff")
    return document


def reassemble_files(
    parts: DataFrame, path_col: str = "path", content_col: str = "content"
) -> dict[str, bytes]:
    rows = collect_sorted_rows(parts, path_col, "part_no", f"binary({content_col})")
    return {
        path: b"".join(row[2] for row in group)
        for path, group in groupby(rows, lambda row: row[0])
    }


def decode_outbox_files(outbox: DataFrame) -> dict[str, bytes]:
    """Decode the file in each outbox request as the remote service would."""
    return {
        path: base64.b64decode(
            ElementTree.fromstring(body).findtext(".//contentFile"), validate=True
        )
        for path, body in reassemble_files(outbox, "ruta_xml", "body").items()
    }


def unzip_xml(zip_bytes: bytes) -> bytes:
    with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
        [name] = archive.namelist()
        assert name.endswith(".xml")
        return archive.read(name)
