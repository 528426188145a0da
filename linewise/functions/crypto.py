"""Deterministic field encryption for de-identification.

AES-128 in ECB mode with PKCS#5 padding, Base64 without line breaks. Equal
plaintexts give equal ciphertexts, which is what lets de-identified tables be
joined and counted; it also means the output is pseudonymised, not anonymous:
anyone holding the key can reverse it, and equal values stay visibly equal.

Encryption runs in the JVM (``aes_encrypt``); no plaintext passes through
Python or is written to logs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AES_128_KEY_BYTES = 16


def check_key(key: bytes | str) -> bytes:
    """Returns the key as bytes; raises ``ValueError`` unless it is 16 bytes."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) != AES_128_KEY_BYTES:
        raise ValueError(f"AES-128 needs a {AES_128_KEY_BYTES}-byte key, got {len(raw)} bytes")
    return raw


def encrypt_field(value: Column, key: bytes | str) -> Column:
    """Base64 of AES-128/ECB/PKCS#5 over the UTF-8 bytes of ``value``; NULL stays NULL."""
    raw = check_key(key)
    cipher = F.aes_encrypt(value, F.lit(raw), F.lit("ECB"), F.lit("PKCS"))
    # Spark's base64 breaks lines every 76 characters (MIME style); the export
    # format wants one unbroken value.
    return F.regexp_replace(F.base64(cipher), F.lit("[\r\n]"), F.lit(""))


def decrypt_field(token: Column, key: bytes | str) -> Column:
    """Inverse of :func:`encrypt_field`, for holders of the key."""
    raw = check_key(key)
    plain = F.aes_decrypt(F.unbase64(token), F.lit(raw), F.lit("ECB"), F.lit("PKCS"))
    return plain.cast("string")
