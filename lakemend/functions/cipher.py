"""Column protection: AES-128/ECB/PKCS5 over UTF-8 text, Base64 on the wire.

ECB is deterministic: equal plaintexts give equal ciphertexts. That is what lets protected
columns still act as join and lookup keys, and it also reveals which values are equal.

The key is derived once on the driver from a configured passphrase (a short config string,
not data) and enters the plan as a binary literal. Set ``spark.sql.redaction.string.regex``
on clusters where plans are logged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_MODES = ("raw", "md5_tail", "sha1prng")

# Standard Base64 with padding, nothing else (no white space, no URL-safe alphabet).
_STRICT_BASE64 = "^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def derive_key(passphrase: str, key_mode: str = "raw") -> bytes:
    """Turn a passphrase into a 16-byte AES key.

    raw:      the passphrase's UTF-8 bytes, which must be exactly 16 bytes long.
    md5_tail: the last 16 characters of the hex MD5 of the passphrase.
    sha1prng: the first 16 bytes of SHA1(SHA1(passphrase)), which is what a JDK SHA1PRNG
              generator seeded with the passphrase yields as its first 16 bytes.
    A bad passphrase fails here, before any data is read.
    """
    if key_mode == "raw":
        key = passphrase.encode("utf-8")
    elif key_mode == "md5_tail":
        key = hashlib.md5(passphrase.encode("utf-8")).hexdigest()[-16:].encode("ascii")
    elif key_mode == "sha1prng":
        key = hashlib.sha1(hashlib.sha1(passphrase.encode("utf-8")).digest()).digest()[:16]
    else:
        raise ValueError(f"unknown key mode {key_mode!r}; expected one of {KEY_MODES}")
    if len(key) != 16:
        raise ValueError(f"an AES-128 key needs 16 bytes, the passphrase gives {len(key)}")
    return key


def _key(key: bytes) -> Column:
    return F.lit(bytearray(key))


def encrypt_text(text: Column, key: bytes) -> Column:
    """Base64 ciphertext of the UTF-8 bytes of ``text``; NULL stays NULL, no line breaks."""
    raw = F.aes_encrypt(F.encode(text, "UTF-8"), _key(key), F.lit("ECB"), F.lit("PKCS"))
    return F.regexp_replace(F.base64(raw), "[\\r\\n]", "")


def decrypt_text(cipher_b64: Column, key: bytes) -> Column:
    """Plaintext of Base64 ciphertext, or NULL when it is not strict Base64, the padding is
    wrong, the key does not fit or the bytes are not valid UTF-8."""
    raw = F.when(cipher_b64.rlike(_STRICT_BASE64), F.try_to_binary(cipher_b64, F.lit("base64")))
    return F.try_validate_utf8(F.try_aes_decrypt(raw, _key(key), F.lit("ECB"), F.lit("PKCS")).cast("string"))
