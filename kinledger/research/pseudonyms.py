"""ID tokenization with HMAC-SHA-256 (RFC 2104), computed in the JVM using one derived key per kind of ID."""

import hmac

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, left, lit, sha2, unhex

from kinledger.sources.literals import literal_frame

# HMAC block size for SHA-256, and the ipad and opad bytes used to derive the inner and outer keys.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C
# With 128-bit tokens, the collision probability across a trillion IDs is about 1 in 10^15.
_TOKEN_DIGITS = 32


class MissingSecretError(ValueError):
    """Raised when the secret is missing or blank, which would let anyone compute the token for any ID."""


class Pseudonymizer:
    """Generates deterministic tokens for IDs.

    The same ID, kind and secret produce the same token in every release. Tokens are otherwise unlinkable.
    """

    def __init__(self, spark: SparkSession, secret: str | bytes | None):
        if not (secret and secret.strip()):
            raise MissingSecretError("pseudonyms need a secret")
        self._spark = spark
        self._secret = secret.encode() if isinstance(secret, str) else secret

    def token(self, kind: str, source_id: Column) -> Column:
        """Return the token for an ID's string value, or null if the ID is null.

        Keys are passed to tasks through scalar subqueries, because literals would leak into query plans and event logs.
        """
        key = hmac.digest(self._secret, kind.encode(), "sha256").ljust(
            _BLOCK_BYTES, b"\0"
        )
        padded_keys = [
            bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
        ]
        keys_df = literal_frame(
            self._spark, [padded_keys], "inner binary, outer binary"
        )
        inner_hash = sha2(
            concat(
                keys_df.select("inner").scalar(),
                source_id.cast("string").cast("binary"),
            ),
            256,
        )
        return left(
            sha2(concat(keys_df.select("outer").scalar(), unhex(inner_hash)), 256),
            lit(_TOKEN_DIGITS),
        )
