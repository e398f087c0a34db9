"""UUIDs and hash keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# XDigit matches an ASCII hex digit. Unlike $, \z rejects a trailing newline.
_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
# 1-based position and length of each of the five groups in a UUID's 32 hex digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def hash_key(*columns: Column | str, separator: str = "") -> Column:
    """Return the MD5 hash of the concatenated columns, formatted as a UUID.

    Nulls are silently skipped, so filter them out first.
    """
    # Slice as binary to avoid the character scan that slicing a string requires.
    hex_digest = F.md5(F.concat_ws(separator, *columns)).cast("binary")
    return F.concat_ws(
        "-", *[hex_digest.substr(*group).cast("string") for group in _UUID_GROUPS]
    )


def is_uuid(text: Column) -> Column:
    """Check for the exact 8-4-4-4-12 hex format, ignoring case. Null input returns null."""
    return text.rlike(_UUID_PATTERN)
