"""Text predicates, and ids as bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty or only white space."""
    x = _col(c)
    return x.isNull() | x.rlike(r"^\s*$")


def blank_to_null(c: Column | str) -> Column:
    """The value, or null when it is blank; folds null and empty into one group."""
    x = _col(c)
    return F.when(~is_blank(x), x)


def token_match(text: Column | str, term: str) -> Column:
    """Whole-word match: lower-cased text split at every non letter/digit character.

    'rivers' does not match 'river'. Null text never matches.
    """
    tokens = F.split(F.lower(_col(text)), r"[^\p{L}\p{Nd}]+")
    return F.coalesce(F.array_contains(tokens, term.lower()), F.lit(False))


_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_DIGEST = r"^[0-9a-f]{32}\z"
#: Before any other text, so that it is longer than the 16 bytes of a UUID and the 17 of a digest.
_OTHER = bytes(18)


def pack_id(text: Column | str) -> Column:
    """An id as bytes, different for different ids: about half the size of its text for UUIDs and MD5 digests."""
    c = _col(text)
    uuid, digest = F.unhex(F.replace(c, F.lit("-"), F.lit(""))), F.concat(F.lit(bytes(1)), F.unhex(c))
    return F.when(c.rlike(_UUID), uuid).when(c.rlike(_DIGEST), digest).otherwise(F.concat(F.lit(_OTHER), c.cast("binary")))


def unpack_id(packed: Column | str) -> Column:
    """The text that :func:`pack_id` was given."""
    c = _col(packed)
    digits = F.lower(F.hex(c))
    parts = [F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    text = F.substring(c, len(_OTHER) + 1, 2**31 - 1).cast("string")
    return F.when(F.octet_length(c) == 16, F.concat_ws("-", *parts)).when(F.octet_length(c) == 17, F.substring(digits, 3, 32)).otherwise(text)
