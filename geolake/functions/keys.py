"""Key and identifier expressions: salts, copy sources, manifest keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MANIFEST_SUFFIX = ".manifest.json"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salt(by, buckets: int = 64) -> Column:
    """A repeatable salt in 0..buckets-1 from a row id (or several columns).

    Hashing the row id keeps a retried task's placement identical, which a
    random salt would not, and spreads rows uniformly over the buckets.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    cols = [by] if isinstance(by, (str, Column)) else list(by)
    return F.pmod(F.xxhash64(*[_col(c) for c in cols]), F.lit(buckets)).cast("int")


def copy_source(bucket, key) -> Column:
    """``bucket/`` plus the key percent-encoded byte by byte from UTF-8.

    A-Z, a-z, 0-9, '_', '.', '-', '~' and '/' stay as they are; any other
    byte becomes '%' and two upper-case hex digits. ``url_encode`` follows
    form encoding, so its four differences are undone: '+' (a space) becomes
    %20, %2F becomes '/', %7E becomes '~' and a literal '*' becomes %2A.
    """
    enc = F.url_encode(_col(key))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.concat(_col(bucket), F.lit("/"), enc)


def derive_manifest_key(key) -> Column:
    """Replace the last extension of the key's file name with
    '.manifest.json', or append it when the file name has no '.'."""
    k = _col(key)
    return F.when(k.rlike(r"\.[^/]*\z"),
                  F.regexp_replace(k, r"\.[^./]*\z", MANIFEST_SUFFIX)
                  ).otherwise(F.concat(k, F.lit(MANIFEST_SUFFIX)))


def agency_of(key) -> Column:
    """The delivering agency: the key up to its first '/'."""
    return F.substring_index(_col(key), "/", 1)


def normalise_principal(principal) -> Column:
    """Turn a session 'arn:cloud:sts::A:assumed-role/R/S' into the role
    'arn:cloud:iam::A:role/R'; any other principal is returned unchanged."""
    p = _col(principal)
    pattern = r"^arn:cloud:sts::([^:]*):assumed-role/([^/]+)/.*\z"
    return F.when(p.rlike(pattern),
                  F.regexp_replace(p, pattern, "arn:cloud:iam::$1:role/$2")).otherwise(p)
