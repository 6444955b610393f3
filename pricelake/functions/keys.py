"""Stable surrogate keys.

A dimension member's id is a pure function of its natural key: the first 15
hexadecimal digits (60 bits) of the MD5 digest of an unambiguous text encoding
of the key, read as a positive ``bigint``.  Because the id depends on nothing
but the key's values, it is the same across runs, partitionings, incremental
merges and independently built inputs, and a fact row can compute the ids of
its members directly instead of joining to the dimension tables.

Encoding: each part is written as ``<length>:<text>`` and NULL as ``~``, so
('A', NULL), (NULL, 'A'), ('', NULL) and ('~', NULL) all encode differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*parts: Column | str) -> Column:
    """Unambiguous text encoding of a composite key; dates as yyyy-MM-dd."""
    encoded = []
    for p in parts:
        c = (F.col(p) if isinstance(p, str) else p).cast("string")
        encoded.append(
            F.when(c.isNull(), F.lit("~")).otherwise(
                F.concat(F.length(c).cast("string"), F.lit(":"), c)
            )
        )
    return F.concat(*encoded)


def surrogate_id(*parts: Column | str) -> Column:
    """60-bit stable id of a composite natural key (see module docstring).

    The id is never NULL (the encoded key never is); the ``coalesce`` states
    that to the optimiser, so joins on ids need no inferred NULL filters that
    would compute the digest a second time.
    """
    digest = F.md5(key_text(*parts))
    return F.coalesce(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), F.lit(-1).cast("bigint"))
