"""Join helpers.

Station and city tables are reference data: a few thousand rows however
many waybills there are.  Joining the waybill fact table to them is cheapest
as a broadcast hash join, which also sidesteps the hot-station skew (one
origin station may carry a large share of all lines) because nothing is
shuffled by station.  A broadcast is only requested after the side has been
counted and found under a row bound.

Above the bound, ``lookup_join`` falls back to a salted shuffle join: each
fact row gets a salt from a hash of its own content, and the lookup table
is repeated once per salt, so a hot key's fact rows spread over as many
tasks as there are salts instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table that is broadcast.  Rows here are a handful of
# short strings and doubles, so a million rows stays well under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000

# Salts of the shuffle fallback: a hot key's rows are split this many ways.
JOIN_SALTS = 32


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` as it is.

    For joins of small frames to each other; a fact table joined to a
    lookup should use ``lookup_join``, which also handles a large lookup.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_keys: Sequence[str],
    lookup_keys: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    salts: int = JOIN_SALTS,
    small: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``fact_keys[i] == lookup_keys[i]``; both key sets stay.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  A
    lookup of at most ``max_rows`` rows is broadcast.  A larger one is
    joined on (key, salt): the fact salt is a hash of the whole fact row, so
    it is the same on every recomputation, and every salt of the lookup is
    present, so each fact row meets each matching lookup row exactly once.
    ``small`` passes in the result of an earlier size check of the same
    lookup, so a lookup used twice is counted once.
    """
    if small is None:
        small = fits_broadcast(lookup, max_rows)
    if small:
        cond = [facts[f] == lookup[k] for f, k in zip(fact_keys, lookup_keys)]
        return facts.join(F.broadcast(lookup), cond, how)
    salted = facts.withColumn(
        "_fact_salt", F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts))
    )
    spread = lookup.withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = [salted[f] == spread[k] for f, k in zip(fact_keys, lookup_keys)]
    cond.append(salted["_fact_salt"] == spread["_lookup_salt"])
    joined = salted.join(spread, cond, how).drop("_fact_salt")
    return joined.drop("_lookup_salt") if "_lookup_salt" in joined.columns else joined
