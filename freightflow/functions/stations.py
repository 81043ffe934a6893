"""Station-name keys.

Clerks key station names with a direction or border suffix (东 east, 西 west,
南 south, 北 north, 境 border) and sometimes a stray quote or comma; the
gazetteer writes names with a trailing 站 (station).  Matching uses keys that
drop exactly one such final character.  The rule is deliberately blunt: it
removes one character even when it belongs to the name (济南 gives 济), and it
never trims white space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Final characters dropped from waybill station names: east, west, south,
# north, border, and the stray quote and comma of hand-keyed names.
WAYBILL_SUFFIXES = ("东", "西", "南", "北", "境", "'", ",")
# Final characters dropped from gazetteer names: 站 (station) and a stray quote.
GAZETTEER_SUFFIXES = ("站", "'")


def strip_one_suffix(c: Column | str, suffixes: Sequence[str]) -> Column:
    """``c`` less its last character when that character is in ``suffixes``."""
    c = F.col(c) if isinstance(c, str) else c
    last = F.substring(c, -1, 1)
    return F.when(last.isin(list(suffixes)), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def station_key(c: Column | str, suffixes: Sequence[str] = WAYBILL_SUFFIXES) -> Column:
    """Key of a waybill station name (one direction or border suffix removed)."""
    return strip_one_suffix(c, suffixes)


def gazetteer_key(c: Column | str, suffixes: Sequence[str] = GAZETTEER_SUFFIXES) -> Column:
    """Key of a gazetteer station name (one final 站 or quote removed)."""
    return strip_one_suffix(c, suffixes)
