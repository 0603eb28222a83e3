"""Pack size of a product from its name, as a Column expression.

The name is lower-cased (full Unicode case mapping, no normalisation) and three rules are tried in
order; the first one that matches anywhere wins, at its leftmost match, with the longest run of
ASCII digits. A number that does not fit an int makes the rule fail, and the next rule is tried.
There are no word boundaries, so 'Max 60' gives 60 and '20x15cm' gives 15. Whitespace is Unicode
whitespace (a no-break space counts) and may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.config import DEFAULT_PACK_QUANTITY

# Words that come before the count ("combo 3") and units that come after it ("6 gói").
PREFIX_WORDS = ("combo", "set", "mua", "lốc", "thùng")
UNIT_WORDS = ("gói", "hộp", "bịch", "chai", "lon", "cuộn")

# (?U) makes \s match Unicode whitespace; digits stay ASCII through [0-9].
RULE_TIMES = r"(?U)x\s*([0-9]+)"
RULE_PREFIX = r"(?U)(?:" + "|".join(PREFIX_WORDS) + r")\s*([0-9]+)"
RULE_UNIT = r"(?U)([0-9]+)\s*(?:" + "|".join(UNIT_WORDS) + ")"
RULES = (RULE_TIMES, RULE_PREFIX, RULE_UNIT)


def pack_quantity(name: Column) -> Column:
    """Pack size of each name; 1 when no rule matches or the name is NULL or empty."""
    lowered = F.lower(name)
    candidates = [F.regexp_extract(lowered, rule, 1).try_cast("int") for rule in RULES]
    return F.coalesce(*candidates, F.lit(DEFAULT_PACK_QUANTITY))
