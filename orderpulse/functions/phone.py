"""Mobile number normalization to international form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country -> (dialling prefix, number of national digits kept from the end).
DIALLING = {
    "Australia": ("+61", 9),
    "United States": ("+1", 10),
    "Canada": ("+1", 10),
    "United Kingdom": ("+44", 10),
    "India": ("+91", 10),
}


def normalize_phone(mobile: Column, country: Column) -> Column:
    """'+<code>' and the last national digits for the five countries (all
    digits when there are fewer); '+' and every digit for any other country.
    Null or digit-free input gives null."""
    digits = F.regexp_replace(mobile, r"[^0-9]", "")
    out = F.concat(F.lit("+"), digits)
    for name, (prefix, keep) in DIALLING.items():
        out = F.when(country == name, F.concat(F.lit(prefix), F.right(digits, F.lit(keep)))).otherwise(out)
    return F.when(F.length(digits) > 0, out)
