"""Locale money text: parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country -> (locale, currency, symbol) for the five markets served.
CURRENCIES = {
    "India": ("en_IN", "INR", "₹"),
    "United States": ("en_US", "USD", "$"),
    "United Kingdom": ("en_GB", "GBP", "£"),
    "Canada": ("en_CA", "CAD", "$"),
    "Australia": ("en_AU", "AUD", "$"),
}

# Comma insertion points of Indian grouping (last three digits, then pairs),
# applied to plain "digits.digits" text.
LAKH_GROUPING = r"(\d)(?=(\d\d)*\d{3}\.)"


def parse_money(text: Column, precision: int = 18) -> Column:
    """Money text -> decimal(precision, 2).

    Every character except ASCII digits and '.' is removed (symbols, grouping
    commas, spaces, letters and a minus sign alike); the rest is read as a
    decimal rounded half up to cents.  Empty text, a lone '.', several '.' or
    an out-of-range number give null.
    """
    return F.regexp_replace(text, r"[^0-9.]+", "").try_cast(f"decimal({precision},2)")


def format_money(amount: Column, country: Column) -> Column:
    """Decimal amount -> locale money text for the country.

    '-' when negative, the currency symbol, the whole part grouped by commas
    (Indian lakh grouping for India, threes elsewhere), '.' and two decimals.
    Countries outside the five markets give null.
    """
    size = F.abs(amount).cast("decimal(38,2)")
    lakh = F.regexp_replace(size.cast("string"), LAKH_GROUPING, "$1,")
    # Below a lakh both groupings are alike.
    grouped = F.when((country == "India") & (size >= 100_000), lakh).otherwise(F.format_number(size, 2))
    symbols = F.create_map(*[F.lit(x) for c, (_, _, symbol) in CURRENCIES.items() for x in (c, symbol)])
    return F.concat(F.when(amount < 0, F.lit("-")).otherwise(F.lit("")), symbols[country], grouped)


def currency_map() -> Column:
    """Literal map country -> struct(locale, currency)."""
    pairs = []
    for c, (loc, cur, _) in CURRENCIES.items():
        pairs += [F.lit(c), F.struct(F.lit(loc).alias("locale"), F.lit(cur).alias("currency"))]
    return F.create_map(*pairs)
