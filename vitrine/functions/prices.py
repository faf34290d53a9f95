"""Price text rules of the two shop layouts and the typed price reads.

Each rule is a plain column expression, so it stays inside whole-stage code
generation instead of crossing into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"


def price_text_article(c: Column) -> Column:
    """Article layout: drop dots, turn commas into dots, drop ``R$``.

    Whatever follows ``R$`` (often a no-break space) stays in the text.
    """
    return F.replace(F.translate(F.translate(c, ".", ""), ",", "."), F.lit("R$"), F.lit(""))


def price_text_grid(c: Column) -> Column:
    """Grid layout: keep only digits and commas, then turn commas into dots."""
    return F.translate(F.regexp_replace(c, r"[^0-9,]", ""), ",", ".")


def price_text_cents(c: Column) -> Column:
    """Older article layout: keep only the digits, so two decimals become centavos."""
    return F.regexp_replace(c, r"[^0-9]", "")


def price_scrubbed(c: Column) -> Column:
    """Keep digits and dots only, then read as decimal(12,2); malformed gives NULL."""
    return F.regexp_replace(c, r"[^0-9.]", "").try_cast(PRICE_TYPE)


def price_direct(c: Column) -> Column:
    """Read the text as decimal(12,2), rounding half up; malformed or too large gives NULL."""
    return c.try_cast(PRICE_TYPE)


def price_by_site(site: Column, value: Column) -> Column:
    """The shop's price rule: kabum text is scrubbed first, pichau text is read as is."""
    return (
        F.when(site == "kabum", price_scrubbed(value))
        .when(site == "pichau", price_direct(value))
    )
