"""Site and day tags taken from landing paths, and the paths built from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shops the pipeline knows, with their warehouse site keys.
SITE_KEYS = {"kabum": 1, "pichau": 2}

_DAY = r"(\d{4}-\d{2}-\d{2})"


def site_from_path(path: Column) -> Column:
    """``kabum`` when the path contains ``kabum_``, else ``pichau`` when it contains
    ``pichau_`` (case-sensitive), else NULL."""
    return F.when(path.contains("kabum_"), F.lit("kabum")).when(
        path.contains("pichau_"), F.lit("pichau")
    )


def day_text_from_path(path: Column) -> Column:
    """The first ``yyyy-MM-dd`` in the path, as text; NULL when there is none."""
    return F.nullif(F.regexp_extract(path, _DAY, 1), F.lit(""))


def day_from_path(path: Column) -> Column:
    """The first ``yyyy-MM-dd`` in the path as a date; NULL when absent or invalid."""
    return F.try_to_date(day_text_from_path(path), "yyyy-MM-dd")


def day_after_first_underscore(key: Column) -> Column:
    """Object keys ``<site>/<site>_<date>/...``: the text after the first ``_`` up to
    the next ``/``, read as a date."""
    text = F.regexp_extract(key, r"^[^_]*_([^/]*)", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def dated_path(site: Column, day: Column) -> Column:
    """``<site>/<site>_<yyyy-MM-dd>/data.json``, the landing path of a site-day."""
    return F.format_string("%s/%s_%s/data.json", site, site, F.date_format(day, "yyyy-MM-dd"))


def site_key_from_link(link: Column) -> Column:
    """Warehouse site key guessed from a link: 1 when it contains lower-case
    ``kabum`` anywhere, else 2, also for a NULL link."""
    return F.when(F.coalesce(link.contains("kabum"), F.lit(False)), F.lit(1)).otherwise(F.lit(2)).cast("bigint")
