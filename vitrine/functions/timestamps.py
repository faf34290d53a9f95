"""Zone-free timestamp reads that give NULL instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}%s)"


def iso_ntz(c: Column, suffix: str = "", fractions: bool = True) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss`` (followed exactly by ``suffix``, a regex) as a
    timestamp without zone; text that does not match or names no real instant gives
    NULL, as do fractions of a second without ``fractions``. No session time zone is involved."""
    pattern = _ISO % (r"(?:\.\d+)?" if fractions else "") + suffix + "$"
    part = [F.regexp_extract(c, pattern, i) for i in range(1, 7)]
    ok = c.rlike(pattern)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
            part[3].cast("int"), part[4].cast("int"), part[5].cast("decimal(16,6)"),
        ),
    )
