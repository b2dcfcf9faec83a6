"""Lenient date parsing for landing records.

A value written ``yyyy-MM-dd``, optionally followed by a time of day, gives that date. Impossible
dates (2025-02-30) and anything unreadable give NULL instead of failing the file. Callers may list
extra patterns (for example ``dd/MM/yyyy``) that are tried after the ISO form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_WITH_OPTIONAL_TIME = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def parse_date(text: Column, extra_patterns: Sequence[str] = ()) -> Column:
    """DATE from text; NULL when the text is not a valid date in an accepted layout."""
    trimmed = F.trim(text)
    iso = F.when(trimmed.rlike(ISO_DATE_WITH_OPTIONAL_TIME),
                 F.try_to_date(F.regexp_extract(trimmed, ISO_DATE_WITH_OPTIONAL_TIME, 1),
                                "yyyy-MM-dd"))
    candidates = [iso] + [F.try_to_date(trimmed, p) for p in extra_patterns]
    return F.coalesce(*candidates) if len(candidates) > 1 else iso
