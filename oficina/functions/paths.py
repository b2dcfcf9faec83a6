"""Object names in the landing store.

Files to load sit under ``raw/<domain>/<table>/`` at any depth. A loaded file is archived under
``processed/`` with the same sub-folders and the load time inserted before its extension:
``raw/d/t/x/a.b.json`` loaded at 2025-03-04 05:06:07 UTC becomes
``processed/d/t/x/a.b_20250304T050607.json``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_STAMP_FORMAT = "%Y%m%dT%H%M%S"
LOADABLE_EXTENSIONS = (".json", ".ndjson")


def utc(ts: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def archive_stamp(run_ts: dt.datetime) -> str:
    return utc(run_ts).strftime(ARCHIVE_STAMP_FORMAT)


def table_of_path(path: Column, domain: str, tables: Sequence[str], raw_prefix: str = "raw/"
                  ) -> Column:
    """The staging table a landing path belongs to, or '' when it belongs to none."""
    alternatives = "|".join(re.escape(t) for t in tables)
    pattern = f"^{re.escape(raw_prefix)}{re.escape(domain)}/({alternatives})/"
    return F.regexp_extract(path, pattern, 1)


def has_loadable_extension(path: Column) -> Column:
    lowered = F.lower(path)
    cond = None
    for ext in LOADABLE_EXTENSIONS:
        test = lowered.endswith(ext)
        cond = test if cond is None else cond | test
    return cond


def utc_stamp(ts: Column) -> Column:
    """``yyyyMMdd'T'HHmmss`` of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    second = F.floor((micros - day * F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(F.date_format(F.date_from_unix_date(day.cast("int")), "yyyyMMdd"), F.lit("T"),
                    two(F.floor(second / 3600)), two(F.floor(second % 3600 / 60)),
                    two(second % 60))


def archive_destination(path: Column, run_ts: dt.datetime | Column, raw_prefix: str = "raw/",
                        processed_prefix: str = "processed/") -> Column:
    """``processed/`` + path without ``raw/``, stamped with the run time before the extension.

    The last path segment splits at its last '.'; a segment without '.' keeps an empty stem
    and takes the whole name as extension, as a right partition does.
    """
    stamp = (F.lit(archive_stamp(run_ts)) if isinstance(run_ts, dt.datetime)
             else utc_stamp(run_ts))
    rest = F.when(path.startswith(raw_prefix), F.substring(path, len(raw_prefix) + 1, 1 << 30)
                  ).otherwise(path)
    folder = F.regexp_extract(rest, r"^(.*/)?[^/]*$", 1)
    name = F.regexp_extract(rest, r"([^/]*)$", 1)
    stem = F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)
    ext = F.regexp_extract(name, r"([^.]*)$", 1)
    return F.concat(F.lit(processed_prefix), folder, stem, F.lit("_"), stamp, F.lit("."), ext)
