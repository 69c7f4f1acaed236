"""Labels, measurement groups and fingerprints derived from archive paths and metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity keywords searched in the lower-cased whole path, first match wins (German and
# English words; 'treppenlaufen' is listed but can never win over 'treppe').
PATH_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("_laufen", "walking"),
    ("treppe", "climbing"),
    ("stehen", "standing"),
    ("rennen", "running"),
    ("sitzen", "sitting"),
    ("treppenlaufen", "climbing"),
    ("walking", "walking"),
    ("sitting", "sitting"),
    ("standing", "standing"),
    ("running", "running"),
    ("climbing", "climbing"),
    ("jogging", "running"),
)

# Parent folder numbers that name a measurement group; anything else is NO_GROUP.
GROUP_FOLDERS: dict[str, str] = {"1": "GRUPPE1", "2": "GRUPPE2", "3": "GRUPPE3"}
NO_GROUP = "NO_GROUP"


def label_from_text(text: Column) -> Column:
    """First keyword contained in the lower-cased text (literal substring test), else null."""
    lowered = F.lower(text)
    expr = None
    for word, label in PATH_KEYWORDS:
        cond = lowered.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def label_from_path(path: Column) -> Column:
    return label_from_text(path)


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def group_from_path(path: Column) -> Column:
    folder = parent_folder(path)
    expr = None
    for number, group in GROUP_FOLDERS.items():
        cond = folder == F.lit(number)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(NO_GROUP))


def fingerprint(label: Column, device_name: Column, platform: Column, app_version: Column,
                recording_time: Column, device_id: Column, group: Column) -> Column:
    """SHA-256 hex of label ('None' if absent), the five metadata texts (missing as empty)
    and 'MeasurementGroup.<group>', concatenated with no separator."""
    parts = [F.coalesce(label, F.lit("None"))]
    parts += [F.coalesce(c, F.lit("")) for c in (device_name, platform, app_version, recording_time, device_id)]
    parts.append(F.concat(F.lit("MeasurementGroup."), group))
    return F.sha2(F.concat(*parts), 256)


def is_android(platform: Column) -> Column:
    return F.coalesce(F.lower(platform).contains("android"), F.lit(False))
