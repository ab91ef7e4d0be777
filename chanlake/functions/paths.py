"""Image lake paths: '<root>/<channel>/<message_id>.jpg'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_ROOT = "data/raw/images"
SCANNED_SUFFIX = ".jpg"


def normalize_path(path: Column) -> Column:
    """Forward-slash form of a path."""
    return F.regexp_replace(path, r"\\", "/")


def parent_folder(path: Column) -> Column:
    """Name of the folder holding the file: the image's channel."""
    parts = F.split(normalize_path(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def file_name(path: Column) -> Column:
    """The last path element."""
    return F.element_at(F.split(normalize_path(path), "/"), -1)


def is_scanned_image(path: Column) -> Column:
    """Enrichment scans files whose name ends in '.jpg' exactly (case-sensitive)."""
    return normalize_path(path).endswith(SCANNED_SUFFIX)


def stem_message_id(path: Column) -> Column:
    """The file stem as bigint when it is only ASCII digits and fits; else NULL."""
    name = file_name(path)
    stem = F.regexp_replace(name, r"\.jpg$", "")
    return F.when(stem.rlike(r"^[0-9]+$"), stem.try_cast("bigint"))


def extension(path: Column) -> Column:
    """Text after the last '.' of the file name, or NULL without a '.'."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1))


def canonical_image_path(channel_name: Column, message_id: Column, root: str = IMAGE_ROOT) -> Column:
    """'<root>/<channel>/<message_id>.jpg' for a message's photo."""
    return F.concat(F.lit(root + "/"), channel_name, F.lit("/"), message_id.cast("string"), F.lit(".jpg"))
