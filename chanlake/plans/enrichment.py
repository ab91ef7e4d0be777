"""Jobs enriching the image lake with detector output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators import enrichment
from chanlake.session import work_dir
from chanlake.schemas import DETECTION_COLUMNS
from chanlake.sources.batches import append_batch, read_appended
from chanlake.sources.tables import read_table


def images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake images that enrichment scans ('.jpg' files) with their channel and message."""
    return enrichment.scanned_images(read_table(spark, tables_dir, "image_files"))


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector's attempts, one row per inference on a file."""
    return read_table(spark, tables_dir, "detector_runs")


def classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector's class labels."""
    return read_table(spark, tables_dir, "detector_classes")


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection rows of one enrichment run over the whole image lake (not stored)."""
    return enrichment.detection_rows(images(spark, tables_dir), runs(spark, tables_dir),
                                     classes(spark, tables_dir))


def enrich_into(spark: SparkSession, image_rows: DataFrame, detector_runs: DataFrame,
                detector_classes: DataFrame, table_root: str, skip_enriched: bool = False) -> None:
    """Append the detections of the given images to the detections table.

    Each run is one ledgered batch stamped with created_at.  With
    skip_enriched, images whose image_path already has a row are left out
    first, so a rerun appends nothing new for them; failed images have no
    rows and are tried again.
    """
    done = read_detections(spark, table_root)
    if skip_enriched and done is not None:
        image_rows = image_rows.join(done.select("image_path"), "image_path", "left_anti")
    rows = enrichment.detection_rows(image_rows, detector_runs, detector_classes) \
        .withColumn("created_at", F.current_timestamp())
    append_batch(spark, table_root, rows)


def read_detections(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The detections table: rows of every ledgered enrichment run."""
    rows = read_appended(spark, table_root)
    return None if rows is None else rows.select(*DETECTION_COLUMNS)


def image_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every lake image into a fresh detections table; the table read back."""
    root = f"{work_dir(spark, 'detections')}/image_detections"
    enrich_into(spark, images(spark, tables_dir), runs(spark, tables_dir), classes(spark, tables_dir), root)
    return read_detections(spark, root)


def image_enrichment_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich twice into one table, skipping enriched images; the table read back."""
    root = f"{work_dir(spark, 'detections')}/image_detections"
    for _ in range(2):
        enrich_into(spark, images(spark, tables_dir), runs(spark, tables_dir),
                    classes(spark, tables_dir), root, skip_enriched=True)
    return read_detections(spark, root)


def failed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose latest detection attempt failed, listed for a retry."""
    return enrichment.failed_images(images(spark, tables_dir), runs(spark, tables_dir))


def per_image_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One category per successfully enriched image from all of its classes."""
    return enrichment.per_image_category(images(spark, tables_dir), runs(spark, tables_dir),
                                         classes(spark, tables_dir))


def image_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scannable image with its channel, message id, size and time."""
    return images(spark, tables_dir).select("image_path", "channel_name", "message_id",
                                            "length", "modification_time")


def unscanned_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in the image lake that enrichment skips (name not ending in '.jpg')."""
    return enrichment.unscanned_files(read_table(spark, tables_dir, "image_files"))


# DuckDB statements of the same answers; the tests compare the jobs with them.

SCANNED_IMAGES_SQL = r"""
SELECT replace(path, '\', '/') AS image_path,
       list_extract(string_split(replace(path, '\', '/'), '/'), -2) AS channel_name,
       CASE WHEN regexp_full_match(regexp_replace(list_extract(string_split(replace(path, '\', '/'), '/'), -1),
                                                  '\.jpg$', ''), '[0-9]+')
            THEN try_cast(regexp_replace(list_extract(string_split(replace(path, '\', '/'), '/'), -1),
                                         '\.jpg$', '') AS BIGINT) END AS message_id,
       length, timezone('UTC', modification_time) AS modification_time
FROM image_files WHERE suffix(replace(path, '\', '/'), '.jpg')
"""

LATEST_ATTEMPTS_SQL = r"""
SELECT image_path, run_id, boxes, error, attempts FROM (
  SELECT replace(image_path, '\', '/') AS image_path, run_id, boxes, error,
         CAST(count(*) OVER (PARTITION BY replace(image_path, '\', '/')) AS BIGINT) AS attempts,
         row_number() OVER (PARTITION BY replace(image_path, '\', '/') ORDER BY inferred_at DESC, run_id DESC) AS rn
  FROM detector_runs) WHERE rn = 1
"""

DETECTION_ROWS_SQL = f"""
WITH ok AS (
  SELECT i.message_id, i.channel_name, i.image_path, a.boxes
  FROM ({SCANNED_IMAGES_SQL}) i JOIN ({LATEST_ATTEMPTS_SQL}) a USING (image_path)
  WHERE a.error IS NULL AND a.boxes IS NOT NULL),
boxes AS (
  SELECT message_id, channel_name, image_path, unnest(boxes) AS b, generate_subscripts(boxes, 1) AS pos
  FROM ok),
named AS (
  SELECT x.*, c.class_name FROM boxes x LEFT JOIN detector_classes c ON c.class_id = x.b.class_id)
SELECT message_id, channel_name, image_path, class_name AS detected_class,
       round_even(CAST(b.confidence AS DOUBLE), 4) AS confidence_score,
       CASE WHEN coalesce(bool_or(class_name = 'person') OVER (PARTITION BY image_path ORDER BY pos
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false)
            THEN 'promotional' ELSE 'product_display' END AS image_category
FROM named
UNION ALL
SELECT message_id, channel_name, image_path, 'none', 0.0, 'unclear' FROM ok WHERE len(boxes) = 0
"""

TOP_DETECTIONS_SQL = f"""
WITH per_class AS (
  SELECT detected_class, CAST(count(*) AS BIGINT) AS detection_count,
         sum(CAST(round(confidence_score * 10000) AS BIGINT)) AS u, count(confidence_score) AS n
  FROM ({DETECTION_ROWS_SQL}) d WHERE detected_class <> 'none' GROUP BY detected_class)
SELECT CAST(row_number() OVER (ORDER BY detection_count DESC, detected_class ASC) AS INTEGER) AS position,
       detected_class, detection_count, CAST((2 * u + 10 * n) // (20 * n) AS DOUBLE) / 1000 AS avg_confidence
FROM per_class ORDER BY detection_count DESC, detected_class ASC LIMIT 10
"""

FAILED_IMAGES_SQL = f"""
SELECT i.image_path, i.channel_name, i.message_id, a.error, a.attempts
FROM ({SCANNED_IMAGES_SQL}) i JOIN ({LATEST_ATTEMPTS_SQL}) a USING (image_path)
WHERE a.error IS NOT NULL
"""

PER_IMAGE_CATEGORY_SQL = f"""
WITH ok AS (
  SELECT i.image_path, i.channel_name, i.message_id, a.boxes
  FROM ({SCANNED_IMAGES_SQL}) i JOIN ({LATEST_ATTEMPTS_SQL}) a USING (image_path)
  WHERE a.error IS NULL AND a.boxes IS NOT NULL),
persons AS (
  SELECT DISTINCT ok.image_path FROM ok, unnest(ok.boxes) AS t(b)
  JOIN detector_classes c ON c.class_id = t.b.class_id WHERE c.class_name = 'person')
SELECT ok.image_path, channel_name, message_id, CAST(len(boxes) AS INTEGER) AS box_count,
       CASE WHEN len(boxes) = 0 THEN 'unclear'
            WHEN p.image_path IS NOT NULL THEN 'promotional' ELSE 'product_display' END AS image_category
FROM ok LEFT JOIN persons p ON p.image_path = ok.image_path
"""

IMAGE_INVENTORY_SQL = SCANNED_IMAGES_SQL

UNSCANNED_FILES_SQL = r"""
SELECT path,
       CASE WHEN contains(list_extract(string_split(replace(path, '\', '/'), '/'), -1), '.')
            THEN regexp_extract(list_extract(string_split(replace(path, '\', '/'), '/'), -1), '\.([^.]*)$', 1)
       END AS extension,
       length
FROM image_files WHERE NOT suffix(replace(path, '\', '/'), '.jpg')
"""
