"""Image enrichment: detector output on every lake photo turned into
detection rows, failures listed for a retry, one category per image.

Each image uses its latest detector attempt (largest inferred_at, then
run_id).  The attempts are reduced per image with a partial aggregation
(max_by), so repeated attempts are combined before the shuffle; the boxes
of one attempt are then handled as an array inside the row, so the running
image category needs no window and no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.config import (NO_DETECTION_CLASS, PERSON_CLASS, PRODUCT_DISPLAY,
                             PROMOTIONAL, UNCLEAR)
from chanlake.functions.paths import (is_scanned_image, normalize_path, parent_folder,
                                      stem_message_id)


def scanned_images(image_files: DataFrame) -> DataFrame:
    """Files that enrichment scans: names ending in '.jpg', case-sensitive.

    Returns image_path (forward slashes), channel_name (parent folder),
    message_id (stem when only ASCII digits), length and modification_time.
    """
    path = F.col("path")
    return image_files.where(is_scanned_image(path)).select(
        normalize_path(path).alias("image_path"),
        parent_folder(path).alias("channel_name"),
        stem_message_id(path).alias("message_id"),
        "length", "modification_time")


def unscanned_files(image_files: DataFrame) -> DataFrame:
    """Files that enrichment skips because the name does not end in '.jpg'."""
    from chanlake.functions.paths import extension

    return image_files.where(~is_scanned_image(F.col("path"))).select(
        "path", extension(F.col("path")).alias("extension"), "length")


def latest_attempts(runs: DataFrame) -> DataFrame:
    """Per image_path: the latest attempt's run_id, boxes and error, and attempts."""
    return runs.groupBy(normalize_path(F.col("image_path")).alias("image_path")).agg(
        F.max_by(F.struct("run_id", "boxes", "error"),
                 F.struct("inferred_at", "run_id")).alias("latest"),
        F.count(F.lit(1)).alias("attempts"))


def class_lookup(classes: DataFrame) -> Column:
    """The class table as a map column, computed once by Spark as a scalar subquery.

    The class table is the detector's fixed label list, so the map is small
    and every task gets it without a join.
    """
    return classes.agg(F.map_from_entries(F.collect_list(F.struct("class_id", "class_name")))).scalar()


def attempts_with_boxes(images: DataFrame, latest: DataFrame) -> DataFrame:
    """Scanned images joined to their latest attempt (images without one drop out)."""
    return images.join(latest, "image_path", "inner")


def detection_rows(images: DataFrame, runs: DataFrame, classes: DataFrame) -> DataFrame:
    """Detection rows of every successfully enriched image, without id and created_at.

    One row per box in detector order: the class name (NULL when unknown),
    the confidence rounded to 4 places with ties to even, and the running
    category ('promotional' once a 'person' box has been seen, else
    'product_display').  An image with no boxes gives one row ('none', 0.0,
    'unclear').  Images whose latest attempt failed give no rows.
    """
    return detection_rows_from_latest(images, latest_attempts(runs), classes)


def detection_rows_from_latest(images: DataFrame, latest: DataFrame, classes: DataFrame) -> DataFrame:
    """detection_rows for attempts already reduced to the latest per image."""
    joined = attempts_with_boxes(images, latest) \
        .where(F.col("latest.error").isNull() & F.col("latest.boxes").isNotNull())
    with_map = joined.select("*", class_lookup(classes).alias("_classes"))
    names = F.transform(F.col("latest.boxes"), lambda b: F.col("_classes")[b["class_id"]])
    first_person = F.array_position(names, PERSON_CLASS)
    boxes = F.transform(
        F.col("latest.boxes"),
        lambda b, i: F.struct(
            F.col("_classes")[b["class_id"]].alias("detected_class"),
            F.bround(b["confidence"].cast("double"), 4).alias("confidence_score"),
            F.when((first_person > 0) & (i + 1 >= first_person), F.lit(PROMOTIONAL))
             .otherwise(F.lit(PRODUCT_DISPLAY)).alias("image_category")))
    exploded = with_map.select("message_id", "channel_name", "image_path",
                               F.explode_outer(boxes).alias("box"))
    sentinel = F.col("box").isNull()
    return exploded.select(
        "message_id", "channel_name", "image_path",
        F.when(sentinel, F.lit(NO_DETECTION_CLASS)).otherwise(F.col("box.detected_class"))
         .alias("detected_class"),
        F.when(sentinel, F.lit(0.0)).otherwise(F.col("box.confidence_score")).alias("confidence_score"),
        F.when(sentinel, F.lit(UNCLEAR)).otherwise(F.col("box.image_category")).alias("image_category"))


def failed_images(images: DataFrame, runs: DataFrame) -> DataFrame:
    """Images whose latest attempt failed, with its error and the attempt count."""
    joined = attempts_with_boxes(images, latest_attempts(runs)) \
        .where(F.col("latest.error").isNotNull())
    return joined.select("image_path", "channel_name", "message_id",
                         F.col("latest.error").alias("error"), "attempts")


def per_image_category(images: DataFrame, runs: DataFrame, classes: DataFrame) -> DataFrame:
    """One category per successfully enriched image from all of its classes."""
    joined = attempts_with_boxes(images, latest_attempts(runs)) \
        .where(F.col("latest.error").isNull() & F.col("latest.boxes").isNotNull())
    with_map = joined.select("*", class_lookup(classes).alias("_classes"))
    names = F.transform(F.col("latest.boxes"), lambda b: F.col("_classes")[b["class_id"]])
    n = F.size(F.col("latest.boxes"))
    return with_map.select(
        "image_path", "channel_name", "message_id", n.cast("int").alias("box_count"),
        F.when(n == 0, F.lit(UNCLEAR))
         .when(F.coalesce(F.array_contains(names, PERSON_CLASS), F.lit(False)), F.lit(PROMOTIONAL))
         .otherwise(F.lit(PRODUCT_DISPLAY)).alias("image_category"))


DETECTIONS = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("boxes", T.ArrayType(T.StructType([
        T.StructField("class_id", T.IntegerType()),
        T.StructField("confidence", T.FloatType())]))),
    T.StructField("error", T.StringType()),
])


def _detector_runner(detector_factory):
    """mapInPandas function applying a detector to every image of a task.

    detector_factory() is called once per task (so model weights load once
    per task, not once per image) and returns a callable taking the image
    bytes and returning [(class_id, confidence), ...] in the detector's
    order.  An image whose detection raises gets error text and NULL boxes.
    """
    def run(batches):
        import pandas as pd

        detector = detector_factory()
        for pdf in batches:
            boxes, errors = [], []
            for content in pdf["content"]:
                try:
                    found = detector(bytes(content) if content is not None else b"")
                    boxes.append([{"class_id": int(c), "confidence": float(p)} for c, p in found])
                    errors.append(None)
                except Exception as exc:
                    boxes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"image_path": pdf["image_path"], "boxes": boxes, "error": errors})

    return run


def detect_objects(image_files: DataFrame, detector_factory) -> DataFrame:
    """Run a detector over every scanned image: (image_path, boxes, error) per image."""
    scanned = image_files.where(is_scanned_image(F.col("path"))).select(
        normalize_path(F.col("path")).alias("image_path"), "content")
    return scanned.mapInPandas(_detector_runner(detector_factory), DETECTIONS)


def boxes_to_rows(images_with_boxes: DataFrame, classes: DataFrame) -> DataFrame:
    """Detection rows from (message_id, channel_name, image_path, boxes) rows.

    The enrichment rules of detection_rows applied to boxes from any source.
    """
    latest = images_with_boxes.select(
        "image_path", F.struct(F.lit(None).cast("long").alias("run_id"), F.col("boxes"),
                               F.lit(None).cast("string").alias("error")).alias("latest"))
    images = images_with_boxes.select("image_path", "channel_name", "message_id")
    return detection_rows_from_latest(images, latest, classes)
