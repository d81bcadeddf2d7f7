"""Jobs that build a labelled training dataset from patient image folders and their label files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    md5,
    octet_length,
    when,
    xxhash64,
)

from fitloom.execution import repartition_if_needed
from fitloom.operators import labels
from fitloom.operators.csv_lines import BLANK, HEADER
from fitloom.operators.frames import split_valid_invalid, union_all
from fitloom.operators.images import (
    CHANNEL_SUMS,
    PREPARED_CROP,
    PREPARED_SIZE,
    decode_images,
    describe_images,
    select_pictures,
)
from fitloom.operators.ordering import first_per_label, with_position
from fitloom.operators.sampling import split_by_group
from fitloom.sources.outputs import OutputFolder, materialize
from fitloom.sources.tables import load_table
from fitloom.sources.versions import read_version, write_version

HELD_OUT_PATIENT = "Patient_5"
IMAGE_KEYS = ["file_id", "patient", "file_name"]


def label_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each label file, to detect schema drift between batches."""
    return labels.infer_schemas(load_table(spark, data_dir, "label_lines"))


def scan_labels_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all patients' label files into one table with a row number, image file name and binary label.

    Writes ``labels`` and sends rejected lines, including those of rejected files, to ``quarantine``.
    """
    output = OutputFolder(spark, output_dir, "scan_labels_merge")
    lines = load_table(spark, data_dir, "label_lines")
    parsed = materialize(labels.parse_label_lines(lines))
    numbered = with_position(
        parsed.filter(isnull("reason")), ["file_name", "sent_at", "line_no", "line_id"]
    )
    return output.write_all(
        labels=numbered.select(
            "line_id", "pos", "patient", "ic", "image_name", "label"
        ),
        quarantine=parsed.filter(~col("reason").isin(HEADER, BLANK)).select(
            *lines.columns, "reason"
        ),
    )["labels"]


def scan_labels_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    labels_path: str | None = None,
) -> DataFrame:
    """Upsert incoming labels into ``current_labels``, keeping the latest label per image by ``sent_at``.

    The upsert is idempotent and independent of arrival order and batching. The table stays readable while it runs.
    """
    path = OutputFolder(spark, output_dir, "scan_labels_upsert").path("current_labels")
    incoming = _labels(spark, data_dir, labels_path)
    existing = read_version(spark, path)
    merged = labels.get_latest_labels(
        incoming if existing is None else union_all([existing, incoming])
    )
    return write_version(merged, path).select(
        "patient", "ic", "image_name", "label", "sent_at"
    )


def scan_label_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Join images to labels and report missing, conflicting and orphaned labels.

    With ``strict``, fail unless every image has exactly one label row.
    """
    grouped_images = _load_images(spark, data_dir).groupBy(
        "patient", col("file_name").alias("image_name")
    )
    audit = labels.join_labels(
        grouped_images.agg(F.min("file_id").alias("file_id")),
        _labels(spark, data_dir),
        keep_orphans=True,
    )
    if strict:
        labels.validate_one_label_per_image(audit)
    return audit


def scan_list_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the thresholded images in the patient folders with their paths and file sizes."""
    return _load_images(spark, data_dir).select(
        "file_id",
        "patient",
        "file_name",
        concat_ws("/", "patient", "file_name").alias("path"),
        octet_length("content").cast("bigint").alias("n_bytes"),
    )


def scan_split_by_patient(
    spark: SparkSession, data_dir: str, *, held_out: Sequence[str] = (HELD_OUT_PATIENT,)
) -> DataFrame:
    """Assign all images of the held-out patients to the test set, so that no patient appears in both splits."""
    return split_by_group(
        _load_images(spark, data_dir).select("file_id", "patient", "file_name"),
        "patient",
        held_out,
    )


def scan_decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image and return its dimensions, channel sums and pixel hash, or flag it as unreadable."""
    return _select_image_summary(
        describe_images(
            _repartition_images(_load_images(spark, data_dir)).select(
                "file_id", "content"
            )
        )
    )


def scan_resize_crop(
    spark: SparkSession,
    data_dir: str,
    *,
    size: Sequence[int] = PREPARED_SIZE,
    crop: Sequence[int] = PREPARED_CROP,
) -> DataFrame:
    """Resize and crop every image, labelled or not, and return the same columns as :func:`scan_decode_images`."""
    images = preprocess_images(load_table(spark, data_dir, "scan_files"), size, crop)
    return _select_image_summary(images.withColumn("pixels_md5", md5("pixels")))


def scan_dataset_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pictures_path: str | None = None,
    labels_path: str | None = None,
    size: Sequence[int] = PREPARED_SIZE,
    crop: Sequence[int] = PREPARED_CROP,
) -> DataFrame:
    """Write the labelled training images and return each image's label, channel sums and pixel hash.

    In addition to the tables written by :func:`build_dataset`, writes one image per label to ``examples``.
    """
    output = OutputFolder(spark, output_dir, "scan_dataset_build")
    images = build_dataset(
        spark, data_dir, output, pictures_path, labels_path, size, crop
    )
    output.write("examples", first_per_label(images, "label", "file_id"))
    return images.select(
        "file_id",
        "patient",
        "file_name",
        "label",
        *CHANNEL_SUMS,
        md5("pixels").alias("pixels_md5"),
    )


def preprocess_images(
    files: DataFrame,
    size: Sequence[int] = PREPARED_SIZE,
    crop: Sequence[int] = PREPARED_CROP,
) -> DataFrame:
    """Decode, resize and crop the images in ``files``, setting ``reason`` for any that are unreadable."""
    return decode_images(_repartition_images(select_pictures(files)), size, crop)


def load_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and preprocess the training images on the fly, for jobs that read them only once."""
    raw_images = _load_images(spark, data_dir)
    labelled = _repartition_images(
        _filter_valid_matches(_match_labels(spark, data_dir, raw_images)), raw_images
    )
    return (
        decode_images(labelled, PREPARED_SIZE, PREPARED_CROP)
        .filter(isnull("reason"))
        .drop("reason")
    )


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output: OutputFolder,
    pictures_path: str | None = None,
    labels_path: str | None = None,
    size: Sequence[int] = PREPARED_SIZE,
    crop: Sequence[int] = PREPARED_CROP,
) -> DataFrame:
    """Incrementally update the training image table and return it.

    The table has one row per valid image, keyed by patient and file name, with its current content and label.
    Change detection compares only keys, checksums and labels, and only new or changed images are decoded. These are
    appended unless an existing row is stale, in which case the table is rewritten from the unchanged and newly
    decoded rows. Images that are unreadable, unlabelled or have conflicting labels go to ``quarantine``.
    """
    table_name = "images_{}x{}_rows{}-{}_columns{}-{}".format(*size, *crop)
    compare_cols = [*IMAGE_KEYS, "checksum", "label"]
    raw_images = _load_images(spark, data_dir, pictures_path)
    existing = output.read(table_name)
    checksums = raw_images.select(*IMAGE_KEYS, xxhash64("content").alias("checksum"))
    matched = materialize(_match_labels(spark, data_dir, checksums, labels_path))
    labelled = matched.filter(col("status") == "ok").select(*compare_cols)

    # Materialized key tables have size statistics, so Spark can broadcast small ones and avoid shuffling image data.
    to_decode = (
        labelled
        if existing is None
        else materialize(
            labelled.join(existing.select(*compare_cols), compare_cols, "left_anti")
        )
    )
    contents = _repartition_images(
        raw_images.join(to_decode, IMAGE_KEYS).select(*compare_cols, "content"),
        raw_images,
    )
    decoded = (
        decode_images(contents, size, crop).filter(isnull("reason")).drop("reason")
    )
    if existing is None:
        images = output.write(table_name, decoded)
    elif (
        stale := materialize(
            existing.select(*compare_cols).join(labelled, compare_cols, "left_anti")
        )
    ).isEmpty():
        decoded.write.parquet(output.path(table_name), mode="append")
        images = output.read(table_name)
    else:
        images = output.write(
            table_name,
            existing.join(stale, compare_cols, "left_anti").unionByName(decoded),
        )

    image_statuses = matched.join(
        images.select(*IMAGE_KEYS, lit(True).alias("is_stored")), IMAGE_KEYS, "left"
    )
    reason = when(col("status") != "ok", col("status")).when(
        isnull("is_stored"), "unreadable"
    )
    output.write(
        "quarantine",
        split_valid_invalid(image_statuses, reason).rejected.select(
            *IMAGE_KEYS, "reason"
        ),
    )
    return images


def _load_images(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    return select_pictures(load_table(spark, data_dir, "scan_files", path))


def _labels(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return labels.parse_label_lines(
        load_table(spark, data_dir, "label_lines", path)
    ).filter(isnull("reason"))


def _match_labels(
    spark: SparkSession,
    data_dir: str,
    pictures: DataFrame,
    labels_path: str | None = None,
) -> DataFrame:
    """Join images to their labels before decoding, since compressed images are much smaller than decoded pixels."""
    pictures = pictures.withColumnRenamed("file_name", "image_name")
    image_labels = materialize(
        _labels(spark, data_dir, labels_path).select(*labels.IMAGE_JOIN_KEYS, "label")
    )
    return labels.join_labels(pictures, image_labels).withColumnRenamed(
        "image_name", "file_name"
    )


def _filter_valid_matches(matched: DataFrame) -> DataFrame:
    return matched.filter(col("status") == "ok").select(*IMAGE_KEYS, "label", "content")


def _repartition_images(
    pictures: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition images if needed to balance the load across tasks.

    Processing an image costs far more than shuffling it, so this pays off even with a few input splits per core.
    """
    return repartition_if_needed(pictures, "file_id", min_per_core=4, scan=scan)


def _select_image_summary(images: DataFrame) -> DataFrame:
    readable = isnull("reason").alias("readable")
    return images.select(
        "file_id", readable, "height", "width", *CHANNEL_SUMS, "pixels_md5"
    )


JOBS = (
    label_csv_schemas,
    scan_labels_merge,
    scan_labels_upsert,
    scan_label_audit,
    scan_list_images,
    scan_split_by_patient,
    scan_decode_images,
    scan_resize_crop,
    scan_dataset_build,
)
