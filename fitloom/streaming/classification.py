"""Streaming jobs for classifier inference and incremental training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide

from fitloom.execution import cached, repartition_if_needed
from fitloom.operators.classifiers import (
    MAX_CLASSES,
    class_moments,
    naive_bayes_from_moments,
)
from fitloom.operators.cnn import cnn_predict
from fitloom.operators.metrics import accuracy
from fitloom.operators.neighbors import knn_classify
from fitloom.plans.flower_models import WIDTH
from fitloom.plans.inputs import (
    DIGIT_WIDTH,
    MEASURES,
    digit_train_test,
    deduplicate_labelled_flowers,
    flower_vectors,
    validate_digits,
)
from fitloom.plans.networks import stored_network
from fitloom.plans.scans import IMAGE_KEYS, preprocess_images
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import stream_table
from fitloom.sources.versions import write_version
from fitloom.streaming.batches import (
    FILES_PER_BATCH,
    update_running_totals,
    write_aggregate_snapshots,
    read_latest_version,
    run_available_now,
)

_ACCURACY_SCHEMA = "label string, n_test bigint, n_correct bigint, accuracy double"
_PATIENTS_SCHEMA = (
    "patient string, n_scored bigint, n_unreadable bigint, n_positive bigint, probability_sum double, "
    "last_modified timestamp_ntz"
)


def stream_knn_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify incoming digit images with k-NN against a fixed training set, and track running accuracy per label.

    The first run writes the first 6/7 of the labelled images to ``train``. All other images, in that run or later, are
    classified once and appended to ``predictions``; they are never used as neighbours. Each batch is broadcast to the
    executors, where the training set stays cached.
    """
    output = OutputFolder(spark, output_dir, "stream_knn_accuracy")
    stored_df = output.read("train")
    if stored_df is None:
        stored_df = output.write(
            "train",
            repartition_if_needed(
                digit_train_test(spark, data_dir).train.drop("writer_id"), "id"
            ),
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("label").agg(
            F.sum("n_test").alias("n_test"), F.sum("n_correct").alias("n_correct")
        )
        return totals_df.withColumn("accuracy", col("n_correct") / col("n_test"))

    def classify_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Read only the training ids within the batch's id range; for later images there are none.
            n_batch, min_id, max_id = batch_df.agg(
                count("*"), F.min("id"), F.max("id")
            ).first()
            test_df = batch_df.join(
                train_df.select("id").filter(col("id").between(min_id, max_id)),
                "id",
                "left_anti",
            )
            classified_df = knn_classify(
                test_df, train_df, k, DIGIT_WIDTH, sizes=(n_batch, n_train)
            )
            predictions_df = write_version(
                classified_df.withColumnRenamed("id", "digit_id"),
                output.path("predictions"),
                batch_id,
            )
        update_running_totals(
            output,
            "accuracy",
            batch_id,
            accuracy(predictions_df, ["label"]),
            merge_totals,
        )

    images_df = validate_digits(
        stream_table(spark, data_dir, "digit_images", files_per_batch)
    ).accepted
    with cached(repartition_if_needed(stored_df, "id", min_per_core=1)) as train_df:
        n_train = train_df.count()
        run_available_now(images_df.writeStream.foreachBatch(classify_batch), output)
    return read_latest_version(output, "accuracy", _ACCURACY_SCHEMA)


def stream_scan_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights_path: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming images with a saved CNN, and maintain running totals per patient.

    Probabilities are appended to ``predictions`` and unreadable images to ``quarantine``.
    """
    output = OutputFolder(spark, output_dir, "stream_scan_scoring")
    network = stored_network(spark, data_dir, weights_path)
    agg_exprs = {
        "n_scored": count("probability"),
        "n_unreadable": count("reason"),
        "n_positive": count_if(col("prediction") == 1),
        "probability_sum": F.sum("probability"),
    }

    def merge_totals(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in agg_exprs]
        return df.groupBy("patient").agg(
            *sum_exprs, F.max("last_modified").alias("last_modified")
        )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = cnn_predict(preprocess_images(batch_df), network)
        with cached(
            scored_df.select(
                *IMAGE_KEYS, "modified_at", "probability", "prediction", "reason"
            )
        ) as results_df:
            write_version(
                results_df.filter(isnull("reason")).drop("reason"),
                output.path("predictions"),
                batch_id,
            )
            unreadable_df = results_df.dropna(subset="reason").select(
                *IMAGE_KEYS, "reason"
            )
            write_version(unreadable_df, output.path("quarantine"), batch_id)
            batch_totals_df = results_df.groupBy("patient").agg(
                *(expr.alias(name) for name, expr in agg_exprs.items()),
                F.max("modified_at").alias("last_modified"),
            )
            update_running_totals(
                output, "patients", batch_id, batch_totals_df, merge_totals
            )

    run_available_now(
        stream_table(
            spark, data_dir, "scan_files", files_per_batch
        ).writeStream.foreachBatch(score_batch),
        output,
    )
    patients_df = read_latest_version(output, "patients", _PATIENTS_SCHEMA)
    mean_probability = try_divide("probability_sum", "n_scored").alias(
        "mean_probability"
    )
    return patients_df.select(
        "patient",
        "n_scored",
        "n_unreadable",
        "n_positive",
        mean_probability,
        "last_modified",
    )


def stream_naive_bayes_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate incoming flower records and incrementally update each species' prior, means and variances.

    Deduplication has no watermark, so the state holds every id seen; use the RocksDB state store for large streams.
    Each batch writes the ``moments`` and, once any two feature vectors differ, a loadable ``model``.
    """
    output = OutputFolder(spark, output_dir, "stream_naive_bayes_fit")
    flowers_df = deduplicate_labelled_flowers(
        stream_table(spark, data_dir, "flowers", files_per_batch)
    )

    def save_model(moments_df: DataFrame) -> None:
        if (
            moments_df.agg(F.max("variance") > 0).first()[0]
            or moments_df.select("dim", "mean").distinct().count() > WIDTH
        ):
            naive_bayes_from_moments(moments_df, WIDTH, max_classes).save(
                spark, output.path("model")
            )

    moments_df = write_aggregate_snapshots(
        class_moments(flower_vectors(flowers_df)), output, "moments", then=save_model
    )
    return moments_df.select(
        col("label").alias("species"),
        lit(list(MEASURES))[col("dim")].alias("measure"),
        col("n_rows").alias("n_flowers"),
        (col("n_rows") / F.sum("n_rows").over(Window.partitionBy("dim"))).alias(
            "prior"
        ),
        "mean",
        "variance",
    )


JOBS = (stream_knn_accuracy, stream_scan_scoring, stream_naive_bayes_fit)
