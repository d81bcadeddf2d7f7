"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from fitloom.execution import get_parallelism
from fitloom.llm.texts import chunks
from fitloom.sources.storage import escape_glob, new_shared_folder

DOC_KEY_COLUMNS = ["id", "variant"]
MAX_TASKS = (
    1 << 17
)  # Per shuffle. Beyond this, partitions grow and Spark spills their sorts to disk.

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_ID_SENTINEL = (1 << 63) - 1
_BYTES_PER_SAMPLED_ROW = 64


def settled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    folder = new_shared_folder(spark, "settled")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 16 << 20).parquet(
            folder, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` with the composite key ``DOC_KEY_COLUMNS``.

    The key identifies and orders documents even when ids are null or duplicated. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text count as one document. In the common
    case where all ids are unique and non-null, no hash is computed or shuffled.
    """
    ids_are_unique = (
        docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()
    )
    variant = lit(0).cast("bigint") if ids_are_unique else xxhash64("text", "doc_id")
    non_null_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return docs.select(
        non_null_id.alias("id"), variant.alias("variant"), "doc_id", "text"
    )


def text_digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text`` for use as a join key, or null if the text is null."""
    return unhex(substring(sha2(text, 256), 1, 32))


def map_text_chunks(
    texts: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``texts`` as an Arrow UDF, in chunks of a few megabytes. Texts are never split."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in chunks(batch):
                yield func(batch[rows])

    return arrow_udf(map_batches, result_type)(texts)


def estimate_num_tasks(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of tasks needed to use every core with at most ``bytes_per_task`` of ``text`` each."""
    n_bytes = df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(get_parallelism(df.sparkSession), math.ceil(n_bytes / bytes_per_task))


def sample_texts(
    docs: DataFrame, labels: DataFrame, bytes_per_label: int, max_labels: int
) -> pa.Table:
    """Collect a random ``(label, text)`` sample of whole documents, up to ``bytes_per_label`` bytes per label.

    ``labels`` has columns ``(doc_id, label)``. Rows with a null id, label or text, duplicate rows and texts larger
    than a quarter of the byte budget are excluded. Sampling uses only keys and lengths, so the corpus text is not
    shuffled, and the result is independent of partitioning.
    """
    size = (octet_length("text") + _BYTES_PER_SAMPLED_ROW).cast("bigint")
    texts = docs.select(
        "doc_id", xxhash64("doc_id", "text").alias("draw"), size.alias("size"), "text"
    )
    eligible = texts.drop("text").where(col("size") <= bytes_per_label // 4)
    candidates = settled(
        eligible.join(
            labels.select("doc_id", "label").dropna().distinct(), "doc_id"
        ).distinct()
    )
    totals = (
        candidates.groupBy("label")
        .agg(F.sum("size").alias("total"))
        .limit(max_labels + 1)
        .toArrow()
    )
    if len(totals) > max_labels:
        raise ValueError(f"more than {max_labels} different labels")
    # Collect keys for only about twice the byte budget, then trim each label to its budget.
    with_totals = candidates.join(
        broadcast(docs.sparkSession.createDataFrame(totals)), "label"
    )
    keys = with_totals.where(
        col("draw") / 2.0**64 + 0.5 <= 2.0 * bytes_per_label / col("total")
    ).toArrow()
    keys = keys.sort_by("draw")
    within_budget = (
        keys.to_pandas().groupby("label")["size"].cumsum().to_numpy() <= bytes_per_label
    )
    sampled_keys = docs.sparkSession.createDataFrame(keys.filter(within_budget))
    sampled_docs = texts.join(
        broadcast(sampled_keys.select("doc_id", "draw", "label")), ["doc_id", "draw"]
    )
    sample = (
        sampled_docs.select("label", "draw", make_valid_utf8("text").alias("text"))
        .distinct()
        .toArrow()
    )
    return sample.sort_by([("label", "ascending"), ("draw", "ascending")]).select(
        ["label", "text"]
    )
