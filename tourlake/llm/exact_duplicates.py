"""Exact deduplication with skew-safe salted aggregation, using only DataFrame functions.

1. Each task pre-aggregates its own duplicates, so it emits each distinct text once.
2. The partial aggregates are merged by digest and salt. A digest's salt count scales with its total size in bytes.
3. The per-salt aggregates of each digest are merged into the final duplicate groups.

Every stage groups by the full content as well as the digest, so the digest only routes rows and never determines
equality. Texts are shuffled once; only those whose digest has multiple salts reach the last stage. Rows are assigned
to their duplicate group by joining on the digest, without the text column.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.llm.frames import saved_stages, shuffle_partitions
from tourlake.scratch import truncate_lineage

TextTransform = Callable[[Column], Column]

# Target number of salted groups per task, and an overall cap. Together they bound the number of salted digests.
_GROUPS_PER_TASK = 16
_MOST_SALTED_DIGESTS = 500_000
_ROW_BYTES = 64
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def sha256_bytes(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def exact_duplicates(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: TextTransform = lambda text: text,
    digest: TextTransform = sha256_bytes,
) -> DataFrame:
    """Group rows whose full texts are identical after ``normalise``, and identify the row to keep in each group.

    Returns one row per input row: its ``id``, ``keep_id`` (the group's smallest or largest id), ``group_size``,
    ``kept`` (whether its id equals ``keep_id``) and its content's ``digest``. The groups do not depend on the digest
    function, even under hash collisions. Other input columns are not read.

    Null text is treated as empty, and text length is limited only by task memory. A null id is kept only if its group
    has no non-null ids. Repeated rows each count towards ``group_size`` and tie, so either all or none of them are
    ``kept``. Empty input returns no rows.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError("Keep either the smallest or the largest id.")
    keep_agg = _KEEP_AGGREGATES[keep]
    normalised = docs.select(
        F.col(id).alias("id"), _normalise_text(text, normalise).alias("content")
    )
    hashed = normalised.withColumn("digest", digest(F.col("content")))
    with saved_stages(docs.sparkSession) as save:
        row_digests = save(
            hashed.select("id", "digest", F.octet_length("content").alias("bytes"))
        )
        salt_counts = save(_compute_salt_counts(row_digests))
        partials = _aggregate_salted(hashed, salt_counts, keep_agg)
        # Unsalted groups are already fully aggregated, so their content does not need to be checkpointed.
        partials = save(
            partials.withColumn(
                "content", F.when(F.isnotnull("salt"), F.col("content"))
            )
        )
        unsalted = partials.filter("salt IS NULL").drop("salt")
        groups = save(
            unsalted.unionByName(
                _merge_partial_aggregates(partials.filter("salt IS NOT NULL"), keep_agg)
            ).drop("content")
        )
        collisions = save(
            groups.groupBy("digest").count().filter("count > 1").select("digest")
        )
        if collisions.isEmpty():
            # Both sides are checkpointed, so adaptive query execution can split skewed digests.
            members = row_digests.join(groups, "digest")
        else:
            # Resolve hash collisions by joining on the content as well as the digest.
            colliding_rows = save(hashed.join(collisions, "digest", "left_semi"))
            resolved_groups = save(
                _merge_partial_aggregates(
                    _aggregate_salted(colliding_rows, salt_counts, keep_agg), keep_agg
                )
            )
            collision_free = row_digests.join(
                save(groups.join(collisions, "digest", "left_anti")), "digest"
            )
            members = collision_free.unionByName(
                colliding_rows.join(resolved_groups, ["digest", "content"]),
                allowMissingColumns=True,
            )
        result = members.selectExpr(
            "id", "keep_id", "group_size", "id <=> keep_id", "digest"
        )
        return truncate_lineage(
            result.toDF(id, "keep_id", "group_size", "kept", "digest")
        )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: TextTransform = lambda text: text,
) -> DataFrame:
    """Return the kept row of each ``exact_duplicates`` group, with all its columns. Ties are broken arbitrarily."""
    keyed = docs.select(
        F.col(id).alias("id"),
        _normalise_text(text, normalise).alias("text"),
        F.struct("*").alias("given"),
    )
    keys_to_keep = (
        exact_duplicates(keyed, id="id", keep=keep)
        .filter("kept")
        .select(F.struct("id", "digest").alias("key"))
    )
    keyed = keyed.select(
        F.struct("id", sha256_bytes(F.col("text")).alias("digest")).alias("key"),
        "given",
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(keys_to_keep.distinct(), "key", "left_semi")
        .select("given.*")
    )


def _normalise_text(text: str, normalise: TextTransform) -> Column:
    return F.coalesce(normalise(F.coalesce(text, F.lit(""))), F.lit(""))


def _compute_salt_counts(row_digests: DataFrame) -> DataFrame:
    """Return the number of ``salts`` for each digest above the target group size (fewer than ``num_groups`` rows)."""
    num_groups = min(
        _GROUPS_PER_TASK * shuffle_partitions(row_digests.sparkSession),
        _MOST_SALTED_DIGESTS,
    )
    size_bytes = F.sum(F.col("bytes").cast("long") + _ROW_BYTES)
    [(total_bytes,)] = row_digests.agg(F.zeroifnull(size_bytes)).collect()
    num_salts = F.least(
        F.ceil(size_bytes / (total_bytes // num_groups + 1)), F.count("*")
    )
    return (
        row_digests.groupBy("digest").agg(num_salts.alias("salts")).filter("salts > 1")
    )


def _aggregate_salted(
    hashed: DataFrame, salt_counts: DataFrame, keep_agg: Callable[[str], Column]
) -> DataFrame:
    """Run stages 1 and 2. Salting by partition id lets map-side aggregation emit one row per text and task."""
    with_salt_counts = hashed.withColumn("task", F.spark_partition_id()).join(
        F.broadcast(salt_counts), "digest", "left"
    )
    grouped = with_salt_counts.groupBy(
        "digest", (F.col("task") % F.col("salts")).alias("salt"), "content"
    )
    return grouped.agg(
        keep_agg("id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _merge_partial_aggregates(
    partials: DataFrame, keep_agg: Callable[[str], Column]
) -> DataFrame:
    grouped = partials.groupBy("digest", "content")
    return grouped.agg(
        keep_agg("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
