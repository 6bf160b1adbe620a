"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, mix sources and shard.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the other tables
(see ``tourlake.llm.queries``). All stages except the last preserve the input columns, regardless of their names.
Empty input produces empty output. Null, tie and duplicate handling is documented on each stage's operator. Texts are
never truncated and can be any length that fits in a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm import decontamination, jaccard, mixing, queries, sharding
from tourlake.llm.frames import join_results_to_input, index_input_rows, saved_stages
from tourlake.scratch import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and ``labels``. Null and empty texts are kept."""
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score("text") < queries.TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each cluster. Texts with no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage, allowing for a few word substitutions."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears up to three times; documents with no words are dropped."""
    packed_df = docs.select("doc_id", "source", F.struct("*").alias("given"))
    weights = mixing.cycled_weights(docs, queries.SOURCE_WEIGHTS)
    mix = mixing.mix_sources(
        packed_df,
        weights,
        size=mixing.word_count("given.text"),
        keys=("doc_id", "given.text"),
        shards=queries.SHARDS,
    )
    return mixing.mixed_rows(mix).select("given.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Use ``sharding.write_shards`` to write one directory per shard.

    Assignment follows the mix order, determined by ``doc_id``, ``source`` and ``text``. Each shard, and each contiguous
    range within it, preserves the source proportions, and a document repeats only after a full epoch of its source.
    """
    ring_cols = mixing.ring_columns(mixing.word_count("text"), keys=("doc_id", "text"))
    indexed_df = index_input_rows(
        docs, **ring_cols, bytes=sharding.stored_bytes("text")
    )
    with saved_stages(spark) as save:
        positioned_df = mixing.with_mix_position(save(indexed_df.drop("given")), save)
        ordered_df = positioned_df.withColumn("order", F.struct("mix_position", "draw"))
        sharded_df = sharding.assign_shards(
            ordered_df,
            ["mix_position"],
            size=F.col("bytes"),
            group=F.col("order"),
            id="order",
            shards=queries.SHARDS,
        )
        return join_results_to_input(
            indexed_df, sharded_df.select("row", "shard", "slot")
        )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to shared storage as Parquet. Only the final output is retained."""
    *upstream_stages, (final_name, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark, final_name)
    with saved_stages(spark) as save:
        for _, stage in upstream_stages:
            docs = save(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)
