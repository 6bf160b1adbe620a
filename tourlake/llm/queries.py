"""Queries that run each corpus operator with production settings on a directory with one ``<table>.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm import (
    decontamination,
    embeddings,
    jaccard,
    language_model,
    main_text,
    mixing,
    quality,
    sharding,
)
from tourlake.llm.exact_duplicates import exact_duplicates
from tourlake.llm.frames import fingerprint
from tourlake.llm.secret_scan import scan_secrets
from tourlake.llm.toxicity import ToxicityModel, fit_toxicity_model
from tourlake.scratch import truncate_lineage

GOOD_FROM, TOXIC_FROM = 0.5, 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    held_out = in_fold(3, 1)
    docs = read_table(spark, location, "documents")
    doc_stats = truncate_lineage(
        docs.select("doc_id", quality.document_statistics("text").alias("statistics"))
    )
    labels = (
        read_table(spark, location, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    model = quality.fit_quality_model(doc_stats.join(labels, "doc_id"), label="quality")
    return _predict_held_out(doc_stats, held_out, model.score("statistics"), GOOD_FROM)


def near_duplicate_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.jaccard_join(read_table(spark, location, "documents"))


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, counts by kind, and a digest of the regex spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    regex_spans = "filter(secrets, s -> s.kind != 'random')"
    count_expr = (
        "CAST(size(filter(secrets, s -> s.kind = '{0}')) AS long) AS n_{0}".format
    )
    return scan_secrets(read_table(spark, location, "documents")).selectExpr(
        "doc_id",
        *map(count_expr, ("assign", "access", "hex")),
        f"sha2({format_spans(regex_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_expr("random"),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a tenth of the corpus held out."""
    return language_model.score_corpus(
        read_table(spark, location, "documents"), in_fold(10, 0)
    ).scores


def byte_balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, returning each one's shard, slot, size and checksum.

    Identical texts are co-located. Null text has no bytes, so its checksum is 0. ``grown_shard`` is null because
    byte-balanced sharding makes no guarantee about a row's assignment when a shard is added.
    """
    metadata = read_table(spark, location, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        sharding.stored_bytes("text").alias("size"),
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        fingerprint("text").alias("copies"),
    )
    size, text_hash = F.col("size"), F.col("copies")
    return sharding.assign_shards(
        metadata, SHARD_DIMENSIONS, size=size, group=text_hash, shards=SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def benchmark_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that share 10 of 13 aligned words with a benchmark item, listing matched items and positions."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).withColumn(
        "n_items", F.size("overlaps").cast("long")
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = main_text.extract_main_text(read_table(spark, location, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count and target shards for a data mix the same size as the corpus.

    Sources are sorted by name and weighted 5, 2, 1 cyclically. Upsampling is capped at three epochs per source.
    """
    docs = read_table(spark, location, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    mix = mixing.mix_sources(
        doc_sizes,
        mixing.cycled_weights(docs, SOURCE_WEIGHTS),
        size=F.col("size"),
        shards=SHARDS,
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "mix_shards"
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with positive-unlabelled learning, holding out a quarter of the labels."""
    docs = read_table(spark, location, "documents")
    model = train_toxicity_model(docs, read_table(spark, location, "labels"))
    return _predict_held_out(docs, in_fold(4, 2), model.score("text"), TOXIC_FROM)


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and link count (same label, cosine similarity threshold 0.98)."""
    return embeddings.embedding_duplicates(
        read_table(spark, location, "embeddings"), within="label"
    )


def identical_texts(spark: SparkSession, location: str) -> DataFrame:
    """Group exact duplicates and mark the largest ID in each group as kept. Null text is treated as empty."""
    groups = exact_duplicates(read_table(spark, location, "documents"), keep="largest")
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labels outside the held-out quarter. Clean labels are only used to estimate the class prior."""
    train_labels = (
        labels.filter(~in_fold(4, 2))
        .filter("toxic IN (0, 1)")
        .select("doc_id", "toxic")
        .distinct()
    )
    return fit_toxicity_model(
        docs, train_labels.filter("toxic = 1"), clean=train_labels.filter("toxic = 0")
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
