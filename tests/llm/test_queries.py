"""Tests for the corpus queries against realistic datasets."""

import html
import random
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import collect_multiset, prose
from tourlake.llm import queries, statements

QUERIES = set(
    """quality_scores near_duplicate_texts secret_spans language_model_scores byte_balanced_shards benchmark_overlaps
    page_texts source_mix toxicity_scores near_duplicate_embeddings identical_texts""".split()
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(read_rows(folder, "documents", "doc_id", "text"))


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def in_fold(doc_id: int, num_folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def run_sql(folder: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "label", "fold", "positive_from"),
    [
        (queries.quality_scores, "quality", (3, 1), 0.5),
        (queries.toxicity_scores, "toxic", (4, 2), 0.3),
    ],
)
def test_classifiers_are_accurate_on_both_held_out_classes(
    spark, data_root, query, label, fold, positive_from
):
    folder = str(data_root / "sf0.1")
    labels = dict(read_rows(folder, "labels", "doc_id", label))
    rows = query(spark, folder).collect()
    assert len(rows) == len(read_rows(folder, "documents", "doc_id"))
    assert all(row.held_out == in_fold(row.doc_id, *fold) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= positive_from)
        for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[0, 0] > 30 * confusion[0, 1]
        and confusion[1, 1] > 10 * confusion[1, 0]
    )


@pytest.mark.parametrize(
    ("query", "fold"),
    [(queries.quality_scores, (3, 1)), (queries.toxicity_scores, (4, 2))],
)
def test_held_out_labels_do_not_affect_scores(spark, folder, tmp_path, query, fold):
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flipped_labels = [
        {
            "doc_id": doc_id,
            "quality": quality ^ in_fold(doc_id, *fold),
            "toxic": toxic ^ in_fold(doc_id, *fold),
        }
        for doc_id, quality, toxic in read_rows(
            folder, "labels", "doc_id", "quality", "toxic"
        )
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    before, after = (
        dict(query(spark, str(path)).select("doc_id", "score").collect())
        for path in (folder, tmp_path)
    )
    assert after == pytest.approx(before)


def test_near_duplicate_texts_match_sql(spark, folder):
    expected = run_sql(folder, statements.NEAR_DUPLICATE_TEXTS_SQL)
    assert_same_rows(queries.near_duplicate_texts(spark, folder).toArrow(), expected)


def test_identical_texts_match_sql(spark, folder):
    assert_same_rows(
        queries.identical_texts(spark, folder).toArrow(),
        run_sql(folder, statements.IDENTICAL_TEXTS_SQL),
    )


def test_unigram_scores_match_sql_and_trigram_model_scores_higher(spark, folder, texts):
    folds = pa.table(
        {
            "doc_id": list(texts),
            "held_out": [in_fold(doc_id, 10, 0) for doc_id in texts],
        }
    )
    expected = (
        run_sql(folder, statements.UNIGRAM_SCORES_SQL, folds=folds)
        .sort_by("doc_id")
        .to_pylist()
    )
    rows = sorted(queries.language_model_scores(spark, folder).collect())
    assert [row[:-1] for row in rows] == [
        pytest.approx(tuple(row.values()), rel=1e-10) for row in expected
    ]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_secret_spans_match_brute_force(spark, folder, texts):
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        expected = brute_force.find_secret_spans(texts[row.doc_id])
        counts = Counter(span.partition(":")[0] for span in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        assert row.base_sha256 == brute_force.hex_digest(",".join(expected))


def test_eight_shards_are_balanced_by_bytes(spark, folder, texts):
    rows = queries.byte_balanced_shards(spark, folder).collect()
    shard_sizes = Counter()
    assert {row[:3] for row in rows} == {
        (doc_id, len(t.encode()) + 1, zlib.crc32(t.encode()))
        for doc_id, t in texts.items()
    }
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.2 * min(
        shard_sizes.values()
    )


def test_flags_only_documents_containing_benchmark_text(spark, folder, texts):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalize(text) for (text,) in read_rows(folder, "benchmark", "text")
    ]
    expected = {
        doc_id: any(map(normalize(text).__contains__, benchmark_texts))
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.benchmark_overlaps(spark, folder)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())


def test_page_texts_match_article_content(spark, folder):
    def extract_article(page: str) -> str:
        paragraphs = re.search("<article>(.*)</article>", page, re.S)[1].split("<p>")
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_rows(folder, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(queries.page_texts(spark, folder).collect()) == sorted(expected)


def test_source_mix_meets_token_targets(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    available = Counter()
    sampled = Counter()
    for row in rows:
        available[row.source] += len(brute_force.tokenize(texts[row.doc_id]))
        sampled[row.source] += row.taken
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(available))
    }
    assert sampled == pytest.approx(
        brute_force.capped_targets(available, weights, sum(available.values())), abs=1
    )


def test_near_duplicate_embeddings_match_brute_force(spark, folder):
    expected = brute_force.cosine_join(
        read_rows(folder, "embeddings", "vec_id", "embedding", "label")
    )
    assert (
        collect_multiset(queries.near_duplicate_embeddings(spark, folder)) == expected
    )


def run_all_queries(
    spark, schema_folder: str, folder, **tables: list[tuple]
) -> dict[str, dict]:
    """Run all queries on test tables with the schemas in ``schema_folder``; return rows keyed by query name and ID."""
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_table(f"{schema_folder}/{name}.parquet").schema
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    queries_by_name = {"pipeline": corpus_pipeline.run} | {
        name: getattr(queries, name) for name in sorted(QUERIES)
    }
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: query(spark, str(folder)).collect(), queries_by_name.values()
        )
        return {
            name: {row[0]: row for row in rows}
            for name, rows in zip(queries_by_name, results)
        }


def test_all_queries_handle_nulls_and_large_texts_without_truncation(
    spark, folder, tmp_path
):
    # The insult, password and question are synthetic test data.
    rng = random.Random(23)
    question = "Which of the seven bridges of the old town was built last, and by whom"
    large_text = prose(rng, 130_000)
    docs = [
        (doc_id, prose(rng, 9) + " Zorkish, zorkish!" * (doc_id % 4 == 0), "en", "a", 1)
        for doc_id in range(10, 110)
    ]
    docs += [
        (1, None, None, None, None),
        (2, "", "", "", 0),
        (3, large_text, "en", "a", 1),
        (4, large_text, "en", None, 1),
    ]
    docs += [
        (5, f"{large_text} password=hunter22 {question} zorkish zorkish", "en", "a", 1)
    ]
    results = run_all_queries(
        spark,
        folder,
        tmp_path,
        documents=docs,
        labels=[
            (1, None, None),
            *((doc_id, doc_id % 2, int(doc_id % 4 == 0)) for doc_id in range(10, 110)),
        ],
        benchmark=[(1, question), (2, None)],
        pages=[(1, None, None), (2, "u", f"<article><p>{large_text}")],
        embeddings=[(1, None, None), (2, [None, 1.0], 1), (3, [1.0, 0.0], 1)],
    )
    assert len(large_text) > 4 << 20
    assert all(
        len(results[name]) == len(docs)
        for name in QUERIES - {"page_texts", "near_duplicate_embeddings"}
    )
    assert all(0 <= row.score <= 1 for row in results["quality_scores"].values())
    edge_cases = {
        name: [rows.get(row_id) for row_id in range(1, 6)]
        for name, rows in results.items()
    }
    token_counts = [len(brute_force.tokenize(text)) for _, text, *_ in docs[-5:]]
    assert [row.component_id for row in edge_cases["near_duplicate_texts"]] == [
        1,
        2,
        3,
        3,
        3,
    ]
    assert [row.keep_id for row in edge_cases["identical_texts"]] == [2, 2, 4, 4, 5]
    assert [
        row.n_tokens - 1 for row in edge_cases["language_model_scores"]
    ] == token_counts
    assert [row.size for row in edge_cases["source_mix"]] == token_counts
    assert [row.size for row in edge_cases["byte_balanced_shards"][:3]] == [
        1,
        1,
        len(large_text.encode()) + 1,
    ]
    detection_columns = {
        "secret_spans": "n_assign",
        "benchmark_overlaps": "n_items",
        "toxicity_scores": "predicted",
    }
    for name, column in detection_columns.items():
        assert [row[column] for row in edge_cases[name]] == [0, 0, 0, 0, 1]
    assert [row.text for row in edge_cases["page_texts"][:2]] == ["", large_text]
    assert [row.n_links for row in edge_cases["near_duplicate_embeddings"][:3]] == [
        0,
        0,
        0,
    ]
    assert [row is not None for row in edge_cases["pipeline"]] == [
        False,
        False,
        True,
        False,
        False,
    ]


def test_all_queries_handle_empty_tables(spark, folder, tmp_path):
    assert run_all_queries(spark, folder, tmp_path) == dict.fromkeys(
        QUERIES | {"pipeline"}, {}
    )
