import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.texts import prose, table, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(
    spark,
    data_dir: Path,
    docs: list[tuple],
    labels: list[tuple],
    benchmark: list[tuple],
) -> dict:
    """Run the pipeline and return each stage's output as an Arrow table, keyed by stage name."""
    rows = [
        (doc_id, text, "en", source, text and len(text))
        for doc_id, text, source in docs
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, rows, DOCS_SCHEMA),
            "score",
            "key",
            "given",
            "size",
            "taken",
            "shard",
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    stage_inputs = []
    stages = dict(corpus_pipeline.STAGES)

    def capture_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(
            docs_df.toArrow()
        ) or stage(spark, docs_df, data_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in stages.items()],
        )
        final_output = corpus_pipeline.run(spark, str(data_dir)).toArrow()
    assert all(
        stage_input.column_names == tables["documents"].columns
        for stage_input in stage_inputs
    )
    return dict(zip(stages, [*stage_inputs[1:], final_output]))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = prose(rng, 4)
    clean_docs = [
        (doc_id, prose(rng, 15), ["a", "b", "b", None][doc_id % 4])
        for doc_id in range(300)
    ]
    clean_docs += [
        (None, prose(rng, 15), "a"),
        (-1, None, "a"),
        (-2, " ", "a"),
        (-3, prose(rng, 300), "b"),
    ]
    # "Zorkish" is a made-up insult that stands in for toxic language.
    toxic_docs = [
        (doc_id, f"{prose(rng, 15)} Zorkish, zorkish!", "a")
        for doc_id in range(300, 360)
    ]
    duplicate_docs = [
        clean_docs[0],
        (400, clean_docs[1][1], "b"),
        (401, f"{clean_docs[2][1]} More.", "a"),
    ]
    contaminated_doc = (500, f"{prose(rng, 9)} {benchmark_text}", "b")
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(0, 360, 2)] + [
        (None, 1),
        (1, None),
        (300, 1),
    ]
    results = run(
        spark,
        tmp_path,
        [*clean_docs, *toxic_docs, *duplicate_docs, contaminated_doc],
        labels,
        [(1, benchmark_text), (2, None)],
    )

    id_counts = {
        name: Counter(result["doc_id"].to_pylist()) for name, result in results.items()
    }
    expected = {
        "toxicity": [*clean_docs, *duplicate_docs, contaminated_doc],
        "near_duplicates": [*clean_docs, contaminated_doc],
        "decontamination": clean_docs,
    }
    for name, docs in expected.items():
        assert id_counts[name] == Counter(doc_id for doc_id, _, _ in docs)
    word_counts = Counter()
    for row in results["mixing"].to_pylist():
        word_counts[row["source"]] += len(row["text"].split())
    total_words = sum(len((text or "").split()) for _, text, _ in clean_docs)
    assert [word_counts["a"], word_counts[None]] == pytest.approx(
        [total_words * 5 / 8, total_words / 8], rel=0.03
    )
    assert (
        set(id_counts["mixing"]) < set(id_counts["decontamination"])
        and max(id_counts["mixing"].values()) == 3
    )
    assert id_counts["sharding"] == id_counts["mixing"] and set(
        results["sharding"]["shard"].to_pylist()
    ) == set(range(8))
    sorted_rows = (
        results["sharding"]
        .sort_by([("shard", "ascending"), ("slot", "ascending")])
        .to_pylist()
    )
    for shard in range(8):
        doc_lengths = [
            (row["source"], len(row["text"].split()))
            for row in sorted_rows
            if row["shard"] == shard
        ]
        assert {source for source, _ in doc_lengths} == {"a", "b", None}
        assert sum(n for source, n in doc_lengths if source == "a") == pytest.approx(
            word_counts["a"] / 8, rel=0.3
        )
    last_seen = {}
    for position, row in enumerate(sorted_rows):
        assert position - last_seen.get(row["doc_id"], -100) > 50
        last_seen[row["doc_id"]] = position


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert [
        result.num_rows for result in run(spark, tmp_path, [], [], []).values()
    ] == [0] * 5
