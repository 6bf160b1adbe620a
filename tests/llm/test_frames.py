import math
import random
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.texts import table
from tourlake.llm import frames, graph, words
from tourlake.scratch import shared_folder


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é\t\n\v\f\r\x1c\x85\xa0 \x00")))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    actual = words.split_words(pa.array(texts, pa.string()))
    expected = [brute_force.tokenize(text) for text in texts]
    assert actual.lengths.tolist() == list(map(len, expected))
    assert actual.vocabulary.take(actual.ids).to_pylist() == sum(expected, [])


def test_slices_cover_batch_within_size_limit():
    texts = pa.array(["x" * 1_000_000] * 9 + [None, ""])
    chunks = [texts[batch_slice] for batch_slice in words.iter_slices(texts)]
    assert pa.concat_arrays(chunks) == texts
    assert [chunk.nbytes < 5_000_000 for chunk in chunks] == [True] * 3
    assert list(words.iter_slices(pa.array([], pa.string()))) == []


def test_exclusive_prefix_sums_carry_across_partitions(many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{n % 40}"]), n, rng.randint(0, 9))
        for n in range(600)
    ]
    input_df = table(many_partitions, rows, "kind string, n int, amount int")
    with frames.saved_stages(many_partitions) as save:
        actual = frames.with_exclusive_prefix_sums(
            input_df, ["kind"], ["n"], save, before=F.col("amount")
        ).collect()
    assert len(actual) == len(rows)
    for kind in {kind for kind, _, _ in rows}:
        expected = list(
            accumulate(
                (amount for row_kind, _, amount in rows if row_kind == kind), initial=0
            )
        )[:-1]
        assert [
            row.before
            for row in sorted(
                (row for row in actual if row.kind == kind), key=lambda r: r.n
            )
        ] == expected


def test_saved_stages_are_cleaned_up_on_failure(spark):
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    with pytest.raises(KeyError), frames.saved_stages(spark) as save:
        assert save(spark.range(3)).count() == 3
        raise KeyError
    assert set(scratch_dir.iterdir()) <= existing_paths


def test_connected_components_converges_in_logarithmic_iterations_on_long_chain(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(5000, 5000)]
    )
    saved_dfs = []
    with frames.saved_stages(spark) as save:
        labels_df = graph.connected_components(
            table(spark, edges, "a long, b long"),
            lambda df: saved_dfs.append(df) or save(df),
        )
        component_sizes = (
            labels_df.groupBy("label")
            .agg(F.min("node"), F.count("*"))
            .drop("label")
            .collect()
        )
    assert sorted(component_sizes) == [(0, 301), (1000, 100), (5000, 1)]
    assert len(saved_dfs) < 3 * 2 * math.log2(
        300
    ), "three saves per step, and a logarithmic number of steps"
