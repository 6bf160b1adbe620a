import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import get_executed_plan
from tests.llm.texts import sample_words, table
from tourlake.llm import chunks
from tourlake.llm.frames import saved_stages


def test_chunks_receive_global_key_counts_with_one_shuffle_per_side(many_partitions):
    rng = random.Random(13)
    texts = [sample_words(rng, 100) for _ in range(900)]

    def count_chunk_tokens(chunk):
        return np.unique(chunk.tokens, return_counts=True)

    def get_first_word_counts(chunk, totals):
        first_word_indices = np.searchsorted(
            np.unique(chunk.tokens), chunk.tokens[::100]
        )
        return pa.table(
            {"id": chunk.rows.field("id"), "total": totals[0][first_word_indices]}
        )

    with saved_stages(many_partitions) as save:
        docs_df = table(many_partitions, list(enumerate(map(" ".join, texts))))
        chunks_df = chunks.save_chunks(
            chunks.to_chunks(docs_df, "text", id=F.col("doc_id")), save
        )
        key_counts = chunks.count_keys(chunks_df, count_chunk_tokens, save)
        result_df = chunks.map_with_counts(
            chunks_df, [key_counts], get_first_word_counts, "id long, total long"
        )
        expected_counts = Counter(word for words in texts for word in words)
        assert chunks_df.select("chunk").distinct().count() == chunks_df.count() >= 9
        assert sorted(result_df.collect()) == [
            (id, expected_counts[words[0]]) for id, words in enumerate(texts)
        ]
        assert chunks.count_distinct_keys(key_counts) == len(expected_counts)
        assert min(expected_counts.values()) < 255 < max(expected_counts.values())
        assert "hashpartitioning(group" not in get_executed_plan(result_df)
