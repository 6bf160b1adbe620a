"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.texts import collect_multiset, table, with_conflicting_columns
from tourlake.llm.frames import saved_stages
from tourlake.llm.prefix_trie import (
    prefix_trie,
    subtree_totals,
    turn_digest,
    with_end_digests,
    with_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_STAT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def collect_node_stats(turns_df, conversations_df=None, **options):
    return collect_multiset(
        with_end_digests(prefix_trie(turns_df, conversations_df, **options)).select(
            *NODE_STAT_COLUMNS
        )
    )


def group_ordered_turns(rows: list[tuple]) -> dict:
    turns = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    turns.sort(
        key=lambda row: (
            brute_force.nulls_first(row[1]),
            brute_force.hex_digest(f"{len(row[2])}:", *row[2:]),
        )
    )
    conversations = {}
    for conv_id, _, role, text in turns:
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


@pytest.fixture(scope="module")
def chats() -> list[tuple]:
    """Build conversations with shared prefixes of varying length (a third are identical), plus edge cases."""
    rng, conversations = random.Random(22), [[("user", f"line {n}") for n in range(70)]]
    for _ in range(60):
        shared_prefix = (base_conversation := rng.choice(conversations))[
            : rng.randint(0, len(base_conversation))
        ]
        messages = rng.choices(["yes", "no no", "tell me more"], k=rng.randint(1, 9))
        conversations.append(
            shared_prefix
            + [(rng.choice(["user", "assistant"]), text) for text in messages]
        )
    conversations += [[("system", "be brief"), ("user", "hi")]] * 30
    conv_ids = rng.sample(range(-50, 2000), len(conversations))
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for n, turn in enumerate(turns)
    ]
    rows += [
        (3000, 5, "user", "tie"),
        (3000, 5, "user", "tied"),
        (3000, None, None, None),
        (3001, 0, "", ""),
    ]
    rows += [
        (3002, 0, "ab", "c"),
        (3003, 0, "a", "bc"),
        (None, 0, "user", "no id"),
        *[(3004, 1, "user", "again")] * 3,
    ]
    rows += [
        (3005, 0, "user", "a"),
        (3005, 1, "user", "b"),
        (3006, 0, "user", "b"),
        (3006, 1, "user", "a"),
    ]
    return [
        *rows,
        *((conv_id, 0, "user", "long\ttext " * 500_000) for conv_id in (3007, 3008)),
    ]


@pytest.mark.parametrize("band_height", [3, 8, 100])
def test_trie_matches_brute_force_for_each_band_height(
    many_partitions, chats, band_height
):
    turns_df = with_conflicting_columns(
        table(many_partitions, chats, TURNS_SCHEMA),
        "node",
        "depth",
        "words",
        "row",
        "a",
    )
    conversations_df = table(
        many_partitions, [(3000,), (-99,), (4000,), (4000,)], "conv_id long"
    )
    expected = brute_force.prefix_trie({-99: [], 4000: []} | group_ordered_turns(chats))
    assert (
        collect_node_stats(turns_df, conversations_df, band_height=band_height)
        == expected
    )


def test_trie_deduplicates_shared_prefixes(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "bot", "a b"),
        (2, 0, "user", "hi"),
        (2, 1, "bot", "c"),
        (3, 0, "user", "hi"),
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    trie = prefix_trie(turns_df)
    distinct_turns_df = turns_df.select(
        turn_digest().alias("turn_digest"), "role", "text"
    ).distinct()
    nodes = {
        row.node: row
        for row in trie.nodes.join(distinct_turns_df, "turn_digest").collect()
    }

    def reconstruct_turns(node: bytes) -> list[tuple]:
        return (
            [
                *reconstruct_turns(nodes[node].parent),
                (nodes[node].role, nodes[node].text),
            ]
            if node in nodes
            else []
        )

    assert len(nodes) == 3 and {
        row.conv_id: reconstruct_turns(row.node) for row in trie.ends.collect()
    } == group_ordered_turns(rows)


def test_subtree_totals_bounds_iterations_and_ancestor_lists_on_deep_path(spark):
    depth, saved_dfs = 5000, []
    path_exprs = (
        "0 AS conv_id",
        "id AS depth",
        "id AS node",
        "nullif(id - 1, -1) AS parent",
    )
    path_df = spark.range(depth + 1).selectExpr(*path_exprs)
    with saved_stages(spark) as save:
        node_sizes_df = path_df.selectExpr("node", "1 AS size")
        totals_df = subtree_totals(
            path_df,
            node_sizes_df,
            depth,
            20,
            lambda df: saved_dfs.append(save(df)) or saved_dfs[-1],
        )
        assert dict(totals_df.collect()) == {
            node: depth + 1 - node for node in range(depth + 1)
        }
        max_ancestor_counts = [
            df.selectExpr("max(size(ancestors))").first()[0]
            for df in saved_dfs
            if "ancestors" in df.columns
        ]
    assert len(max_ancestor_counts) == 3 and max(max_ancestor_counts) == 20


def test_no_turns_produces_empty_or_root_only_trie(spark):
    empty_df = table(spark, [], TURNS_SCHEMA)
    assert not collect_node_stats(empty_df)
    assert collect_node_stats(
        empty_df, table(spark, [(10,), (9,)], "conv_id long")
    ) == brute_force.prefix_trie({9: [], 10: []})


def test_conversations_can_be_reconstructed_from_nodes(spark):
    # Synthetic chat turns.
    greeting = ("user", "hi")
    long_reply = ("bot", "é " * 100_000)
    chats = {
        1: [greeting, long_reply],
        2: [greeting, long_reply, greeting],
        3: [greeting, ("", "")],
        4: [("u", "serhi")],
    }
    rows = [
        (conv_id, position, role or None, text or None)
        for conv_id, chat in chats.items()
        for position, (role, text) in enumerate(chat)
    ]
    turns_df = table(spark, rows, "conv_id long, turn int, who string, said string")
    trie = prefix_trie(turns_df, role="who", text="said")
    nodes = with_turns(trie, turns_df, role="who", text="said").collect()

    def reconstruct_turns(node_id: bytes) -> list[tuple]:
        [node] = (row for row in nodes if row.node == node_id)
        return (
            [*reconstruct_turns(node.parent), (node.role, node.text)]
            if node.depth
            else []
        )

    assert (
        len(nodes) == 6
        and {row.conv_id: reconstruct_turns(row.node) for row in trie.ends.collect()}
        == chats
    )
