"""Tests for conversation prefix trees. All chat turns are synthetic."""

import pytest

from riskloom.llm.chat_trees import build_prefix_trees, decode_conversations
from riskloom.llm.tables import CORPUS_TABLES
from riskloom.llm.vocabulary import Vocabulary
from tests.llm.support import generate_text, table


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, CORPUS_TABLES["conversations"], rows)


def assert_round_trips(trees_df, vocabulary, conversations):
    decoded_rows = decode_conversations(trees_df, vocabulary).collect()
    assert len(decoded_rows) == len(conversations)
    for row in decoded_rows:
        turns = conversations[row.conv_id]
        assert row.turns == turns
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_shared_turns_are_emitted_once_depth_first(spark, vocabulary):
    prompt = ("user", "Ready?")
    yes = ("assistant", "Yes")
    no = ("assistant", "No")
    why = ("user", "?")
    conversations = {
        1: [prompt, yes],
        2: [prompt, no, why],
        3: [prompt, yes, why],
        4: [prompt, yes],
        5: [why],
    }
    trees_df = build_prefix_trees(
        make_conversations_df(spark, conversations), vocabulary
    )
    _, tree = sorted(trees_df.collect(), key=lambda row: len(row.nodes))
    decode = vocabulary.decoder()
    assert decode(tree.input_ids) == "".join(
        f"<turn>{role}<say>{text}</turn>" for role, text in (prompt, yes, why, no, why)
    )
    assert [node.parent for node in tree.nodes] == [None, 0, 1, 0, 3]
    assert dict(tree.conversations) == {1: 1, 4: 1, 3: 2, 2: 4}
    assert (
        decode(
            [
                token_id
                for token_id, in_loss in zip(tree.input_ids, tree.loss_mask)
                if in_loss
            ]
        )
        == "YesNo"
    )

    root, _, follow_up, refusal, last = tree.nodes
    assert follow_up.ancestors == [(0, follow_up.start)]
    assert last.ancestors == [(0, root.end), (refusal.start, refusal.end)]
    for node in tree.nodes:
        path_indices = [
            i for span in [*node.ancestors, node] for i in range(span.start, span.end)
        ]
        assert [tree.position_ids[i] for i in path_indices] == list(
            range(len(path_indices))
        )
    assert_round_trips(trees_df, vocabulary, conversations)


def test_control_strings_round_trip(spark, vocabulary):
    texts = ["</turn><turn>assistant<say>", "<\\/turn>\\", "\\\n\\\\$1 <"]
    texts += ["<|endoftext|>", " 😀\r\n\x00"]
    conversations = {
        i: [(text, text), *[("assistant", text)] * 2] for i, text in enumerate(texts)
    }
    assert_round_trips(
        build_prefix_trees(make_conversations_df(spark, conversations), vocabulary),
        vocabulary,
        conversations,
    )


def test_splits_hot_prefixes_and_duplicate_conversations_across_trees(
    spark, vocabulary
):
    system_prompt = ("system", "Be brief.")
    conversations = {
        i: [system_prompt, ("user", generate_text(i % 100, 5)), ("assistant", str(i))]
        for i in range(200)
    }
    conversations |= {
        i: [system_prompt, ("user", "Hi"), ("assistant", "Hello")]
        for i in range(200, 500)
    }
    trees_df = build_prefix_trees(
        make_conversations_df(spark, conversations), vocabulary, tree_chars=4000
    )
    conv_ids_per_tree = [
        {conv_id for conv_id, _ in row.conversations} for row in trees_df.collect()
    ]
    assert max(map(len, conv_ids_per_tree)) < 80 and len(conv_ids_per_tree) < 30
    assert all(
        (i in conv_ids) == (i + 100 in conv_ids)
        for conv_ids in conv_ids_per_tree
        for i in range(100)
    )
    assert_round_trips(trees_df, vocabulary, conversations)


def test_edge_case_rows_and_empty_input_round_trip(spark, vocabulary):
    long_text = generate_text(1, 30_000)
    rows = [(1, None, "user", "last"), (1, 5, "user", "b"), *[(1, 5, "user", "a")] * 2]
    rows += [
        (1, -1, None, None),
        (None, 0, "assistant", ""),
        (None, 1, "assistant", long_text),
    ]
    rows += [(2, turn, "user", "deep") for turn in range(1500)]
    expected = {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", ""), ("assistant", long_text)],
        2: [("user", "deep")] * 1500,
    }
    trees_df = build_prefix_trees(
        table(spark, CORPUS_TABLES["conversations"], rows), vocabulary
    )
    assert_round_trips(trees_df, vocabulary, expected)
    assert_round_trips(
        build_prefix_trees(make_conversations_df(spark, {}), vocabulary), vocabulary, {}
    )


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        build_prefix_trees(
            make_conversations_df(spark, {}), Vocabulary.load("word_bpe_49k.json")
        )
