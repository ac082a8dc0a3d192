"""Merge conversations into prefix trees so that shared turns are trained on only once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    isnull,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import prefix_scan
from riskloom.llm.batches import (
    batch_rows,
    coalesce_batches,
    set_default_arrow_batch_size,
)
from riskloom.llm.chat_template import (
    CLOSE,
    OPEN,
    SAY,
    parse_turns,
    turn_parts,
    unescape_markers,
)
from riskloom.llm.vocabulary import BatchEncoder, Vocabulary
from riskloom.operators.skew import lookup_join
from riskloom.sources.scratch import stage

TREE_CHARS = 65_536

_ENCODE_BATCH_BYTES = 8 << 20

_TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start int, end int, parent int, ancestors array<struct<start int, end int>>
    >>,
    conversations array<struct<conv_id {id_type}, last_node int>>
"""


def build_prefix_trees(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    loss_role: str = "assistant",
    tree_chars: int = TREE_CHARS,
) -> DataFrame:
    """Merge conversations that share leading turns into prefix trees, returning one row per tree.

    ``input_ids`` contains each distinct turn once, in depth-first order. ``position_ids`` gives
    each token's position in its own conversation, and ``loss_mask`` marks the text of ``loss_role``
    turns. ``nodes`` holds each turn's token span, its ``parent`` and the spans of its
    ``ancestors``: a token attends to those spans, and causally within its own turn.
    ``conversations`` maps each conversation to its last node.

    Groups of conversations totalling more than ``tree_chars`` characters are split into trees of
    about that size, by the first turn where they diverge. A single conversation is never split.

    ``turns_df`` requires ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text is
    treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as repeated turns. Rows with a null id form one conversation, and empty
    input produces no trees. Text is never truncated, and other columns are ignored.
    """
    if not vocabulary.is_lossless:
        raise ValueError(
            "Chat formatting needs a byte-level tokenizer that keeps text unchanged"
        )
    set_default_arrow_batch_size(turns_df.sparkSession)
    content_cols = (
        coalesce(col(name), lit("")).alias(name) for name in ("role", "text")
    )
    turns_df = turns_df.select("conv_id", "turn", *content_cols)
    assignments_df = _assign_trees(turns_df, tree_chars).withColumnRenamed(
        "conv_id", "placed_id"
    )
    chats_df = turns_df.groupBy("conv_id").agg(
        _collect_ordered_turns("role", "text").alias("turns")
    )
    chats_df = chats_df.select(
        "conv_id",
        flatten(transform("turns", turn_parts)).alias("parts"),
        transform("turns", lambda turn: turn["role"] == loss_role).alias("has_loss"),
    )
    chats_df = chats_df.join(
        assignments_df, col("conv_id").eqNullSafe(col("placed_id")), "left"
    )
    schema = StructType.fromDDL(
        _TREE_SCHEMA.format(id_type=turns_df.schema[0].dataType.simpleString())
    )
    arrow_schema = to_arrow_schema(schema)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.batch_encoder(specials_as_text=True)
        tables = coalesce_batches(batches, _ENCODE_BATCH_BYTES)
        encoded_chats = (
            chat for table in tables for chat in _encode_chats(table, encode)
        )
        trees = (
            _flatten_trie(_build_trie(group)) for group in _group_by_tree(encoded_chats)
        )
        return batch_rows(trees, arrow_schema, lambda tree: len(tree["input_ids"]))

    # Only conversations that share their first turn need a second shuffle.
    is_shared = col("tree").isNotNull()
    shared_df = (
        chats_df.where(is_shared)
        .repartition("tree")
        .sortWithinPartitions("tree", "conv_id")
    )
    return (
        chats_df.where(~is_shared)
        .mapInArrow(build_trees, schema)
        .union(shared_df.mapInArrow(build_trees, schema))
    )


def decode_conversations(trees_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of :func:`build_prefix_trees` into one row per conversation.

    Each conversation is decoded from the tokens its last turn attends to. Returns ``conv_id``, the
    ``formatted`` text, its ``turns`` and the ``loss_text`` selected by the loss mask. The last two
    are unescaped.
    """
    conv_id_field = trees_df.schema["conversations"].dataType.elementType["conv_id"]
    schema = (
        StructType([conv_id_field]).add("formatted", "string").add("masked", "string")
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        decode = vocabulary.decoder()
        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            input_ids, loss_mask = (
                np.asarray(tree[name].values) for name in ("input_ids", "loss_mask")
            )
            for conversation in tree["conversations"].as_py():
                last_node = tree["nodes"][conversation["last_node"]].as_py()
                path = [*last_node["ancestors"], last_node]
                token_indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in path]
                )
                yield {
                    "conv_id": conversation["conv_id"],
                    "formatted": decode(input_ids[token_indices].tolist()),
                    "masked": decode(
                        input_ids[token_indices[loss_mask[token_indices]]].tolist()
                    ),
                }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            iter_conversations(batches), arrow_schema, lambda row: len(row["formatted"])
        )

    return (
        trees_df.drop("position_ids")
        .mapInArrow(decode_batches, schema)
        .select(
            "conv_id",
            "formatted",
            parse_turns(col("formatted")).alias("turns"),
            unescape_markers(col("masked")).alias("loss_text"),
        )
    )


def _collect_ordered_turns(*cols: str | Column) -> Column:
    """Aggregate ``cols`` into an array of structs sorted by turn number, nulls last."""
    return sort_array(collect_list(struct(isnull("turn"), "turn", *cols)))


def _assign_trees(turns_df: DataFrame, tree_chars: int) -> DataFrame:
    """Assign a hash-based ``tree`` id to each conversation that shares its first turn.

    Conversations are bucketed by their longest shared prefix whose group exceeds ``tree_chars``
    (or by their first turn), and by the hash of their next turn, or of their id if there is none.
    Hashes only co-locate conversations, so a collision never merges different turns.
    """
    turn_chars = length("role") + length("text") + len(OPEN + SAY + CLOSE)
    turn_summaries = _collect_ordered_turns(
        "role", xxhash64("role", "text").alias("hash"), turn_chars.alias("chars")
    )
    summaries_df = turns_df.groupBy("conv_id").agg(turn_summaries.alias("turns"))
    positional_hashes = transform(
        "turns", lambda turn, depth: xxhash64(depth, turn["hash"])
    )
    paths_df = summaries_df.select(
        "conv_id",
        aggregate("turns.chars", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "chars"
        ),
        prefix_scan(positional_hashes, lambda acc, x: acc.bitwiseXOR(x)).alias("path"),
    )
    next_hash = coalesce(get("path", col("depth") + 1), xxhash64("conv_id"))
    prefixes_df = paths_df.select("*", posexplode("path").alias("depth", "prefix"))
    prefixes_df = stage(
        prefixes_df.withColumn("onward", next_hash).drop("path"), "chat-prefixes"
    )

    prefix_stats_df = prefixes_df.groupBy("depth", "prefix").agg(
        count("*").alias("n_sharing"),
        ceil(F.sum("chars") / tree_chars).alias("n_trees"),
    )
    split_points_df = stage(
        prefix_stats_df.where("n_sharing > 1 AND (depth = 0 OR n_trees > 1)"),
        "chat-forks",
    )
    tree_id = xxhash64("prefix", pmod("onward", "n_trees"))
    candidates_df = lookup_join(
        prefixes_df, split_points_df, ["depth", "prefix"], "inner"
    )
    return stage(
        candidates_df.groupBy("conv_id").agg(max_by(tree_id, "depth").alias("tree")),
        "chat-trees",
    )


class _EncodedTurn(NamedTuple):
    """A turn's token ids as packed int32 bytes, and the index range included in the loss."""

    ids: bytes
    learned: range


class _EncodedChat(NamedTuple):
    conv_id: object
    tree: int | None
    turns: list[_EncodedTurn]


@dataclass
class _Node:
    children: dict[_EncodedTurn, "_Node"] = field(default_factory=dict)
    ending: list = field(default_factory=list)


def _encode_chats(chats: pa.Table, encode: BatchEncoder) -> Iterator[_EncodedChat]:
    """Tokenize markers and text separately so that no token crosses a loss mask boundary."""
    encoded_parts = encode(pc.list_flatten(chats["parts"]))

    def read_next_turn(has_loss: bool) -> _EncodedTurn:
        header = next(encoded_parts)
        text = next(encoded_parts)
        footer = next(encoded_parts)
        token_ids = np.concatenate([header, text, footer]).astype(np.int32)
        return _EncodedTurn(
            token_ids.tobytes(), range(len(header), len(header) + len(text) * has_loss)
        )

    columns = (chats[name].to_pylist() for name in ("conv_id", "tree", "has_loss"))
    for conv_id, tree_id, loss_flags in zip(*columns):
        yield _EncodedChat(
            conv_id, tree_id, [read_next_turn(has_loss) for has_loss in loss_flags]
        )


def _group_by_tree(chats: Iterable[_EncodedChat]) -> Iterator[Iterable[_EncodedChat]]:
    for tree_id, group in groupby(chats, lambda chat: chat.tree):
        yield from ([chat] for chat in group) if tree_id is None else [group]


def _build_trie(chats: Iterable[_EncodedChat]) -> _Node:
    root = _Node()
    for chat in chats:
        node = root
        for turn in chat.turns:
            node = node.children.setdefault(turn, _Node())
        node.ending.append(chat.conv_id)
    return root


def _flatten_trie(root: _Node) -> dict:
    """Flatten a trie depth-first into a single output row."""
    input_ids = []
    position_ids = []
    loss_mask = []
    nodes = []
    conversations = []
    end = 0
    stack = [
        (turn, child, None, 0, []) for turn, child in reversed(root.children.items())
    ]
    while stack:
        turn, node, parent, position, ancestors = stack.pop()
        input_ids.append(np.frombuffer(turn.ids, np.int32))
        offsets = np.arange(len(input_ids[-1]), dtype=np.int32)
        position_ids.append(position + offsets)
        loss_mask.append(
            (offsets >= turn.learned.start) & (offsets < turn.learned.stop)
        )
        start, end, node_index = end, end + len(offsets), len(nodes)
        nodes.append((start, end, parent, ancestors))
        conversations.extend((conv_id, node_index) for conv_id in node.ending)

        if ancestors and ancestors[-1][1] == start:
            child_ancestors = [*ancestors[:-1], (ancestors[-1][0], end)]
        else:
            child_ancestors = [*ancestors, (start, end)]
        for turn, child in reversed(node.children.items()):
            stack.append(
                (turn, child, node_index, position + len(offsets), child_ancestors)
            )
    return {
        "input_ids": np.concatenate(input_ids),
        "position_ids": np.concatenate(position_ids),
        "loss_mask": np.concatenate(loss_mask),
        "nodes": nodes,
        "conversations": conversations,
    }
