"""Conversation formatting for training, with shared prefixes deduplicated.

Conversations are sorted by their sequence of turns, which is the depth-first order of their prefix
tree. Adjacent conversations with a common prefix are merged into one token sequence that contains
each shared turn once. Position ids and attention intervals give each conversation exactly the
context it would have on its own. The range-partitioned sort spreads conversations across all tasks,
avoiding skew even when most of them share a system prompt.

The turn template is `<|im_start|>role\\ntext<|im_end|>\\n`. Roles and texts are escaped with a
backslash between `<` and `|`, so their content cannot be mistaken for a control token.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litsieve.llm.automaton import Automaton
from litsieve.llm.batches import (
    list_column,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from litsieve.llm.bpe import Codec, broadcast_codec

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, parent: int,
                       ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
_DECODED_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role: string, text: string>>,
    learned_texts array<string>, n_tokens long
"""

_ROWS_PER_BATCH = 64
_UNESCAPED = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")
_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

Turn = tuple[str, str]


def format_as_trees(
    turns: DataFrame,
    automaton: Automaton,
    tree_tokens: int = 8192,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row (token_ids, position_ids, loss_mask, nodes, conversations) per prefix tree.

    Each node is one turn and spans the tokens [start, end). Its tokens attend to the `ancestors`
    intervals and causally to each other. Position ids count along the path from the root, and the
    loss mask selects the text of assistant turns. `conversations` maps each id to its last node.

    A tree is limited to `tree_tokens` tokens and the same number of conversations, after which a
    new tree repeats the shared turns. Nothing is truncated: a conversation over the limit gets its
    own tree and must fit in a single task.

    A null role or text is treated as empty. Rows are ordered by turn with nulls last, then by role
    and text. Duplicate rows become repeated turns. Rows with a null conversation id form one
    conversation.
    """
    create_codec = broadcast_codec(turns.sparkSession, with_control_tokens(automaton))
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def merge_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _build_trees(_iter_rows(batches), create_codec(), tree_tokens), schema
        )

    turn_struct = F.struct(
        F.isnull(turn_col).alias("is_unnumbered"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    turn_hashes = F.transform(
        "turns", lambda turn: F.xxhash64(F.length(turn.role), turn.role, turn.text)
    )
    return (
        turns.select(
            F.col(conv_col).cast("long").alias("conv_id"), turn_struct.alias("turn")
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .orderBy(turn_hashes, "conv_id")
        .select("conv_id", "turns.role", "turns.text")
        .mapInArrow(merge_conversations, TREE_SCHEMA)
    )


def decode_trees(trees: DataFrame, automaton: Automaton) -> DataFrame:
    """Decode trees into (conv_id, formatted, turns, learned_texts, n_tokens) per conversation.

    Each conversation is decoded from the tokens that its last turn attends to.
    `learned_texts` holds the unescaped text of each span selected by the loss mask.
    """
    create_codec = broadcast_codec(trees.sparkSession, with_control_tokens(automaton))
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = create_codec()
        tree_rows = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (row for tree in tree_rows for row in _decode_conversations(tree, codec)),
            schema,
        )

    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(decode_batches, _DECODED_SCHEMA)


def with_control_tokens(automaton: Automaton) -> Automaton:
    """Return a copy of the automaton with the two control tokens appended if they are missing."""
    missing_tokens = [
        name for name in (TURN_START, TURN_END) if name not in automaton.special
    ]
    added_tokens = {
        name: len(automaton.labels) + index for index, name in enumerate(missing_tokens)
    }
    labels = automaton.labels + [name.encode() for name in missing_tokens]
    return replace(automaton, labels=labels, special=automaton.special | added_tokens)


def escape(text: str) -> str:
    """Insert a backslash after each `<` that is followed by zero or more backslashes and a `|`."""
    return _UNESCAPED.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by `escape`."""
    return _ESCAPED.sub("<", text)


def _escape_role(role: str) -> str:
    """Escape a role, also percent-encoding newlines to keep it on a single line."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@dataclass(frozen=True)
class _Encoded:
    """A turn with its token ids and loss mask."""

    turn: Turn
    tokens: np.ndarray
    mask: np.ndarray

    @classmethod
    def of(cls, turn: Turn, codec: Codec) -> "_Encoded":
        role, text = turn
        # Encode each part separately so that no token crosses a loss mask boundary.
        parts = [
            codec.encode(TURN_START),
            codec.encode(f"{_escape_role(role)}\n", match_special=False),
            codec.encode(escape(text), match_special=False),
            codec.encode(f"{TURN_END}\n"),
        ]
        mask = np.repeat(
            [False, False, role == TRAINED_ROLE, False], [len(part) for part in parts]
        )
        return cls(turn, np.concatenate(parts), mask)


class _PrefixTree:
    """A prefix tree that only branches off its latest path, so nodes are in depth-first order."""

    def __init__(self):
        self.turns = []
        self.positions = []
        self.nodes = []
        self.conversations = []
        self.last_path, self.n_tokens = [], 0

    def add(self, conv_id: int | None, turns: list[_Encoded], n_shared: int) -> None:
        """Add a conversation that shares its first `n_shared` turns with the previous one."""
        del self.last_path[n_shared:]
        for turn in turns[n_shared:]:
            parent = self.last_path[-1] if self.last_path else -1
            ancestors = (
                _attention_intervals(self.nodes[parent]) if self.last_path else []
            )
            prefix_length = sum(end - start for start, end in ancestors)
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.tokens)
            self.last_path.append(len(self.nodes))
            self.nodes.append((start, self.n_tokens, parent, ancestors))
            self.turns.append(turn)
            self.positions.append(
                np.arange(
                    prefix_length, prefix_length + len(turn.tokens), dtype=np.int32
                )
            )
        self.conversations.append((conv_id, self.last_path[-1]))

    def as_row(self) -> dict:
        return {
            "token_ids": np.concatenate([turn.tokens for turn in self.turns]),
            "position_ids": np.concatenate(self.positions),
            "loss_mask": np.concatenate([turn.mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _attention_intervals(node: tuple) -> list[tuple[int, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    start, end, _, ancestors = node
    if ancestors and ancestors[-1][1] == start:
        return [*ancestors[:-1], (ancestors[-1][0], end)]
    return [*ancestors, (start, end)]


def _build_trees(
    conversations: Iterable[dict], codec: Codec, max_tree_size: int
) -> Iterator[dict]:
    """Merge sorted conversations into prefix trees, comparing actual turns, not the sort hashes."""
    tree, encoded_turns = _PrefixTree(), []
    for conversation in conversations:
        turns = list(zip(conversation["role"], conversation["text"]))
        n_shared = sum(
            takewhile(
                bool, (turn == prev.turn for turn, prev in zip(turns, encoded_turns))
            )
        )
        new_turns = [_Encoded.of(turn, codec) for turn in turns[n_shared:]]
        encoded_turns = encoded_turns[:n_shared] + new_turns
        exceeds_token_limit = (
            bool(new_turns)
            and tree.n_tokens + sum(len(turn.tokens) for turn in new_turns)
            > max_tree_size
        )
        if tree.nodes and (
            not n_shared
            or exceeds_token_limit
            or len(tree.conversations) >= max_tree_size
        ):
            yield tree.as_row()
            tree, n_shared = _PrefixTree(), 0
        tree.add(conversation["conv_id"], encoded_turns, n_shared)
    if tree.nodes:
        yield tree.as_row()


def _decode_conversations(tree: pa.StructScalar, codec: Codec) -> Iterator[dict]:
    tokens = tree["token_ids"].values.to_numpy()
    mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
    for conversation in tree["conversations"].as_py():
        node = tree["nodes"][conversation["last_node"]].as_py()
        starts, ends = np.array(
            [(span["start"], span["end"]) for span in [*node["ancestors"], node]]
        ).T
        token_indices = concat_ranges(starts, ends - starts)
        run_offsets, run_lengths = find_runs(mask[token_indices])
        token_ids = np.concatenate(
            [tokens[token_indices], tokens[token_indices[mask[token_indices]]]]
        )
        offsets = lengths_to_offsets(
            [len(token_indices), *run_lengths[mask[token_indices[run_offsets]]]]
        )
        formatted, *target_texts = codec.decode_all(
            list_column(token_ids, offsets)
        ).to_pylist()
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": [
                (_unescape_role(role), unescape(text))
                for role, text in _TURN.findall(formatted)
            ],
            "learned_texts": [unescape(text) for text in target_texts],
            "n_tokens": len(token_indices),
        }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
