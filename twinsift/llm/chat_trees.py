"""Pack conversations into prefix trees so that shared leading turns are stored and computed once.

Each tree is one training sequence, with turns in depth-first order. A token attends to the earlier tokens of its own
turn and to that turn's ``ancestors`` intervals, and keeps the position id it would have in the standalone
conversation. A model therefore sees every conversation exactly as if it had not been merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinsift.llm.arrays import Ragged
from twinsift.llm.batches import iter_batch_slices
from twinsift.llm.chat_template import ChatTemplate, Turn, parse_turns
from twinsift.llm.groups import with_group_aggregates
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.operators.ordered import with_running_totals
from twinsift.session import shuffle_partitions
from twinsift.sources.scratch import written

# Intervals are half-open. ``weight`` is a turn's loss multiplier: the number of conversations that share it.
TREE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start: int, end: int, weight: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, last_node: int>>"
)
CONVERSATION_SCHEMA = (
    "conv_id long, formatted string, turns array<struct<role: string, text: string>>, loss_text string, "
    "n_tokens long, shared_tokens long"
)

_BATCH_BYTES = 1 << 21
# Size estimates used to partition conversations before tokenization.
_TOKEN_BYTES, _MARKER_BYTES = 4, 16
# Caps the text a task reads to build one tree, as a multiple of the tree's capacity.
_MAX_SHARING = 64


@dataclass
class _PrefixTreeBuilder:
    """Incremental prefix tree builder. Conversations must be added in depth-first order."""

    token_ids: list[np.ndarray] = field(default_factory=list)
    position_ids: list[np.ndarray] = field(default_factory=list)
    loss_mask: list[np.ndarray] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    path: list[tuple[Turn, int]] = field(default_factory=list)
    size: int = 0

    def shared_turns(self, turns: Sequence[Turn]) -> int:
        """Count the leading turns shared with the most recently added conversation."""
        mismatch_depths = (
            depth
            for depth, (turn, (path_turn, _)) in enumerate(zip(turns, self.path))
            if turn != path_turn
        )
        return next(mismatch_depths, min(len(turns), len(self.path)))

    def add(
        self, conv_id: int | None, turns: Sequence[Turn], ids: Sequence, masks: Sequence
    ) -> None:
        """Add a conversation, given the token ids and the loss mask of each of its turns."""
        del self.path[self.shared_turns(turns) :]
        for depth in range(len(self.path), len(turns)):
            self._grow(turns[depth], ids[depth], masks[depth])
        for _, node in self.path:
            self.nodes[node]["weight"] += 1
        self.conversations.append((conv_id, self.path[-1][1]))

    def _grow(self, turn: Turn, ids: np.ndarray, mask: np.ndarray) -> None:
        ancestors = (
            _get_attention_intervals(self.nodes[self.path[-1][1]]) if self.path else []
        )
        position = sum(interval["end"] - interval["start"] for interval in ancestors)
        self.path.append((turn, len(self.nodes)))
        self.nodes.append(
            {
                "start": self.size,
                "end": self.size + len(ids),
                "weight": 0,
                "ancestors": ancestors,
            }
        )
        self.token_ids.append(ids)
        self.position_ids.append(
            np.arange(position, position + len(ids), dtype=np.int32)
        )
        self.loss_mask.append(mask)
        self.size += len(ids)

    def row(self) -> dict:
        """Return the tree as a row matching ``TREE_SCHEMA``."""
        token_columns = {
            name: np.concatenate(getattr(self, name))
            for name in ("token_ids", "position_ids", "loss_mask")
        }
        return token_columns | {
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    start = node["start"]
    if ancestors and ancestors[-1]["end"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "end": node["end"]}]


def build_prefix_trees(
    turns: DataFrame,
    template: ChatTemplate,
    *,
    max_tokens: int = 32_768,
    max_conversations: int = 4_096,
) -> DataFrame:
    """Build prefix trees matching ``TREE_SCHEMA`` from ``(conv_id, turn, role, text)`` rows.

    Conversations with the same first turn form one tree. If that would exceed a limit, e.g. when they all share a
    system prompt, they are split in depth-first order into runs distributed across tasks, and each tree repeats the
    shared turns. The result is independent of partitioning. A conversation is never split: one longer than
    ``max_tokens`` gets its own tree and must fit in a task's memory.

    Null roles and texts are treated as empty strings. Turns are ordered by ``turn`` with nulls last, then by role and
    text. Duplicate rows are kept as repeated turns. A row with a null ``conv_id`` is a separate conversation. Extra
    columns are ignored, and empty input produces no trees.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree, last_run = _PrefixTreeBuilder(), None
        for batch in batches:
            for rows in iter_batch_slices(batch["bytes"].to_numpy(), _BATCH_BYTES):
                completed_trees = []
                for conv_id, run, conv_turns, ids, masks in _encode_conversations(
                    batch[rows], template
                ):
                    prefix_length = tree.shared_turns(conv_turns)
                    num_new_tokens = sum(map(len, ids[prefix_length:]))
                    is_full = (
                        num_new_tokens
                        and tree.size + num_new_tokens > max_tokens
                        or len(tree.conversations) >= max_conversations
                    )
                    if tree.nodes and (is_full or not prefix_length or run != last_run):
                        completed_trees.append(tree.row())
                        tree = _PrefixTreeBuilder()
                    tree.add(conv_id, conv_turns, ids, masks)
                    last_run = run
                yield pa.RecordBatch.from_pylist(completed_trees, arrow_schema)
        if tree.nodes:
            yield pa.RecordBatch.from_pylist([tree.row()], arrow_schema)

    conversations = written(_assemble_conversations(turns))
    runs = written(
        _assign_overflow_runs(
            conversations, max_tokens * _TOKEN_BYTES, max_conversations
        )
    )
    return (
        null_safe_lookup(
            conversations, broadcast_if_small(runs), ["opening", "conv_id"]
        )
        .repartition(shuffle_partitions(turns.sparkSession), "opening", "run")
        .sortWithinPartitions("opening", "run", "path", "conv_id")
        .select("conv_id", "run", "roles", "texts", "bytes")
        .mapInArrow(build_partition_trees, TREE_SCHEMA)
    )


def _assemble_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per conversation, with turn hashes in ``path`` and byte sizes in ``sizes``."""
    turn_struct = "struct(turn IS NULL, turn, coalesce(string(role), '') AS role, coalesce(string(text), '') AS text)"
    turns = turns.selectExpr("bigint(conv_id) AS conv_id", f"{turn_struct} AS said")
    sorted_turns = F.expr("sort_array(collect_list(said)) AS said")
    conversations_with_id = (
        turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(sorted_turns)
    )
    return (
        conversations_with_id.union(
            turns.where("conv_id IS NULL").withColumn("said", F.array("said"))
        )
        .selectExpr(
            "conv_id",
            "said.role AS roles",
            "said.text AS texts",
            "transform(said, turn -> xxhash64(turn.role, turn.text)) AS path",
            f"transform(said, turn -> octet_length(turn.role) + octet_length(turn.text) + {_MARKER_BYTES}L) AS sizes",
        )
        .selectExpr(
            "*",
            "path[0] AS opening",
            "aggregate(sizes, 0L, (total, size) -> total + size) AS bytes",
        )
    )


def _assign_overflow_runs(
    conversations: DataFrame, max_bytes: int, max_conversations: int
) -> DataFrame:
    """Assign a ``run`` to each conversation that overflows the first tree for its opening turn. No text is read.

    A conversation's weight is the sum of its turn sizes, each amortized over the conversations that share the turn.
    A minimum weight accounts for the ``max_conversations`` limit per tree.
    """
    min_weight = max(max_bytes // max_conversations, 1)
    openings = conversations.groupBy("opening").agg(
        F.expr(f"sum(bytes + {min_weight}) > {max_bytes} AS is_crowded")
    )
    oversized_groups = null_safe_lookup(
        conversations, openings.where("is_crowded"), ["opening"], "left_semi"
    )
    turns = oversized_groups.selectExpr(
        "opening", "conv_id", "posexplode(arrays_zip(path, sizes)) AS (depth, turn)"
    ).distinct()
    prefix_hash = "bit_xor(xxhash64(depth, turn.path)) OVER (PARTITION BY opening, conv_id ORDER BY depth) AS prefix"
    turns = turns.selectExpr(
        "opening", "conv_id", "depth", "turn.sizes AS size", prefix_hash
    )
    weights = (
        with_group_aggregates(written(turns), ["prefix"], users=F.count("*"))
        .groupBy("opening", "conv_id")
        .agg(
            F.expr("sort_array(collect_list(struct(depth, prefix))).prefix AS path"),
            F.expr(
                f"greatest(sum(size div least(users, {_MAX_SHARING})), {min_weight}) AS weight"
            ),
        )
    )
    cumulative_weights = with_running_totals(
        written(weights), ["opening"], ["path", "conv_id"], {"filled": "weight"}
    )
    return cumulative_weights.selectExpr(
        "opening", "conv_id", f"(filled - weight) div {max_bytes} AS run"
    ).where("run > 0")


def _encode_conversations(
    batch: pa.RecordBatch, template: ChatTemplate
) -> Iterator[tuple]:
    """Yield each conversation's id, run, turns, and per-turn token ids and loss masks."""
    conversations = [
        list(zip(*fields))
        for fields in zip(batch["roles"].to_pylist(), batch["texts"].to_pylist())
    ]
    ids, masks = template.encode([turn for turns in conversations for turn in turns])
    offset = 0
    for conv_id, run, turns in zip(
        batch["conv_id"].to_pylist(), batch["run"].to_pylist(), conversations
    ):
        turn_indices = range(offset, offset := offset + len(turns))
        yield conv_id, run, turns, [ids[i] for i in turn_indices], [
            masks[i] for i in turn_indices
        ]


def read_conversations(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation as a model sees it, from the tokens that its last turn attends to.

    The result matches ``CONVERSATION_SCHEMA``: ``loss_text`` is the unescaped text selected by the loss mask, and
    ``shared_tokens`` counts the tokens shared with other conversations in the same tree.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(CONVERSATION_SCHEMA))

    def decode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = Ragged.of_lists(batch["token_ids"], -1)
            masks = Ragged.of_lists(batch["loss_mask"], False)
            buffer, buffer_size = [], 0
            for row, tree in enumerate(
                batch.select(["nodes", "conversations"]).to_pylist()
            ):
                for conversation in _decode_conversations(
                    tree, ids[row], masks[row], template
                ):
                    buffer.append(conversation)
                    if (
                        buffer_size := buffer_size + len(conversation["formatted"])
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    projected_trees = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected_trees.mapInArrow(decode_trees, CONVERSATION_SCHEMA)


def _decode_conversations(
    tree: dict, ids: np.ndarray, mask: np.ndarray, template: ChatTemplate
) -> Iterator[dict]:
    nodes = tree["nodes"]
    is_shared = np.repeat(
        [node["weight"] > 1 for node in nodes],
        [node["end"] - node["start"] for node in nodes],
    )
    for conversation in tree["conversations"]:
        intervals = _get_attention_intervals(nodes[conversation["last_node"]])
        token_indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        formatted, loss_text = template.decode(ids[token_indices], mask[token_indices])
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": parse_turns(formatted),
            "loss_text": loss_text,
            "n_tokens": len(token_indices),
            "shared_tokens": np.count_nonzero(is_shared[token_indices]),
        }
