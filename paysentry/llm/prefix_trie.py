"""The trie of all conversations' turns: which openings they share, and how much text that saves.

A turn's id is a 64-bit hash of its role and text, and a conversation is the
sequence of its turns' ids. Conversations are dealt out by ranges of sequences,
so that all that share an opening lie next to each other. Each task holds its
range in an adaptive radix tree and emits the nodes that lie between two turns.

Only nodes on the way to the first or last sequence of a range can have members
in other ranges too. Of these, tasks emit their part. The parts are put together
afterwards: two paths for each range, however many conversations there are.
Equal conversations are split among ranges by their conv_id.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysentry.llm.radix_tree import WIDTH, RadixTree
from paysentry.session import materialize
from paysentry.sources.tables import read_table

IDS_AT_ONCE = 2_000  # ids of conversations in one row on their way to a common digest
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PART = _NODE + ", path binary, parent_path binary, n_chars long, first_end long, ends string"
NODE_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]


def _batches(rows: list[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows), 10_000):
        columns = zip(*rows[k:k + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_ARROW_PART = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]])
                         for f in _PART.split(", ")])


def _path_names(key: bytes) -> list[bytes]:
    """A digest for each beginning of a key, from the empty one on."""
    state, names = blake2b(digest_size=16), []
    for at in range(0, len(key) + WIDTH, WIDTH):
        names.append(state.digest())
        state.update(key[at:at + WIDTH])
    return names


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations; those that may go on in another range have a path."""
    tree, low, high = RadixTree(), None, None
    for batch in batches:
        for conv_id, ids, n_chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "ids", "n_chars"))):
            tree.insert(struct.pack(f">{len(ids)}q", *ids), conv_id).value = n_chars
            low, high = ids if low is None else min(low, ids), ids if high is None else max(high, ids)
    if low is None:
        return
    names = {}
    for ids in (low, high):
        key = struct.pack(f">{len(ids)}q", *ids)
        names |= dict.fromkeys(tree.along(key), _path_names(key))
    rows, below = [], {}
    for node, above in tree.upwards():
        members, least, leaves, saved, tops, n_chars = len(node.ids), min(node.ids, default=None), 0, 0, [], node.value
        for child in node.children():
            m, smallest, some_leaves, some_saved, some_tops, n_chars = below.pop(id(child))
            members, leaves, saved = members + m, leaves + some_leaves, saved + some_saved
            least = smallest if least is None else min(least, smallest)
            tops += some_tops
        end, shared = above + len(node.path), names.get(id(node))
        for depth in range(end // WIDTH, -1 if node is tree.root else above // WIDTH, -1):
            ids = sorted(node.ids) if depth * WIDTH == end else []
            length = n_chars[depth - 1] if depth else 0
            if shared is None:
                saved, leaves = saved + (members - 1) * length, leaves or 1
                row = [least, depth, None, members, len(tops), leaves, saved, sha256(",".join(map(str, ids)).encode()).hexdigest(), *[None] * 5]
                for top in tops:
                    top[2] = least
                rows.append(row)
                tops = [row]
                continue
            for top in tops:
                top[9] = shared[depth]
            parent = shared[depth - 1] if depth else None
            rows.append([least, depth, None, members, len(tops), leaves, saved, None, shared[depth], parent, length, None, None])
            rows += [[least, depth, None, 0, 0, 0, 0, None, shared[depth], parent, length, ids[k], ",".join(map(str, ids[k:k + IDS_AT_ONCE]))]
                     for k in range(0, len(ids), IDS_AT_ONCE)]
            leaves, saved, tops = 0, 0, []
        below[id(node)] = members, least, leaves, saved, tops, n_chars
    yield from _batches(rows, _ARROW_PART)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its parts, which come sorted by path and first_end. A digest takes its ids as they pass."""
    node, digest = None, None

    def closed() -> list[pa.RecordBatch]:
        return [] if node is None else list(_batches([[*node[:7], digest.hexdigest(), *node[8:11], None, None]], _ARROW_PART))

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if node is None or node[8] != row[8]:
                yield from closed()
                node, digest, started = list(row), sha256(), False
            else:
                node[0] = min(node[0], row[0])
                for k in range(3, 7):
                    node[k] += row[k]
            if row[12] is not None:
                digest.update(f"{',' if started else ''}{row[12]}".encode())
                started = True
    yield from closed()


def _add_up(paths: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and savings of the nodes that several ranges may share, from the longest paths up."""
    nodes = {row["path"]: row for row in paths.sort_values("depth", ascending=False).to_dict("records")}
    for node in nodes.values():
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_chars"]
        parent = nodes.get(node["parent_path"])
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    found = pd.DataFrame(nodes.values(), columns=paths.columns)
    return found.astype({"parent_conv_id": "Int64"})[[*NODE_COLUMNS, "path"]]


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the sequences (conv_id, ids, n_chars); conv_id is unique.

    conv_id is the smallest member's, parent_conv_id that of the beginning one
    turn shorter. ends_sha256 is the digest of the comma-joined conv_ids of the
    sequences that end here. saved_tokens adds up over all longer beginnings too:
    the characters of each one's last turn, times its members but one. Empty
    sequences belong to the root only. No sequences, no root.
    """
    parts = materialize(sequences.repartitionByRange("ids", "conv_id").select("conv_id", "ids", "n_chars").mapInArrow(_range_nodes, _PART))
    shared = parts.where("path is not null").repartition("path").sortWithinPartitions("path", "first_end").mapInArrow(_join_parts, _PART)
    paths = materialize(shared.groupBy().applyInPandas(_add_up, _NODE + ", path binary"))
    whole = parts.where("path is null")
    below = whole.where("parent_path is not null").drop("parent_conv_id", "path").join(
        paths.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id")), "parent_path")
    return whole.where("parent_path is null").select(*NODE_COLUMNS).union(below.select(*NODE_COLUMNS)).union(paths.select(*NODE_COLUMNS))


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turns) from (conv_id, turn, role, text): each conversation's turns (turn, id, n_chars) in order.

    Turns without a number come first; equal numbers are ordered by id. A null
    role or text counts as an empty one. Turns without a conv_id belong to no conversation.
    """
    text = F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("id"), F.char_length(text).cast("long").alias("n_chars"))
    return turns.where("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def branched(conversations: DataFrame, every: int = 100, longest: int = 5) -> DataFrame:
    """Let conversations branch off from others: each begins with up to `longest` turns of one in `every`.

    These take the place of as many turns of its own. How many is drawn from the
    conv_id. Where the other conversation is missing, nothing takes their place.
    """
    first = F.col("conv_id") - F.col("conv_id") % every
    openings = conversations.where(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("first"), F.slice("turns", 1, longest).alias("opening"))
    drawn = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).cast("int")
    own = F.slice("turns", drawn + 1, F.size("turns"))
    joined = conversations.withColumn("first", first).join(openings, "first", "left")
    return joined.select("conv_id", F.when(F.col("opening").isNull(), own).otherwise(F.concat(F.slice("opening", F.lit(1), drawn), own)).alias("turns"))


def conversation_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of `conversations`, which branch off from one in a hundred of them."""
    conversations = branched(materialize(turn_sequences(read_table(spark, base_dir, "conversations"))))
    return prefix_nodes(materialize(conversations.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.n_chars").alias("n_chars"))))
