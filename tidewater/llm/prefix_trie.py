"""The trie of all conversations, with totals for every prefix that some of them share.

Conversations are ordered by their paths, the digests of their turns one after the
other, and cut into ranges at splitter conversations.  A prefix whose members lie in
several ranges is a prefix of a splitter, so these few form a skeleton that every
task knows.  Each range is read once in order and finishes all other nodes by
itself; for skeleton nodes it gives partial totals, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder

#: Bytes of a path for each turn: 16 of a digest, 4 for the length of the text.
STEP = 20
#: Turns of a splitter that count, and conversations drawn for each range to find splitters.
SPLITTER_TURNS = 64
DRAWN = 20
#: Characters of the list of ids sent at once for a node that several ranges share.
BLOCK_CHARS = 1 << 20

_FIELDS = {
    "node": pa.int32(), "parent": pa.int32(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends": pa.string(), "block": pa.int64(),
}
_ROW = "node int, parent int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, block long"
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation; only digests of the turns meet, not their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    step = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", step.alias("step")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.step", "")).alias("path"))


def find_splitters(paths: DataFrame, ranges: int) -> list[tuple[bytes, int]]:
    """Conversations that cut the ordered paths into about equal ranges, from a draw of bounded size."""
    drawn = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(DRAWN * ranges)
    found = sorted((bytes(r["path"]), r["conv_id"]) for r in drawn.select(F.substring("path", 1, SPLITTER_TURNS * STEP).alias("path"), "conv_id").collect())
    return sorted({found[len(found) * n // ranges] for n in range(1, ranges)}) if found else []


def skeleton_of(splitters: list[tuple[bytes, int]]) -> list[bytes]:
    """All prefixes of the splitters, each after its own prefixes."""
    return sorted({path[:end] for path, _ in [(b"", 0), *splitters] for end in range(0, len(path) + 1, STEP)})


class _Node:
    """A prefix that is still open while its range is read."""

    __slots__ = ("children", "chars", "ends", "held", "leaves", "least", "n", "saved", "shared", "waiting")

    def __init__(self, shared: int | None, chars: int):
        self.shared, self.chars = shared, chars
        self.n = self.children = self.leaves = self.saved = 0
        self.least = None
        self.ends = None  # running hash of the ids that end here
        self.held: list[str] = []  # the same ids as text, for a shared node
        self.waiting: list[list] = []  # finished children that do not know this node's smallest id yet

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their start."""
    if b.startswith(a):
        return len(a) // STEP
    end = 0
    while a[end : end + STEP] == b[end : end + STEP]:
        end += STEP
    return end // STEP


def trie_nodes(rows: Iterator[tuple[bytes, int]], shard: int, skeleton: dict[bytes, int]) -> Iterator[list]:
    """Rows of ``_FIELDS`` for one range of (path, conversation) in order.

    A finished node has no ``node``; one below a skeleton node names that as its
    ``parent`` in place of an id.  Partial rows of skeleton nodes have ``node``, and
    the ids that end there follow in blocks with ``ends``.
    """
    stack, before, blocks = [_Node(skeleton[b""], 0)], b"", 0

    def spill(node: _Node) -> list:
        nonlocal blocks
        blocks += 1
        text, node.held = ",".join(node.held), []
        return [node.shared, *[None] * 8, text, (shard << 32) + blocks]

    def close() -> Iterator[list]:
        node, depth = stack.pop(), len(stack)
        above = stack[-1] if stack else None
        if above:
            above.add(node.n, node.least)
        if node.shared is not None:
            if node.held:
                yield spill(node)
            yield [node.shared, None, node.least, depth, None, node.n, node.children, node.leaves, node.saved, None, None]
        else:
            node.leaves, node.saved = node.leaves or 1, node.saved + (node.n - 1) * node.chars
            for child in node.waiting:
                child[4] = node.least
                yield child
            ends = (node.ends or hashlib.sha256()).hexdigest()
            row = [None, above.shared, node.least, depth, None, node.n, node.children, node.leaves, node.saved, ends, None]
            above.children += 1
            if above.shared is None:
                above.waiting.append(row)
            else:
                yield row
        if above:
            above.leaves += node.leaves
            above.saved += node.saved

    for path, conv in rows:
        keep = _common(before, path)
        while len(stack) > keep + 1:
            yield from close()
        for end in range((keep + 1) * STEP, len(path) + 1, STEP):
            shared = skeleton.get(path[:end]) if stack[-1].shared is not None else None
            stack.append(_Node(shared, int.from_bytes(path[end - 4 : end])))
        node, before = stack[-1], path
        node.add(1, conv)
        if node.shared is None:
            if node.ends is None:
                node.ends = hashlib.sha256(str(conv).encode())
            else:
                node.ends.update(f",{conv}".encode())
        else:
            node.held.append(str(conv))
            if len(node.held) * 20 > BLOCK_CHARS:
                yield spill(node)
    while stack:
        yield from close()


def _skeleton_totals(partial: DataFrame, skeleton: list[bytes]) -> list[tuple]:
    """Finished rows of the skeleton nodes, with their number in front; at most SPLITTER_TURNS for each range."""
    sums = partial.groupBy("node").agg(F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"))
    rows = {node: rest for node, *rest in sums.collect()}
    number = {path: n for n, path in enumerate(skeleton)}
    below = {node: [0, 0, 0] for node in rows}  # children, leaves and saved tokens that only whole skeleton nodes can tell
    found = []
    for node in sorted(rows, reverse=True):  # longer prefixes first
        path, (least, n, children, leaves, saved) = skeleton[node], rows[node]
        children += below[node][0]
        more = [below[node][1] + (children == 0), below[node][2] + (n - 1) * int.from_bytes(path[-4:])]
        parent = number[path[:-STEP]] if path else None
        if path:
            below[parent] = [a + b for a, b in zip(below[parent], [1, *more], strict=True)]
        found.append((node, least, len(path) // STEP, rows[parent][0] if path else None, n, children, leaves + more[0], saved + more[1]))
    return found


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may name more ids, which count even without turns.  A
    conversation's turns are ordered by ``turn``, null first; turns with equal
    numbers by a digest of role and text.  A null role or text counts as empty;
    turns without a conversation are left out, and other columns ignored.  No
    conversations give no rows.

    A node is named by its smallest member and its depth.  ``n_convs`` counts the
    conversations that start with it, ``n_children`` its next turns, ``n_leaves``
    the ends of branches below it, ``saved_tokens`` the code points that need not be
    computed again in its subtree when every shared turn is computed once.
    ``ends_sha256`` is the hash of the ids, in order, of the conversations that end
    at the node; ids of one node are hashed one after the other.
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "prefix_trie")
    conversation_paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = find_splitters(paths, ranges)
    skeleton = skeleton_of(splitters)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bisect_right(splitters, (path.as_py(), conv.as_py())) for conv, path in zip(batch.column(0), batch.column(1), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], ["conv_id", "path", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {path: n for n, path in enumerate(skeleton)}
        rows = ((s.as_py(), p.as_py(), c.as_py()) for batch in batches for c, p, s in zip(*batch.columns, strict=True))
        nodes = chain.from_iterable(
            trie_nodes(((path, conv) for _, path, conv in shard), number, numbers) for number, shard in groupby(rows, key=lambda row: row[0])
        )
        while held := list(islice(nodes, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), _FIELDS.values(), strict=True)], list(_FIELDS))

    def join_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((n.as_py(), text) for batch in batches for n, text in zip(batch.column(0), batch.column(1), strict=True))
        for node, blocks in groupby(rows, key=lambda row: row[0]):
            state = hashlib.sha256(next(blocks)[1].as_py().encode())
            for _, text in blocks:
                state.update(b"," + text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.int32()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    placed = paths.mapInArrow(place, "conv_id long, path binary, shard int").repartitionById(ranges, "shard")
    placed.sortWithinPartitions("shard", "path", "conv_id").mapInArrow(read, _ROW).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    blocks = nodes.where("node is not null and ends is not null").select("node", "ends", "block")
    hashes = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ends").mapInArrow(join_hash, "node int, ends_sha256 string")
    shared = spark.createDataFrame(
        _skeleton_totals(nodes.where("node is not null and ends is null"), skeleton),
        "node int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long",
    )
    whole = shared.join(hashes, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    parents = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_least")))
    local = nodes.where("node is null").withColumnRenamed("ends", "ends_sha256").join(parents, "parent", "left")
    return local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_least")).select(_RESULT).unionByName(whole.select(_RESULT))
