"""The prefix trie of conversations: which openings they share, and how many tokens that would save.

Each turn becomes an id of fixed width, and a conversation the string of its turns' ids. These keys are sorted over
the cluster and cut into blocks. An adaptive radix tree holds the keys of one block: its nodes change their layout as
they get more children, and a path without branches is one node. Only depths at the end of a turn give nodes of the
trie. Nodes that continue in the next block come out in parts, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.session import checkpoint_root, new_run_dir

TURN_BYTES = 20  # 16 of a hash of role and text, 4 for the length of the text in bytes
PARENT_SALTS = 32
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
PARTS = f"{NODES}, ends binary, node binary, parent binary, first_end long, end_ids string"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """Rows of conv_id, turn, role and text as one row per conversation: conv_id and turns, an array of (role, text).

    Turns are in the order of turn, null first, and equal ones in that of role and text. Rows without a conv_id go.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def turn_id(role: Column, text: Column) -> Column:
    """The hexadecimal id of a turn; null and empty are the same."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def common_bytes(a: bytes, b: bytes) -> int:
    """How many first bytes are the same."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixNode:
    """A node and the path to it. Up to 16 children are found by their labels, up to 48 by an index, more by place."""

    __slots__ = ("kids", "labels", "leaves", "low", "members", "path", "rows", "saved", "tops")

    def __init__(self, path: bytes, members: tuple[int, int] | None = None):
        self.path, self.members = path, members
        self.labels: bytearray | None = bytearray()
        self.kids: list[RadixNode | None] = []

    def kid(self, label: int) -> RadixNode | None:
        if self.labels is None:
            return self.kids[label]
        if len(self.labels) == 256:
            return self.kids[self.labels[label] - 1] if self.labels[label] else None
        at = self.labels.find(label)
        return self.kids[at] if at >= 0 else None

    def add(self, label: int, kid: RadixNode) -> None:
        if self.labels is not None and len(self.labels) == 16:
            index = bytearray(256)
            for i, known in enumerate(self.labels):
                index[known] = i + 1
            self.labels = index
        elif self.labels is not None and len(self.kids) == 48:
            self.kids, self.labels = [self.kids[i - 1] if i else None for i in self.labels], None
        if self.labels is None:
            self.kids[label] = kid
            return
        self.kids.append(kid)
        if len(self.labels) == 256:
            self.labels[label] = len(self.kids)
        else:
            self.labels.append(label)

    def insert(self, key: bytes, members: tuple[int, int]) -> None:
        """Add a key that isn't in the tree yet."""
        node, at = self, 0
        while True:
            same = common_bytes(node.path, key[at : at + len(node.path)])
            if same < len(node.path):
                node.split(same)
            at += same
            if at == len(key):
                node.members = members
                return
            kid = node.kid(key[at])
            if kid is None:
                node.add(key[at], RadixNode(key[at + 1 :], members))
                return
            node, at = kid, at + 1

    def split(self, at: int) -> None:
        """End this node's path at ``at`` and put the rest below it."""
        rest = RadixNode(self.path[at + 1 :], self.members)
        rest.labels, rest.kids = self.labels, self.kids
        label, self.path, self.members = self.path[at], self.path[:at], None
        self.labels, self.kids = bytearray(), []
        self.add(label, rest)


class Block:
    """The trie nodes of one run of sorted conversations between the keys before and after it."""

    def __init__(self, keys: list[bytes], ids: list[int], before: bytes | None, after: bytes | None):
        self.keys, self.ids = keys, ids
        self.open_left = -1 if before is None else common_bytes(before, keys[0])
        self.open_right = -1 if after is None else common_bytes(keys[-1], after)
        self.root = RadixNode(b"")
        start = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                self.root.insert(keys[start], (start, end))
                start = end

    def begun(self, node: RadixNode, depth: int) -> bool:
        """Whether an earlier block has this node too and counts it."""
        return node.rows[0] == 0 and depth <= self.open_left

    def goes_on(self, node: RadixNode, depth: int) -> bool:
        return node.rows[1] == len(self.keys) and depth <= self.open_right

    def repeated(self, node: RadixNode, depth: int) -> int:
        """What the block adds to the bytes that the node at this depth saves."""
        size = int.from_bytes(self.keys[node.rows[0]][depth - 4 : depth], "big") if depth else 0
        return size * (node.rows[1] - node.rows[0] - (not self.begun(node, depth)))

    def sum_up(self) -> Iterator[tuple[RadixNode, range]]:
        """Fill in the nodes' sums from the leaves up, and return them from the root down with their depths in bytes."""
        order, stack = [], [(self.root, 0)]
        while stack:
            node, top = stack.pop()
            bottom = top + len(node.path)
            order.append((node, range(-(-top // TURN_BYTES) * TURN_BYTES, bottom + 1, TURN_BYTES)))
            stack.extend((kid, bottom + 1) for kid in node.kids if kid)
        for node, depths in reversed(order):
            kids = [kid for kid in node.kids if kid]
            ranges = [kid.rows for kid in kids] + ([node.members] if node.members else [])
            node.rows = min(a for a, _ in ranges), max(b for _, b in ranges)
            node.low = min([kid.low for kid in kids] + ([self.ids[node.members[0]]] if node.members else []))
            node.leaves = sum(kid.leaves for kid in kids) if kids else int(not self.goes_on(node, depths[-1]))
            node.saved = sum(kid.saved for kid in kids) + sum(self.repeated(node, depth) for depth in depths)
            node.tops = int(not self.begun(node, depths[0])) if depths else sum(kid.tops for kid in kids)
        return iter(order)

    def nodes(self) -> Iterator[tuple]:
        """Rows of PARTS. Nodes of several blocks have an id in ``node``, and their children have it in ``parent``."""
        above: dict[int, tuple] = {}  # by node: the conv_id and id of the trie node that its first depth hangs from
        for node, depths in self.sum_up():
            parent_low, parent = above.pop(id(node), (None, None))
            saved = node.saved
            for depth in depths:
                last = depth == depths[-1]
                children = sum(kid.tops for kid in node.kids if kid) if last else int(not self.begun(node, depth + TURN_BYTES))
                ended = self.ids[slice(*node.members)] if last and node.members else []
                text = ",".join(map(str, ended))
                shared = self.begun(node, depth) or self.goes_on(node, depth)
                name = hashlib.sha256(self.keys[node.rows[0]][:depth]).digest() if shared else None
                ends = (None, name, parent, ended[0] if ended else None, text) if shared else (hashlib.sha256(text.encode()).digest(), None, parent, None, None)
                yield (node.low, depth // TURN_BYTES, parent_low, node.rows[1] - node.rows[0], children, node.leaves, saved, *ends)
                saved -= self.repeated(node, depth)
                parent_low, parent = (None, name) if shared else (node.low, None)
            above.update((id(kid), (parent_low, parent)) for kid in node.kids if kid)


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*(field.split() for field in PARTS.split(", ")), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _block_nodes(edges: dict[int, list[bytes | None]]) -> Callable:
    """Trie nodes of each batch of a partition; ``edges`` has the keys before and after each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys, ids = batch["key"].to_pylist(), batch["conv_id"].to_pylist()
            if held is None:
                before, after_all = edges[batch["part"][0].as_py()]
            else:
                yield _columns(list(Block(*held, before, keys[0]).nodes()))
                before = held[0][-1]
            held = keys, ids
        if held is not None:
            yield _columns(list(Block(*held, before, after_all).nodes()))

    return run


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of nodes, which come sorted by node and first_end; ends are hashed as they come."""
    names = [field.split()[0] for field in PARTS.split(", ")]
    now, ends = None, None

    def whole() -> pa.RecordBatch:
        return _columns([tuple((now | {"ends": ends.digest(), "first_end": None, "end_ids": None})[name] for name in names)])

    for batch in batches:
        for row in batch.to_pylist():
            if now is None or now["node"] != row["node"]:
                if now is not None:
                    yield whole()
                now, ends, comma = row, hashlib.sha256(), b""
            else:
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    now[name] += row[name]
                now["conv_id"] = min(now["conv_id"], row["conv_id"])
                if row["parent_conv_id"] is not None:
                    now["parent_conv_id"] = row["parent_conv_id"]
            if row["end_ids"]:
                ends.update(comma + row["end_ids"].encode())
                comma = b","
    if now is not None:
        yield whole()


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of conversations, the empty one included.

    ``conversations`` has conv_id and turns, an array of (role, text), in which null counts as empty; other columns
    are left out, and rows without a conv_id go. A conversation without turns belongs to the root only. Rows that
    repeat a conv_id count each. No rows give no nodes. Columns, by node: conv_id, the smallest of its members, which
    are the conversations that start with it; depth; parent_conv_id; n_convs; n_children; n_leaves, the nodes without
    children at or below it; saved_tokens, the bytes of text at or below it that repeat; and ends_sha256, of the
    ascending conv_ids of the conversations that end there.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    folder, partitions = new_run_dir(spark, "prefixes"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = F.transform(F.coalesce("turns", F.array()), lambda t: turn_id(t["role"], t["text"]))
    keys = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(ids, "")).alias("key"))
    keys.write.parquet(f"{folder}/keys")
    dealt = spark.read.parquet(f"{folder}/keys").repartitionByRange(partitions, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    dealt = dealt.withColumn("part", F.spark_partition_id()).checkpoint()  # keeps order and partitions
    ends = dealt.groupBy("part").agg(F.min("key"), F.max("key")).orderBy("part").collect()  # two keys per partition
    firsts, lasts = [bytes(row[1]) for row in ends], [bytes(row[2]) for row in ends]
    edges = {row[0]: around for row, *around in zip(ends, [None, *lasts], [*firsts[1:], None], strict=False)}
    dealt.mapInArrow(_block_nodes(edges), PARTS).write.parquet(f"{folder}/parts")

    parts = spark.read.parquet(f"{folder}/parts")
    shared = parts.where("node is not null").repartition("node").sortWithinPartitions("node", "first_end")
    shared.mapInArrow(_added_up, PARTS).write.parquet(f"{folder}/shared")
    shared = spark.read.schema(parts.schema).parquet(f"{folder}/shared")
    nodes = parts.where("node is null").unionByName(shared)
    # Many nodes may hang from one shared node, such as the root, so its children are dealt to several tasks.
    salts = F.explode(F.sequence(F.lit(0), F.lit(PARENT_SALTS - 1)))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent"), salts.alias("salt"))
    below = nodes.where("parent is not null").withColumn("salt", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(PARENT_SALTS)).cast("int"))
    below = below.join(parents, ["parent", "salt"]).withColumn("parent_conv_id", F.col("of_parent"))
    columns = [field.split()[0] for field in NODES.split(", ")]
    found = nodes.where("parent is null").select(*columns, "ends").unionByName(below.select(*columns, "ends"))
    return found.select(*columns, F.lower(F.hex("ends")).alias("ends_sha256"))
