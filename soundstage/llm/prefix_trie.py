"""The prefix trie of a conversation table: what conversations share before they part.

A conversation's path is the list of its turns' digests. Conversations are
dealt to shards by ranges of (path, id), so each shard holds a stretch of the
trie in order, and copies of one conversation can fill many shards. The paths
at which the ranges are split form a small trie of their own, the skeleton:
only its nodes can have members in several shards.

The skeleton is broadcast. Each task goes once through its sorted
conversations and finishes every other node on leaving it. For the nodes of
the skeleton it hands on partial aggregates, which are added up afterwards.
"""

from bisect import bisect_right
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from soundstage.session import materialize

# Bytes of a turn's digest in a path.
TURN = 16
# Conversations drawn per shard to find where to split, and the bytes that all drawn paths may take together.
DRAWN = 16
DRAWN_BYTES = 64_000_000
# Finished children that wait for their parent's smallest member; beyond it the parent is looked up by a join.
WAITING = 100_000
# Ids of ending conversations handed on together.
ENDS_AT_ONCE = 1_000


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns in which two paths agree from their start."""
    low, high = 0, min(len(a), len(b)) // TURN
    if a[:high * TURN] == b[:high * TURN]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * TURN:middle * TURN] == b[low * TURN:middle * TURN]:
            low = middle
        else:
            high = middle
    return low


class Skeleton:
    """The trie of the splitters, which are sorted (path, id) pairs. Nodes are numbered, parents first; 0 is the root."""

    def __init__(self, splitters: list):
        self.splitters, self.parents, self.on_path = splitters, [None], []
        last, nodes = b"", [0]
        for path, _ in splitters:
            nodes = nodes[:shared_turns(last, path) + 1]
            while len(nodes) <= len(path) // TURN:
                self.parents.append(nodes[-1])
                nodes.append(len(self.parents) - 1)
            self.on_path.append(nodes)
            last = path

    def shard(self, path: bytes, conv_id) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def nodes(self, shard: int, path: bytes) -> list:
        """The skeleton's nodes on a path of a shard, from the root down."""
        found = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                shared = shared_turns(self.splitters[i][0], path)
                if shared >= len(found):
                    found = self.on_path[i][:shared + 1]
        return found


class _Node:
    __slots__ = ("key", "chars", "n", "low", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, key, chars: int):
        self.key, self.chars, self.n, self.low = key, chars, 0, None
        self.children = self.leaves = self.saved = 0
        self.ends, self.waiting = None, []


class ShardWalk:
    """Goes through the sorted conversations of one shard; ``rows`` collects what it finishes.

    Rows are (node, place, conv_id, depth, parent_node, parent_conv_id, n_convs,
    n_children, n_leaves, saved, chars, ends): finished nodes; partial ones of the
    skeleton, which have its number in ``node``; and ids of conversations that end
    in one of these, which have a ``place``. A node with very many children gets
    a negative number, by which they find it.
    """

    def __init__(self, skeleton: Skeleton, shard: int, waiting: int = WAITING):
        self.skeleton, self.shard, self.most_waiting = skeleton, shard, waiting
        self.rows, self.path, self.open = [], b"", [_Node(0, 0)]
        self.places = self.wide = 0

    def add(self, conv_id, path: bytes, chars: list) -> None:
        shared = shared_turns(self.path, path)
        self._close(shared)
        if shared < len(chars):
            known = self.skeleton.nodes(self.shard, path)
            for depth in range(shared + 1, len(chars) + 1):
                self.open.append(_Node(known[depth] if depth < len(known) else None, chars[depth - 1]))
        self.path = path
        node = self.open[-1]
        node.n += 1
        node.low = conv_id if node.low is None else min(node.low, conv_id)
        if node.key is None:
            if node.ends is None:
                node.ends = sha256(str(conv_id).encode())
            else:
                node.ends.update(f",{conv_id}".encode())
        else:
            node.ends = node.ends or []
            node.ends.append(str(conv_id))
            if len(node.ends) >= ENDS_AT_ONCE:
                self._hand_on_ends(node)

    def finish(self) -> None:
        self._close(-1)

    def _close(self, depth: int) -> None:
        """Leave all open nodes below ``depth``."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            above = self.open[-1] if self.open else None
            if above:
                above.n += node.n
                above.low = node.low if above.low is None else min(above.low, node.low)
            if node.key is not None and node.key >= 0:
                self._hand_on_ends(node)
                self.rows.append((node.key, None, node.low, len(self.open), None, None, node.n, node.children,
                                  node.leaves, node.saved, node.chars, None))
            else:
                self._finish_node(node, above)

    def _finish_node(self, node: _Node, above: _Node) -> None:
        for row in node.waiting:
            self.rows.append((*row[:5], node.low, *row[6:]))
        saved, leaves = node.saved + (node.n - 1) * node.chars, node.leaves or 1
        ends = (node.ends or sha256()).hexdigest()
        row = (node.key, None, node.low, len(self.open), above.key, None, node.n, node.children, leaves, saved, None, ends)
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        if above.key is not None:
            self.rows.append(row)
            return
        above.waiting.append(row)
        if len(above.waiting) >= self.most_waiting:
            self.wide += 1
            above.key = -(self.shard << 32 | self.wide)
            self.rows.extend((*r[:4], above.key, *r[5:]) for r in above.waiting)
            above.waiting = []

    def _hand_on_ends(self, node: _Node) -> None:
        if node.ends:
            self.places += 1
            place = self.shard << 32 | self.places
            self.rows.append((node.key, place, *[None] * 9, ",".join(node.ends)))
            node.ends = []


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, chars) of every conversation: its turns' digests joined, and the length of each text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    entry = F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn",
        F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.char_length(text).alias("chars"),
    )
    entries = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return entries.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.sort_array(F.collect_list("entry")).alias("turns")
    ).select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.chars").alias("chars"))


def choose_splitters(paths: DataFrame, shards: int) -> list:
    """At most ``shards`` - 1 sorted (path, id) pairs that cut the turns into near-equal ranges.

    They come from a bounded number of conversations, drawn by a hash of their
    ids. Long paths are shortened, so that all drawn ones fit DRAWN_BYTES.
    """
    drawn = shards * DRAWN
    longest = max(1, DRAWN_BYTES // drawn // TURN) * TURN
    rows = paths.select(
        F.substring("path", 1, longest).alias("path"), "conv_id", (F.size("chars") + 1).alias("weight")
    ).orderBy(F.xxhash64("conv_id")).limit(drawn).collect()
    total, so_far, splitters = sum(r.weight for r in rows), 0, []
    for path, conv_id, weight in sorted((bytes(r.path), r.conv_id, r.weight) for r in rows):
        so_far += weight
        if so_far * shards >= total * (len(splitters) + 1) and len(splitters) < shards - 1:
            splitters.append((path, conv_id))
    return splitters


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None,
                waiting: int = WAITING) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node stands for a distinct beginning of conversations: its first ``depth``
    turns, compared by role and text. Columns: conv_id (its smallest member);
    depth; parent_conv_id (the parent's conv_id, null for the root); n_convs
    (members); n_children; n_leaves (childless nodes in its subtree, itself
    included); saved_chars (characters that its subtree stores once instead of
    for each member); ends_sha256 (SHA-256 of the comma-joined ids of the members
    that end here, ascending).

    Turns are ordered by ``turn``, null first; ties and repeated rows are turns of
    their own, in an order fixed by their content. A null role or text is empty.
    Rows with a null conv_id are left out. ``conversations`` may list ids that
    exist also without turns; they end at the root. Without conversations there
    are no nodes. Other columns are not read.

    ``shards`` is the number of ranges (by default that of shuffle partitions). A
    conversation is held as a whole, at some 20 bytes a turn.
    """
    spark = turns.sparkSession
    paths = materialize(_paths(turns, conversations), "paths")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = Skeleton(choose_splitters(paths, shards))
    shared = spark.sparkContext.broadcast(skeleton)
    kind = paths.schema["conv_id"].dataType.simpleString()

    def deal(batches):
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield batch.append_column("shard", pa.array([shared.value.shard(*k) for k in keys], pa.int32()))

    types = [pa.int64(), pa.int64(), None, pa.int32(), pa.int64(), None, *[pa.int64()] * 5, pa.string()]
    names = ["node", "place", "conv_id", "depth", "parent_node", "parent_conv_id", "n_convs", "n_children", "n_leaves",
             "saved", "chars", "ends"]

    def walk(batches):
        at = None
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for shard, conv_id, path, chars in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "chars"))):
                if at is None or at.shard != shard:
                    if at:
                        at.finish()
                        yield pack(at.rows, id_type)
                    at = ShardWalk(shared.value, shard, waiting)
                at.add(conv_id, path, chars)
            if at:
                yield pack(at.rows, id_type)
                at.rows = []
        if at:
            at.finish()
            yield pack(at.rows, id_type)

    def pack(rows, id_type):
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t or id_type) for c, t in zip(columns, types)], names=names)

    dealt = paths.mapInArrow(deal, f"conv_id {kind}, path binary, chars array<int>, shard int")
    pieces = materialize(
        dealt.repartitionById(shards, "shard").sortWithinPartitions("shard", "path", "conv_id").mapInArrow(
            walk, f"node bigint, place bigint, conv_id {kind}, depth int, parent_node bigint, parent_conv_id {kind}, "
            "n_convs bigint, n_children bigint, n_leaves bigint, saved bigint, chars bigint, ends string"
        ), "trie-pieces"
    )
    top = _combined(pieces.where("node >= 0"), skeleton, kind)
    finished = pieces.where("node IS NULL OR node < 0")
    # The skeleton has at most DRAWN_BYTES / DRAWN / TURN nodes, and one node in ``waiting`` has a negative number.
    parents = top.select("node", "conv_id").unionByName(finished.where("node < 0").select("node", "conv_id")).toDF(
        "parent_node", "found"
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    return finished.join(F.broadcast(parents), "parent_node", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "found")
    ).select(columns).unionByName(top.select(columns)).withColumnsRenamed({"saved": "saved_chars", "ends": "ends_sha256"})


def _combined(partial: DataFrame, skeleton: Skeleton, kind: str) -> DataFrame:
    """The skeleton's nodes, finished from the partial aggregates of all shards."""
    spark = partial.sparkSession
    summed = partial.where("place IS NULL").groupBy("node").agg(
        F.min("conv_id").alias("low"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
    )
    nodes = {r.node: r.asDict() for r in summed.collect()}
    for number in sorted(nodes, reverse=True):  # children before their parents
        node = nodes[number]
        node["saved"] += (node["n_convs"] - 1) * node["chars"]
        node["n_leaves"] = node["n_leaves"] or 1
        if number:
            above = nodes[skeleton.parents[number]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved"] += node["saved"]
            node["above"] = above["low"]

    def hash_ends(batches):
        # One task takes all ids of a node, a few at a time, since the hash runs over them in order.
        at, running = None, None
        for batch in batches:
            for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if node != at:
                    if running:
                        yield _hashed(at, running)
                    at, running = node, sha256(ends.encode())
                else:
                    running.update(f",{ends}".encode())
        if running:
            yield _hashed(at, running)

    hashed = partial.where("place IS NOT NULL").select("node", "place", "ends").repartition("node").sortWithinPartitions(
        "node", "place"
    ).mapInArrow(hash_ends, "node bigint, ends string")
    rows = [
        (number, n["low"], n["depth"], n.get("above"), n["n_convs"], n["n_children"], n["n_leaves"], n["saved"])
        for number, n in nodes.items()
    ]
    finished = spark.createDataFrame(
        rows, f"node bigint, conv_id {kind}, depth int, parent_conv_id {kind}, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved bigint"
    )
    return finished.join(hashed, "node", "left").withColumn("ends", F.coalesce("ends", F.lit(sha256().hexdigest())))


def _hashed(node: int, running) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([node], pa.int64()), pa.array([running.hexdigest()], pa.string())], names=["node", "ends"]
    )
