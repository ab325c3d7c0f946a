"""A trie over conversations that share their first turns.

Conversations may be forks: the first turns of a base conversation, then turns of their own. The
fingerprint of a sequence of turns is an element of a monoid: a value and the power that moves a
value in front of it. The fingerprint of any prefix of a fork follows from those of two
stored conversations, so no fork is ever written out. Fingerprints group equal prefixes, and
references to the stored turns verify them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import stored

# Fingerprints are polynomials in a fixed base, modulo this prime.
PRIME = 2 ** 127 - 1
# Bases to try in turn, should two different sequences ever meet in one fingerprint.
BASES = (0x1F2E3D4C5B6A79880123456789ABCDEF, 0x2545F4914F6CDD1D9E3779B97F4A7C15)
# Depths of one conversation that a task handles together, so that a very long one is split.
SECTION = 50_000
# Nodes with more children than this are joined by broadcast; at most one node in so many is one.
MANY_CHILDREN = 1_000
# Conversation ids that one piece of a node's list of ends holds at most.
PIECE = 100_000

_NODE = ["depth", "value"]


def _bytes(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _number(value: bytes | None) -> int:
    return int.from_bytes(value, "big") if value else 0


def _mapped(rows: DataFrame, one: Callable[[dict[str, Any]], tuple], schema: str) -> DataFrame:
    """Replace each row by ``one(row)``, in Arrow batches, so that ids keep all their digits."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in
                        (field.split() for field in schema.split(", "))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [one(row) for row in batch.to_pylist()]
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*made), fields)],
                    schema=fields)

    return rows.mapInArrow(task, schema)


class _Running:
    """Running fingerprints of the conversations in one sorted partition."""

    def __init__(self, base: int) -> None:
        self.base, self.conv, self.value, self.place, self.chars = base, None, 0, 0, 0

    def __call__(self, row: dict[str, Any]) -> tuple:
        if row["conv_id"] != self.conv:
            self.conv, self.value, self.place, self.chars = row["conv_id"], 0, 0, 0
        self.value = (self.value * self.base + _number(row["digest"])) % PRIME
        self.place += 1
        self.chars += row["chars"]
        return (self.conv, TaskContext.get().partitionId(), self.place, row["chars"], self.chars,
                row["digest"], _bytes(self.value))


def _own_prefixes(turns: DataFrame, base: int) -> DataFrame:
    """Each stored turn with its place in its conversation and the fingerprint up to it.

    Conversations are cut where sorted partitions end. Each part has running values of its own;
    what stands before a part is combined on the driver, for at most one conversation
    in each partition.
    """
    start = [F.col("conv_id"), F.col("turn"), F.substring("role", 1, 20), F.substring("text", 1, 40)]
    ordered = (turns.repartitionByRange(*start).sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "digest", F.length("text").cast("long").alias("chars")))
    parts = stored(_mapped(ordered, lambda row, state=_Running(base): state(row),
                           "conv_id long, part int, place long, chars long, until long, "
                           "digest binary, value binary"), "turn-prefixes")
    ends = parts.groupBy("conv_id", "part").agg(F.max(F.struct("place", "until", "value")).alias("end"))
    split = ends.groupBy("conv_id").count().filter(F.col("count") > 1).select("conv_id")
    carried, before = [], {}
    for row in ends.join(split, "conv_id").orderBy("conv_id", "part").toLocalIterator():
        place, until, value = before.get(row.conv_id, (0, 0, 0))
        carried.append((row.conv_id, row.part, place, until, _bytes(value)))
        before = {row.conv_id: (place + row.end.place, until + row.end.until,
                                (value * pow(base, row.end.place, PRIME) + _number(row.end.value)) % PRIME)}
    if not carried:
        return parts.drop("part")
    carried = turns.sparkSession.createDataFrame(
        carried, "conv_id long, part int, places long, untils long, values binary")

    def joined(row: dict[str, Any]) -> tuple:
        value = _number(row["values"]) * pow(base, row["place"], PRIME) + _number(row["value"])
        return (row["conv_id"], row["place"] + (row["places"] or 0), row["chars"],
                row["until"] + (row["untils"] or 0), row["digest"], _bytes(value % PRIME))

    return stored(_mapped(parts.join(F.broadcast(carried), ["conv_id", "part"], "left"), joined,
                          "conv_id long, place long, chars long, until long, digest binary, "
                          "value binary"), "turn-places")


def _forks(own: DataFrame, conversations: DataFrame, forks: DataFrame | None) -> DataFrame:
    """Each rebuilt conversation: where its own turns begin, and what is known at that place."""
    if forks is None:
        forks = conversations.withColumn("base_id", F.col("conv_id")).withColumn("head", F.lit(0))
    sizes = own.groupBy("conv_id").agg(F.max("place").alias("size"), F.max("until").alias("all_chars"))
    forks = (conversations.join(forks.select("conv_id", "base_id", F.col("head").cast("long").alias("head")),
                                "conv_id", "left")
             .withColumn("head", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)))
             .join(sizes, "conv_id", "left").fillna(0, ["size", "all_chars"])
             .join(sizes.select(F.col("conv_id").alias("base_id"), F.col("size").alias("base_size")),
                   "base_id", "left")
             .withColumn("taken", F.least("head", F.coalesce("base_size", F.lit(0)))))
    at = own.select(F.col("conv_id").alias("_id"), F.col("place").alias("_place"), "value", "until")
    base = at.select("_id", "_place", F.col("value").alias("base_value"), F.col("until").alias("base_chars"))
    skipped = at.select("_id", "_place", F.col("value").alias("skipped_value"),
                        F.col("until").alias("skipped_chars"))
    forks = (forks.join(base, (F.col("base_id") == F.col("_id")) & (F.col("taken") == F.col("_place")), "left")
             .drop("_id", "_place")
             .join(skipped, (F.col("conv_id") == F.col("_id")) & (F.col("head") == F.col("_place")), "left")
             .drop("_id", "_place").fillna(0, ["base_chars", "skipped_chars"]))
    kept = F.greatest(F.col("size") - F.col("head"), F.lit(0))
    own_chars = F.when(kept > 0, F.col("all_chars") - F.col("skipped_chars")).otherwise(0)
    return stored(forks.withColumn("length", F.col("taken") + kept)
                  .withColumn("total", F.col("base_chars") + own_chars), "conversation-forks")


def _by_section(forks: DataFrame, last: str) -> DataFrame:
    """One row for every section of places up to ``last``, so that a join splits long conversations."""
    return forks.withColumn("section", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col(last) / SECTION))))


def _section(place: str):
    return F.floor(F.col(place) / SECTION).alias("section")


def _members(own: DataFrame, forks: DataFrame, base: int) -> DataFrame:
    """Each prefix of each rebuilt conversation: ``conv_id, depth, value, parent, before, total,
    length``. ``before`` counts the characters in front of the last turn."""
    turn = own.select(F.col("conv_id").alias("_id"), "place", "digest", "value", "chars", "until")
    heads = (forks.filter("taken > 0").select("conv_id", "base_id", "total", "length", F.explode(
        F.sequence(F.lit(1).cast("long"), "taken")).alias("depth"))
        .join(turn, (F.col("base_id") == F.col("_id")) & (F.col("depth") == F.col("place")))
        .select("conv_id", "depth", "digest", "value", F.lit(0).cast("long").alias("moved"),
                F.lit(None).cast("binary").alias("skipped_value"), F.lit(None).cast("binary").alias("base_value"),
                (F.col("until") - F.col("chars")).alias("before"), "total", "length"))
    tails = (own.withColumn("section", _section("place"))
             .join(_by_section(forks.drop("value"), "size"), ["conv_id", "section"])
             .filter(F.col("place") > F.col("head"))
             .select("conv_id", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"), "digest",
                     "value", (F.col("place") - F.col("head")).alias("moved"), "skipped_value", "base_value",
                     (F.col("until") - F.col("chars") - F.col("skipped_chars")
                      + F.col("base_chars")).alias("before"), "total", "length"))
    inverse = pow(base, -1, PRIME)

    def combined(row: dict[str, Any]) -> tuple:
        value, digest = _number(row["value"]), _number(row["digest"])
        ahead = _number(row["base_value"]) - _number(row["skipped_value"])
        if ahead:
            value = (value + ahead * pow(base, row["moved"], PRIME)) % PRIME
        parent = (value - digest) * inverse % PRIME
        return (row["conv_id"], row["depth"], _bytes(value), _bytes(parent), row["before"],
                row["total"], row["length"])

    prefixes = _mapped(heads.unionByName(tails), combined,
                       "conv_id long, depth long, value binary, parent binary, before long, "
                       "total long, length long")
    zero, none = F.lit(0).cast("long"), F.lit(_bytes(0))
    roots = forks.select("conv_id", zero.alias("depth"), none.alias("value"), none.alias("parent"),
                         zero.alias("before"), "total", "length")
    return stored(prefixes.unionByName(roots), "trie-members")


def _ends(members: DataFrame) -> DataFrame:
    """The digest of the sorted ids of the conversations that end at each node.

    Tasks join sorted ids to pieces first. The digest then reads a node's pieces in order and
    holds one at a time.
    """
    ends = (members.filter(F.col("depth") == F.col("length")).select(*_NODE, "conv_id")
            .repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "depth": [node[0]], "value": pa.array([node[1]], pa.binary()), "first": [ids[0]],
                "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for row in batch.to_pylist():
                here = row["depth"], row["value"]
                if ids and (here != node or len(ids) >= PIECE):
                    yield piece()
                    ids = []
                node = here
                ids.append(row["conv_id"])
        if ids:
            yield piece()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(node: tuple, digest: Any) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "depth": [node[0]], "value": pa.array([node[1]], pa.binary()),
                "ends_sha256": [digest.hexdigest()]})

        node, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                here = row["depth"], row["value"]
                if here == node:
                    digest.update(b",")
                else:
                    if node:
                        yield result(node, digest)
                    node, digest = here, hashlib.sha256()
                digest.update(row["ids"].encode())
        if node:
            yield result(node, digest)

    return (ends.mapInArrow(pieces, "depth long, value binary, first long, ids string")
            .repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
            .mapInArrow(digests, "depth long, value binary, ends_sha256 string"))


def _parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The parent's ``conv_id`` for each node. Only a node whose smallest member is not its
    parent's needs a join, and parents with many children are broadcast."""
    parent = nodes.join(children, _NODE).select(
        (F.col("depth") + 1).alias("depth"), F.col("value").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > MANY_CHILDREN
    wide = F.broadcast(parent.filter(many).drop("n_children"))
    key = ["depth", "parent"]
    below = nodes.select("depth", "value", "parent").filter("depth > 0")
    return (below.join(wide, key).select(*_NODE, "parent_conv_id").unionByName(
        below.join(wide, key, "left_anti").join(parent.filter(~many), key).select(*_NODE, "parent_conv_id")))


def _trie(turns: DataFrame, conversations: DataFrame, forks: DataFrame | None, base: int) -> DataFrame | None:
    own = _own_prefixes(turns, base)
    members = _members(own, _forks(own, conversations, forks), base)
    nodes = stored(members.groupBy(*_NODE, "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("before").alias("before"),
        F.max(F.col("length") > F.col("depth")).alias("goes_on")), "trie-nodes")
    # A value and its parent's determine the last turn. So sequences that differ and yet share a
    # value have a prefix, or are themselves one, whose value has two parents.
    if not nodes.groupBy(*_NODE).count().filter("count > 1").isEmpty():
        return None
    # The nodes with the same smallest member are one chain, which ends where that member ends.
    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.min("before").alias("above"),
        F.max((~F.col("goes_on")).cast("long")).alias("leaf"))
    # Each member brings the characters from this depth on; each chain takes off those of
    # its own nodes once.
    shared = (members.withColumn("section", _section("depth"))
              .join(_by_section(chains.join(members.filter("depth = 0").select("conv_id", "length", "total"),
                                            "conv_id").drop("total"), "length").drop("length"),
                    ["conv_id", "section"], "left"))
    own_chars = F.when(F.col("top").isNull(), 0).otherwise(
        F.col("total") - F.greatest("before", "above"))
    sums = shared.groupBy(*_NODE).agg(
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.col("total") - F.col("before") - own_chars).alias("saved_tokens"))
    children = stored(nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"),
                                                        F.col("parent").alias("value"))
                      .agg(F.count("*").alias("n_children")), "trie-children")
    return (nodes.join(sums, _NODE).join(children, _NODE, "left").join(_parents(nodes, children), _NODE, "left")
            .join(_ends(members), _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None, bases: tuple[int, ...] = BASES) -> DataFrame:
    """The trie of all conversations: a row for each distinct sequence of first turns.

    ``turns`` has ``conv_id, turn, role, text``. ``forks`` may name for a ``conv_id`` the ``base_id``
    whose first ``head`` turns replace its own first ``head``; a shorter base gives all it has, an
    absent one none. Conversations without a row there are taken as stored. Further columns are ignored.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at the root), ``n_convs,
    n_children, n_leaves, saved_tokens`` (characters that storing each node once saves in its subtree)
    and ``ends_sha256`` (digest of the ids of the members that end here).

    Turns stand in the order of ``turn``, null first, then of role and text; repeated ones count each
    time. Null roles and texts are empty. Rows without ``conv_id`` are left out. An empty table has no
    node, not even a root.
    """
    empty = F.lit("")
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"))
    content = F.concat(F.sha2("role", 256), F.sha2("text", 256))
    turns = turns.withColumn("digest", F.unhex(F.substring(F.sha2(content, 256), 1, 30)))
    differing = turns.select("digest", "role", "text").distinct().groupBy("digest").count().filter("count > 1")
    if not differing.isEmpty():
        raise ArithmeticError("two different turns have the same digest")
    conversations = turns.select("conv_id").distinct()
    for base in bases:
        trie = _trie(turns, conversations, forks, base)
        if trie is not None:
            return trie
    raise ArithmeticError("different conversations have the same fingerprint under every base")
