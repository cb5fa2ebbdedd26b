"""The trie of shared conversation prefixes, from fingerprints that can be cut and joined.

A sequence's fingerprint is its length and ``sum(symbol_i * BASE ** i) mod PRIME`` for a few bases.  Such
pairs form a monoid: the fingerprint of two sequences in a row follows from theirs.  So a
conversation that begins with the head of another one needs no text of its own here.
Its prefixes follow from stored prefixes of both, by one multiplication and one addition.
"""

from __future__ import annotations

import hashlib
import sys
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.text import split_words
from geoledger.session import ship_with_tasks, stored

PRIME = (1 << 31) - 1
#: Independent sums in a fingerprint, of 31 bits each.
SUMS = 3
#: Turn numbers that are ordered by one task; longer conversations are put together from such blocks.
BLOCK = 1024
#: Heads of other conversations have at most this many turns.
HEAD = 3


def bases(attempt: int) -> list[int]:
    """The bases of an attempt; another attempt has others."""
    return [int(hashlib.sha256(f"{attempt}:{i}".encode()).hexdigest(), 16) % (PRIME - 2) + 2 for i in range(SUMS)]


def power(base: int, exponent: Column) -> Column:
    """``base ** exponent mod PRIME`` for exponents below 2 ** 31."""
    result = F.lit(1).cast("long")
    for bit in range(31):
        factor = F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(pow(base, 1 << bit, PRIME)).cast("long")).otherwise(F.lit(1).cast("long"))
        result = result * factor % PRIME
    return result


def _sums(name: str) -> list[str]:
    return [f"{name}{i}" for i in range(SUMS)]


def _node(name: str) -> Column:
    return F.struct(*(F.col(c).cast("int").alias(f"s{i}") for i, c in enumerate(_sums(name))))


def turn_prefixes(conversations: DataFrame, attempt: int) -> DataFrame:
    """The fingerprint of every prefix of every stored conversation, one row per turn.

    Returns ``conv_id``, ``place`` (from 1), ``digest`` and ``words`` of the turn, ``through`` (words up to and with it), the prefix sums ``v0``... and the
    turn's own part ``t0``... in them.  Blocks of a conversation are summed apart and put together.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.floor(F.col("turn") / BLOCK).alias("block"),
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role).cast("string"), role, text), 256)).alias("digest"), F.size(split_words(text)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "digest")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    local = (turns.withColumn("place", F.row_number().over(order).cast("long"))
             .withColumns({f"t{i}": F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(PRIME)) * power(b, F.col("place")) % PRIME for i, b in enumerate(bases(attempt))})
             .withColumns({f"v{i}": F.sum(f"t{i}").over(upto) % PRIME for i in range(SUMS)} | {"through": F.sum("words").over(upto)}))
    local = stored(local.drop("turn"), "turn-prefixes")
    before = Window.partitionBy("conv_id").orderBy(F.col("block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0).cast("long"))

    blocks = (local.groupBy("conv_id", "block").agg(F.max("place").alias("n"), F.sum("words").alias("w"), *(F.sum(f"t{i}").alias(f"b{i}") for i in range(SUMS)))
              .withColumns({"skipped": sum_before(F.col("n")), "earlier": sum_before(F.col("w"))})
              .withColumns({f"f{i}": power(b, F.col("skipped")) for i, b in enumerate(bases(attempt))})
              .withColumns({f"b{i}": sum_before(F.col(f"f{i}") * (F.col(f"b{i}") % PRIME) % PRIME) % PRIME for i in range(SUMS)})
              .select("conv_id", F.col("block").alias("block_"), "skipped", "earlier", *_sums("b"), *_sums("f")))
    joined = local.join(blocks.withColumnRenamed("conv_id", "conv_"), (F.col("conv_id") == F.col("conv_")) & F.col("block").eqNullSafe(F.col("block_")))
    return joined.select("conv_id", (F.col("place") + F.col("skipped")).alias("place"), "digest", "words", (F.col("through") + F.col("earlier")).alias("through"),
                         *((F.col(f"f{i}") * F.col(f"t{i}") % PRIME).alias(f"t{i}") for i in range(SUMS)),
                         *(((F.col(f"b{i}") + F.col(f"f{i}") * F.col(f"v{i}")) % PRIME).alias(f"v{i}") for i in range(SUMS)))


def rebuilt_prefixes(prefixes: DataFrame, attempt: int, family: int = 20) -> DataFrame:
    """Every prefix of every rebuilt conversation, with its own and its parent's fingerprint.

    Conversation ``c`` is rebuilt from the first ``h`` turns of conversation ``c - c % family`` and its own turns after its first ``h``, where ``h`` is the
    CRC-32 of ``c`` modulo 4.  Returns ``conv_id``, ``depth``, ``node``, ``parent``, ``digest`` and ``words`` of the last turn, ``before`` (words up to it), ``total`` (of the
    conversation) and ``last``.  Each conversation also has the empty prefix.
    """
    own = [*_sums("t"), *_sums("v")]
    head = F.sort_array(F.collect_list(F.when(F.col("place") <= HEAD, F.struct("place", "through", "words", "digest", *own))))
    heads = prefixes.groupBy("conv_id").agg(head.alias("head"), F.max("place").alias("length"), F.max("through").alias("total"))
    cut = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (HEAD + 1)
    families = heads.select(F.col("conv_id").alias("family"), F.col("head").alias("base"))
    spliced = (heads.withColumn("cut", cut).withColumn("family", F.col("conv_id") - F.col("conv_id") % family).join(families, "family", "left")
               .withColumn("base", F.coalesce(F.slice("base", 1, F.col("cut").cast("int")), F.array_compact(F.slice("head", 1, 0))))
               .withColumn("joint", F.size("base").cast("long")))

    def at(turns: str, place: Column, field: str) -> Column:
        """A prefix value of a head at ``place``, which is 0 before the first turn."""
        return F.coalesce(F.try_element_at(turns, F.nullif(place, F.lit(0)).cast("int"))[field], F.lit(0).cast("long"))

    shift = F.col("cut") - F.col("joint")
    factors = {f"f{i}": F.element_at(F.array(*(F.lit(pow(b, -s, PRIME)).cast("long") for s in range(HEAD + 1))), (shift + 1).cast("int")) for i, b in enumerate(bases(attempt))}
    spliced = spliced.withColumns(factors).withColumns(
        {f"d{i}": F.pmod(at("base", F.col("joint"), f"v{i}") - F.col(f"f{i}") * at("head", F.col("cut"), f"v{i}") % PRIME, F.lit(PRIME)) for i in range(SUMS)}
        | {"more": at("base", F.col("joint"), "through") - at("head", F.col("cut"), "through")})
    spliced = spliced.withColumns({"end": F.col("joint") + F.greatest(F.col("length") - F.col("cut"), F.lit(0)),
                                   "total": F.when(F.col("length") > F.col("cut"), F.col("total") + F.col("more")).otherwise(at("base", F.col("joint"), "through"))})
    spliced = stored(spliced.drop("head", "length", "family"), "spliced-conversations")

    def rows(turns: DataFrame, depth: Column, through: Column) -> DataFrame:
        """``turns`` has the sums ``v0``... and the last turn's parts ``t0``... of the rebuilt prefix."""
        parents = turns.withColumns({f"p{i}": F.pmod(F.col(f"v{i}") - F.col(f"t{i}"), F.lit(PRIME)) for i in range(SUMS)})
        return parents.select("conv_id", depth.alias("depth"), _node("v").alias("node"), _node("p").alias("parent"), "digest", "words",
                              (through - F.col("words")).alias("before"), "total", (depth == F.col("end")).alias("last"))

    empty = {c: F.lit(0).cast("long") for c in ["words", "through", *own]} | {"digest": F.lit(b"")}
    root = rows(spliced.withColumns(empty), F.lit(0).cast("long"), F.col("through"))
    taken = rows(spliced.select("conv_id", "total", "end", F.inline("base")), F.col("place"), F.col("through"))
    after = (prefixes.join(spliced.drop("base"), "conv_id").filter(F.col("place") > F.col("cut"))
             .withColumns({f"v{i}": (F.col(f"d{i}") + F.col(f"f{i}") * F.col(f"v{i}")) % PRIME for i in range(SUMS)}
                          | {f"t{i}": F.col(f"f{i}") * F.col(f"t{i}") % PRIME for i in range(SUMS)}))
    return root.union(taken).union(rows(after, F.col("place") - F.col("cut") + F.col("joint"), F.col("through") + F.col("more")))


def _digest_members(batches):
    """Hash the ids of each run of rows with the same node, whatever its length, in constant memory."""
    current, state = None, None
    for batch in batches:
        nodes, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        done = []
        for key, conv_id in zip(nodes, ids, strict=True):
            if key == current:
                state.update(b",%d" % conv_id)
            else:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256(b"%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()), pa.array([h for _, h in done], pa.string())], names=["key", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations (see :func:`rebuilt_prefixes`), with what sharing them saves.

    Prefixes are grouped by fingerprint.  A group is right if all members agree on their parent's group and, by the
    stored turns' SHA-256, on their last turn.  Should any group fail that check, everything is
    done again with other bases.  Sums over subtrees need no walk: a node belongs to its smallest member, so a
    conversation's own nodes are the end of its path, and each member adds what it shares below a node.

    Returns per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` and ``ends_sha256`` (of the ids of the members that end there).  Turns are ordered by ``turn``, null first; equal
    numbers by a hash of their content.  Null roles and texts count as empty.  Rows without ``conv_id``
    are left out, repeated rows count as turns, other columns are ignored.  An empty table gives an empty result.
    """
    ship_with_tasks(sys.modules[__name__])
    for attempt in count():
        rows = stored(rebuilt_prefixes(stored(turn_prefixes(conversations, attempt), "conversation-prefixes"), attempt), "rebuilt-prefixes")
        facts = F.struct("parent", "digest")
        nodes = stored(rows.groupBy("depth", "node").agg(
            F.min(F.struct("conv_id", "before")).alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.min(facts).alias("facts"), (F.min(facts) == F.max(facts)).alias("equal"))
            .select("depth", "node", "owner.conv_id", "owner.before", "n_convs", "facts.parent", "equal"), "trie-nodes")
        if nodes.filter("NOT equal").isEmpty():
            break
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["depth", "node"], "left").fillna(0, ["n_children"]), "trie-children")
    parents = nodes.filter("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    owned = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "before"))["before"].alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    saved = F.greatest(F.coalesce("shared", "total") - F.col("before"), F.lit(0))
    sums = (rows.select("conv_id", "depth", "node", "before", "total").join(owned, "conv_id", "left")
            .groupBy("depth", "node").agg(F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"), F.sum(saved).alias("saved_tokens")))
    key = F.concat_ws(" ", "depth", "node.s0", "node.s1", "node.s2")
    ends = (rows.filter("last").select(key.alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_digest_members, "key string, ends_sha256 string"))
    return (nodes.join(parents, ["depth", "parent"], "left").join(sums, ["depth", "node"]).withColumn("key", key).join(ends, "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
