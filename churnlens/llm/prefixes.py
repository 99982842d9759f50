"""The tree of shared beginnings of conversations, some of which continue another one.

A sequence of turns has the fingerprint ``sum(turn_i * base**i)`` modulo a prime.  With its
length it belongs to a monoid: joining two sequences adds their fingerprints, the second
multiplied by ``base`` to the length of the first.  So the fingerprints of all beginnings come from
one running sum, and those of a conversation rebuilt from another's head and its own tail
come from three numbers, without building its texts.

Beginnings of equal length and fingerprint form a node.  A node keeps the place of one
stored last turn; all its members must have a last turn of that digest and the same
fingerprint before it, which proves them equal turn by turn.  Should two different
beginnings ever meet, everything is done again with other bases.
"""

from __future__ import annotations

import hashlib
import random
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import with_global_position
from churnlens.llm.storage import stored
from churnlens.session import checkpoint_dir

#: Products of two remainders fit into 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587)
#: The fingerprint of a beginning, and that of the same beginning without its last turn.
OWN, PARENT = ["own0", "own1", "own2"], ["parent0", "parent1", "parent2"]
TURN = ["turn0", "turn1"]
_BLOCK_BITS = 16
_ENDS_BITS = 10


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent`` modulo ``prime`` for exponents below 2**40, from a table per byte."""
    result = F.lit(1).cast("long")
    for shift in range(0, 40, 8):
        step = pow(base, 1 << shift, prime)
        table = F.expr("array(" + ",".join(f"{pow(step, digit, prime)}L" for digit in range(256)) + ")")
        result = result * F.get(table, F.shiftright(exponent, shift).bitwiseAND(F.lit(255)).cast("int")) % prime
    return result


def _running(df: DataFrame, key: str, columns: list[str], primes: tuple[int, ...] = ()) -> DataFrame:
    """Running sums of ``columns`` over the rows of each ``key``, modulo ``primes`` if given, and its first position.

    ``df`` has a global ``position`` that keeps the rows of a key together.  Sums are made in blocks of positions,
    so that a key with many rows is spread like others.
    """
    block = F.shiftright("position", _BLOCK_BITS).alias("block")
    inside = Window.partitionBy("block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    reduced = lambda value, i: F.pmod(value, F.lit(primes[i])) if primes else value
    blocks = df.groupBy(block).agg(*[reduced(F.sum(c), i).alias(c) for i, c in enumerate(columns)])
    # One row per 65,536 rows.
    blocks = blocks.select("block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in columns])
    summed = df.withColumn("block", block).withColumns({f"sum_{c}": F.sum(c).over(inside) for c in columns}).join(blocks, "block")
    summed = summed.withColumns({f"sum_{c}": F.col(f"sum_{c}") + F.col(f"before_{c}") for c in columns})
    first = [F.min_by(F.col(f"sum_{c}") - F.col(c), "position").alias(f"first_{c}") for c in columns]
    firsts = summed.groupBy(key).agg(F.min("position").alias("start"), *first)
    totals = {c: reduced(F.col(f"sum_{c}") - F.col(f"first_{c}"), i) for i, c in enumerate(columns)}
    return summed.join(firsts, key).withColumns(totals).select(*df.columns, "start")


def _beginnings(turns: DataFrame, bases: list[int]) -> DataFrame:
    """Fingerprints of every beginning of every conversation; ``turns`` has global positions."""
    sizes = list(zip(bases, PRIMES))
    value = lambda i: F.pmod(F.xxhash64(*TURN, F.lit(bases[i])), F.lit(PRIMES[i]))
    terms = {c: value(i) * _power(b, F.col("position"), p) % p for i, (c, (b, p)) in enumerate(zip(OWN, sizes))}
    found = _running(turns.withColumns(terms), "conv_id", OWN, PRIMES)
    # Sums began at the first position of the conversation: bring them back to exponents from 1.
    found = found.withColumn("place", F.col("position") - F.col("start") + 1)
    moved = {c: F.col(c) * _power(pow(b, -1, p), F.col("start") - 1, p) % p for c, (b, p) in zip(OWN, sizes)}
    found = found.withColumns(moved)
    last = {q: F.pmod(F.col(c) - value(i) * _power(b, F.col("place"), p) % p, F.lit(p)) for i, (q, c, (b, p)) in enumerate(zip(PARENT, OWN, sizes))}
    return found.withColumns(last).select("conv_id", "place", *OWN, *PARENT, *TURN, "n_bytes")


def _members(beginnings: DataFrame, forks: DataFrame, bases: list[int]) -> DataFrame:
    """Every beginning of every rebuilt conversation, the empty one included."""
    sizes = beginnings.groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns"))
    plan = sizes.join(forks, "conv_id", "left").join(sizes.toDF("head_id", "head_size"), "head_id", "left")
    skipped = F.coalesce("head_turns", F.lit(0)).cast("long")
    plan = plan.withColumn("skipped", skipped).withColumn("kept", F.least("skipped", F.coalesce("head_size", F.lit(0))))
    length = F.col("kept") + F.greatest(F.col("turns") - F.col("skipped"), F.lit(0))
    plan = plan.select("conv_id", "head_id", "skipped", "kept", length.alias("length"))
    rest = [*PARENT, *TURN, "n_bytes", "length"]
    heads = beginnings.withColumnRenamed("conv_id", "head_id").join(plan, "head_id").where("place <= kept")
    head_rows = heads.select("conv_id", F.col("place").alias("depth"), *OWN, *rest, F.col("head_id").alias("turn_conv_id"), "place")
    tails = beginnings.join(plan, "conv_id")
    tips = heads.where("place = kept").select("conv_id", *[F.col(c).alias(f"head_{c}") for c in OWN])
    cuts = tails.where("place = skipped").select("conv_id", *[F.col(c).alias(f"cut_{c}") for c in OWN])
    tails = tails.where("place > skipped").join(tips, "conv_id", "left").join(cuts, "conv_id", "left")
    joined = {}
    for i, (base, prime) in enumerate(zip(bases, PRIMES)):
        shift = _power(pow(base, -1, prime), F.col("skipped") - F.col("kept"), prime)
        head, cut = (F.coalesce(f"{part}_{OWN[i]}", F.lit(0)) for part in ("head", "cut"))
        for column in (OWN[i], PARENT[i]):
            joined[column] = (F.pmod(F.col(column) - cut, F.lit(prime)) * shift + head) % prime
    depth = (F.col("place") - F.col("skipped") + F.col("kept")).alias("depth")
    tail_rows = tails.withColumns(joined).select("conv_id", depth, *OWN, *rest, F.col("conv_id").alias("turn_conv_id"), "place")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("depth", *OWN, *PARENT, *TURN, "n_bytes")]
    roots = plan.select("conv_id", *nothing, "length", F.lit(None).cast("long").alias("turn_conv_id"), F.lit(None).cast("long").alias("place"))
    return head_rows.union(tail_rows).union(roots)


def _nodes(members: DataFrame) -> DataFrame:
    checked = [*PARENT, *TURN]
    clash = reduce(Column.__or__, [F.min(c) != F.max(c) for c in checked])
    turn = F.min(F.struct("turn_conv_id", "place")).alias("turn")
    found = members.groupBy("depth", *OWN).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in [*PARENT, "n_bytes"]], turn, clash.alias("clash")
    )
    return found.select("conv_id", "depth", *OWN, *PARENT, "n_convs", "n_bytes", F.col("turn.turn_conv_id").alias("turn_conv_id"), F.col("turn.place").alias("turn_place"), "clash")


def _branch_totals(branches: DataFrame, columns: list[str]) -> DataFrame:
    """Add to the ``columns`` of each branch those of all branches that hang on it, however far out.

    ``above`` is the branch that one hangs on.  Each round doubles the distance that sums have covered.
    """
    checkpoint_dir(branches.sparkSession)
    state = branches.checkpoint()
    while not state.where("above is not null").isEmpty():
        gains = state.where("above is not null").groupBy(F.col("above").alias("conv_id")).agg(*[F.sum(c).alias(f"gain_{c}") for c in columns])
        further = state.where("above is not null").select(F.col("conv_id").alias("above"), F.col("above").alias("next"))
        state = state.join(gains, "conv_id", "left").join(further, "above", "left")
        state = state.withColumns({c: F.col(c) + F.coalesce(f"gain_{c}", F.lit(0)) for c in columns} | {"above": F.col("next")})
        state = state.select(*branches.columns).checkpoint()
    return state


def _ends(members: DataFrame) -> DataFrame:
    """Per node at which conversations end, the digest of their ids.

    Ids travel in sorted lists of at most 1,024, so a task holds few of a node's ids at a time.
    """
    key = ["depth", *OWN]
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    lists = members.where("depth = length").groupBy(*key, F.shiftright("conv_id", _ENDS_BITS).alias("part")).agg(F.array_join(ids, ",").alias("ids"))
    lists = lists.repartition(*key).sortWithinPartitions(*key, "part")

    def run(batches):
        names = [*key, "ends_sha256"]
        current, digest = None, None
        for batch in batches:
            done = []
            for *node, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current:
                    done.append([*current, digest.hexdigest()])
                current, digest = node, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in [*current, digest.hexdigest()]], names=names)

    return lists.mapInArrow(run, ", ".join(f"{c} long" for c in key) + ", ends_sha256 string")


def prefix_tree(turns: DataFrame, forks: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, null first; equal numbers go by the digest of role and text.  Repeated rows are turns of their own.
    A null role or text is an empty one; rows without a ``conv_id`` do not count.
    ``forks`` (conv_id, head_id, head_turns) has at most one row for a conversation, which then consists of the first
    ``head_turns`` turns of ``head_id``, or as many as that has, and of its own turns after
    its first ``head_turns``.  Conversations without a row stay as they are.

    Columns: ``conv_id`` (the smallest that begins so) and ``depth`` (number of turns) name a
    node; ``parent_conv_id``, null for the root, is the ``conv_id`` of the node one turn shorter;
    ``n_convs``, ``n_children``; over the node and all below it ``n_leaves`` (those without children)
    and ``saved_bytes`` (text bytes of the last turn, once for every conversation but one);
    ``turn_conv_id`` and ``turn_place`` (from 1) tell where the last turn is stored; ``ends_sha256`` is the
    digest of the sorted, comma-joined ids of the conversations that end here, null if none does.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")), 256)
    half = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", half(1).alias("turn0"), half(16).alias("turn1"), F.octet_length(text("text")).cast("long").alias("n_bytes")
    )
    placed = with_global_position(narrow, [F.col("conv_id"), F.col("turn").asc_nulls_first(), *map(F.col, TURN)])
    if forks is None:
        forks = turns.sparkSession.createDataFrame([], "conv_id long, head_id long, head_turns long")
    while True:
        rng = random.Random(seed)
        bases = [rng.randrange(1, prime) for prime in PRIMES]
        members = stored(_members(stored(_beginnings(placed, bases), "beginnings"), forks, bases), "members")
        nodes = stored(_nodes(members), "nodes")
        if nodes.where("clash").isEmpty():
            break
        seed += 1

    above = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(c).alias(q) for c, q in zip(OWN, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    above = above.join(nodes.where("depth > 0").select("depth", *PARENT, "conv_id"), ["depth", *PARENT]).select("conv_id", "depth", "parent_conv_id")
    above = stored(above, "parents")
    children = above.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = nodes.join(above, ["conv_id", "depth"], "left").join(children, ["conv_id", "depth"], "left")
    tree = tree.withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns(
        {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_bytes": (F.col("n_convs") - 1) * F.col("n_bytes")}
    )
    tree = stored(tree.drop(*PARENT, "n_bytes", "clash"), "tree")

    # Nodes named after one conversation form a branch without gaps; its top hangs on a branch with a smaller id.
    sums = ["n_leaves", "saved_bytes"]
    branches = tree.groupBy("conv_id").agg(F.min("depth").alias("top"), F.min_by("parent_conv_id", "depth").alias("above"), *[F.sum(c).alias(c) for c in sums])
    hung = _branch_totals(branches.withColumn("on", F.col("above")), sums).where(F.col("on").isNotNull())
    hung = hung.groupBy(F.col("on").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(*[F.sum(c).alias(f"hung_{c}") for c in sums])
    tree = tree.join(hung, ["conv_id", "depth"], "left").withColumns({c: F.col(c) + F.coalesce(f"hung_{c}", F.lit(0)) for c in sums})
    tree = _running(with_global_position(tree, [F.col("conv_id"), F.desc("depth")]), "conv_id", sums)
    return tree.join(_ends(members), ["depth", *OWN], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums, "turn_conv_id", "turn_place", "ends_sha256"
    )
