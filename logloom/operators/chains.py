"""Distributed list ranking: trace linked rows back to the root of their chain, handling cycles.

Each link has a unique ``step`` ID and an ``origin`` that references its predecessor, or is null at
the root of a chain. No two links have the same predecessor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.joins import LookupTable
from logloom.operators.ordering import number_rows
from logloom.scratch import materialize


def _trace_chains(links: DataFrame) -> DataFrame:
    """Add each link's ``chain``, ``place`` and ``total``, or its ``loop`` ID if it is in a cycle.

    Pointer jumping doubles the distance covered in each iteration, so the iteration count is
    logarithmic in the longest chain's length. A link that has reached its root stays in the join
    only while another link points to it, so a long chain does not cause finished ones to be
    reprocessed. A cycle's ID is its minimum step, which has converged once an iteration lowers it
    for none of the cycle's links.
    """
    reached_root = F.isnull("origin")
    initial_exprs = ("step AS chain", "1L AS place", "amount AS total", "step AS loop")
    links = materialize(links)
    current = links.selectExpr("step", "origin", *initial_exprs, "true AS learned")
    resolved, jump_targets = current.filter(reached_root), current
    while not current.filter(reached_root | F.col("learned")).isEmpty():
        pending = current.filter(~reached_root)
        predecessors = jump_targets.toDF(
            "origin", *(f"before_{name}" for name in jump_targets.columns[1:])
        )
        joined = materialize(
            pending.join(predecessors, "origin").selectExpr(
                "step",
                "before_origin AS origin",
                "before_chain AS chain",
                "place + before_place AS place",
                "total + before_total AS total",
                "least(loop, before_loop) AS loop",
                "before_loop < loop AS learned",
                "nvl2(before_origin, NULL, struct(origin, before_place, before_total)) AS met",
            )
        )
        current = joined.drop("met")
        resolved = resolved.union(current.filter(reached_root))
        resolved_targets = joined.filter(reached_root).selectExpr(
            "met.origin",
            "origin",
            "chain",
            "met.before_place",
            "met.before_total",
            "loop",
            "false",
        )
        jump_targets = current.union(resolved_targets)
    traced = resolved.union(current).withColumns(
        {
            "chain": F.when(reached_root, F.col("chain")),
            "loop": F.when(~reached_root, F.col("loop")),
        }
    )
    return materialize(links.join(traced.drop("origin", "learned"), "step"))


def _find_cycle_splices(traced: DataFrame) -> DataFrame:
    """Return ``step, chain, new_origin`` updates that splice cycles into chains or lower-ID cycles.

    Each junction has one anchor link (``host``), taken from a chain if any passes through it. Each
    cycle selects one junction anchored in a chain or a lower-ID cycle. Origins are then rotated
    among the anchor and the links selected at that junction.
    """
    link = F.struct("loop", F.xxhash64("step"), "step", "origin", "chain", "junction")
    anchors = materialize(traced.groupBy("junction").agg(F.min(link).alias("host")))
    candidates = LookupTable(anchors, ["junction"]).attach(
        traced.filter(F.isnotnull("loop"))
    )
    splice_pairs = (
        candidates.filter(~F.equal_null("host.loop", "loop"))
        .groupBy("loop")
        .agg(F.min(F.array("host", link)).alias("pair"))
    )
    splice_links = materialize(splice_pairs.select(F.inline("pair")).distinct())
    numbered = number_rows(
        splice_links, ["step"], "seat", by=["junction"], size_name="seats"
    )
    rotated_origins = numbered.selectExpr(
        "junction", "(seat + 1) % seats AS seat", "origin AS new_origin"
    )
    swapped = numbered.join(rotated_origins, ["junction", "seat"])
    return materialize(swapped.select("step", "chain", "new_origin"))


def build_chains(links: DataFrame) -> DataFrame:
    """Add each link's ``chain``, 1-based position (``place``) and running ``total`` of ``amount``.

    A chain's ID is its first step. Links that leave the same ``junction`` swap origins where that
    splices a cycle into a chain. Every cycle must be connected to some chain through shared
    junctions. Only the chains affected by a splice are traced again.
    """
    completed, traced = [], _trace_chains(links)
    while not traced.filter(F.isnotnull("loop")).isEmpty():
        splices = _find_cycle_splices(traced)
        if splices.isEmpty():
            raise ValueError("Some links form a loop that no chain leads to")
        affected_chains = LookupTable(
            splices.select("chain").distinct(), ["chain"], null_safe=True
        )
        completed.append(affected_chains.attach(traced, "left_anti"))
        affected_links = affected_chains.attach(traced, "left_semi").join(
            splices.drop("chain"), "step", "left"
        )
        relinked = affected_links.withColumn(
            "origin", F.coalesce("new_origin", "origin")
        )
        traced = _trace_chains(relinked.select(links.columns))
    return reduce(DataFrame.unionByName, [*completed, traced]).drop("loop")
