"""Links between similar sets, found in linear-sized pieces also where very many sets are alike.

Two sets are linked when their Jaccard similarity reaches a threshold.  The input
says which sets may be linked: those that share an entry of some index.  Comparing
all members of an entry grows with the square of the entry, so sets are compared
by how they *differ from a common centre*:

* With ``D(a)`` the elements in which set ``a`` differs from a centre, two sets
  differ from each other in ``|D(a)| + |D(c)| - 2 |D(a) & D(c)|`` elements.  They
  are linked when that is at most ``k (|a| + |c|)``, ``k = (1 - t) / (1 + t)``, that
  is when ``2 |D(a) & D(c)| >= g(a) + g(c)`` with ``g(a) = |D(a)| - k |a|``.
* Sets near the centre have a negative ``g``: they are linked to the most central
  one without being compared with each other.
* Any other set must share elements of its difference with whatever it is linked
  to.  So it is enough to look it up under the rarest of them, as in a prefix
  filter, and each such entry is a smaller problem of the same kind.

The centre holds what more than half of its family holds, so no difference is shared by
more than half of a family, and every entry has at most half as many members as the
family it comes from.  The search therefore ends, and no pair is skipped on the way.

Each step lists a member once for every element it is looked up under, so a family is
only split while it is large.  One of bounded size is compared as a whole in one piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotline.llm.components import component_ids
from plotline.session import stage

#: A family is compared as a whole up to this many members, and this product of members and listed elements.
WHOLE_FAMILY = 1024
WHOLE_FAMILY_WORK = 1 << 28
_COLUMNS = 4096


def _apart(a: Column | str, b: Column | str) -> Column:
    """The elements that only one of two arrays of distinct elements holds."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def copied_sets(sketches: DataFrame) -> DataFrame:
    """``set_a, set_b, first_id``: the sets that several documents have, and the smallest of their ids.

    ``sketches`` has ``doc_id, n_shingles`` and a 128-bit key of the set, ``set_a, set_b``.
    """
    filled = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
    copies = filled.agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return stage(copies.where("first_id != last_id").drop("last_id"), "near-copies")


def first_copies(sketches: DataFrame, copies: DataFrame) -> DataFrame:
    """One document for each distinct set that is not empty: the one with the smallest id."""
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    return filled.join(copies, ["set_a", "set_b"], "left").where("first_id is null or first_id = doc_id")


def grouped_documents(sketches: DataFrame, copies: DataFrame, edges: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document, from edges between first copies."""
    known = sketches.join(copies, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id")).alias("first_id")
    )
    known = known.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    groups = component_ids(edges).select(F.col("node").alias("first_id"), "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id"))
    return known.join(groups, "first_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def entries_met(entries: DataFrame) -> DataFrame:
    """Rows ``key, doc_id`` of the entries that hold two documents or more, with their number of ``members``."""
    sizes = entries.groupBy("key").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("members")
    )
    # Written first, so that the join reads two plain shuffles and can split a large entry.
    sizes = stage(sizes.where("low != high").select("key", "members"), "similar-entries")
    return stage(entries.join(sizes, "key").select("key", "doc_id", "members"), "similar-met")


def _families(met: DataFrame) -> DataFrame:
    """Distinct ``family, doc_id`` such that any two documents of one entry share a family.

    A family is named by a document that meets many others.  All entries whose most
    frequent member has met the same such document become one family, so that a
    document belongs to one or two families, not to one for each of its entries.
    """
    weights = stage(met.groupBy("doc_id").agg(F.sum("members").alias("weight")), "similar-weights")
    tops = met.join(weights, "doc_id").groupBy("key").agg(F.max(F.struct("weight", "doc_id")).alias("top"))
    seen = stage(met.join(stage(tops, "similar-tops"), "key").select("doc_id", "top").distinct(), "similar-seen")
    known = seen.groupBy("doc_id").agg(F.max("top")["doc_id"].alias("family"))
    known = stage(known.select(F.col("doc_id").alias("via"), "family"), "similar-known")
    dealt = seen.select("doc_id", F.col("top.doc_id").alias("via")).join(known, "via").select("family", "doc_id")
    return dealt.union(known.select("family", F.col("family").alias("doc_id"))).distinct()


def _tested(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Compare every member with the most central one of its family, ``hub``."""
    hubs = members.groupBy("family").agg(
        F.min(F.struct("excess", "doc_id", "size", "apart")).alias("hub"), F.count("*").alias("members")
    )
    hubs = stage(
        hubs.where("members > 1").select(
            "family",
            "members",
            F.col("hub.doc_id").alias("hub"),
            F.col("hub.size").alias("hub_size"),
            F.col("hub.apart").alias("hub_apart"),
        ),
        "similar-hubs",
    )
    both = F.col("size") + F.col("hub_size")
    differing = F.size(_apart("apart", "hub_apart"))
    linked = 100 * (both - differing) >= threshold_pct * (both + differing)
    tested = members.join(hubs, "family").withColumn("linked", (F.col("doc_id") == F.col("hub")) | linked)
    return stage(tested.drop("hub_size", "hub_apart"), "similar-tested")


def _shared_elements(elements: pa.ChunkedArray) -> np.ndarray:
    """How many elements each two of the lists of distinct elements share."""
    lists = elements.combine_chunks()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    _, element, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # What one list holds is shared with nobody; the others are numbered anew.
    number = np.cumsum(held > 1) - 1
    some = held[element] > 1
    owner, element = owner[some], number[element[some]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(lists), len(lists)), dtype=np.int64)
    for first in range(0, int((held > 1).sum()), _COLUMNS):
        low, high = np.searchsorted(element, [first, first + _COLUMNS])
        holds = np.zeros((len(lists), _COLUMNS), dtype=np.float32)
        holds[owner[low:high], element[low:high] - first] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return shared


def _spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect the same members as all of the symmetric matrix ``linked``."""
    left, right = [], []
    new = np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        reached = [root] if new[root] else []
        new[root] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & new).tolist()
            new[found] = False
            reached += found
            left += [at] * len(found)
            right += found
    return left, right


def _links_within(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Edges ``a, b`` that connect the same documents as all links within each family, by comparing all its members."""

    def compare(family: pa.Table) -> pa.Table:
        ids, size = family["doc_id"].to_numpy(), family["size"].to_numpy()
        shared = _shared_elements(family["apart"])
        apart = family["apart"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        both = size[:, None] + size[None]
        differing = apart[:, None] + apart[None] - 2 * shared
        left, right = _spanning_links(100 * (both - differing) >= threshold_pct * (both + differing))
        return pa.table({"a": pa.array(ids[left], pa.int64()), "b": pa.array(ids[right], pa.int64())})

    rows = members.select("family", "doc_id", "size", "apart")
    return rows.groupBy("family").applyInArrow(compare, "a bigint, b bigint")


def _recentred(members: DataFrame, weigh: Column) -> DataFrame:
    """Move each family's centre to what more than half of its members hold."""
    counts = members.select("family", "members", F.explode("apart").alias("element"))
    counts = counts.groupBy("family", "members", "element").count()
    moved = counts.where("2 * count > members").groupBy("family").agg(F.collect_list("element").alias("moved"))
    moved = members.join(stage(moved, "similar-centres"), "family", "left")
    apart = F.when(F.col("moved").isNull(), F.col("apart")).otherwise(_apart("apart", "moved"))
    return stage(moved.withColumn("apart", apart).withColumn("excess", weigh).drop("moved"), "similar-recentred")


def _entries_of(members: DataFrame) -> DataFrame:
    """``family, doc_id, next``: each member under the rarest elements it must share with a partner.

    ``needed`` is the least number of elements shared with any partner; of its ``n``
    elements a member can miss all partners in ``n - needed`` at most.
    """
    elements = members.select("family", "doc_id", "seeks", "needed", F.size("apart").alias("n"), F.explode("apart").alias("element"))
    counts = elements.groupBy("family", "element").agg(F.count("*").alias("held"), F.max("seeks").alias("sought"))
    # An element that one member holds finds nobody; it only uses up one of the places.
    shared = stage(counts.where("held > 1"), "similar-shared")
    listed = elements.join(shared, ["family", "element"]).groupBy("family", "doc_id", "seeks", "needed", "n")
    listed = listed.agg(F.array_sort(F.collect_list(F.struct("held", "element", "sought"))).alias("listed"))
    places = F.greatest(F.size("listed") - F.col("needed") + 1, F.lit(0)).cast("int")
    listed = listed.withColumn("listed", F.slice("listed", F.lit(1), places)).where("size(listed) > 0")
    listed = stage(listed.select("family", "doc_id", "seeks", F.explode("listed.element").alias("element")), "similar-listed")
    # Elements with the same members are one entry.
    entries = listed.groupBy("family", "element").agg(
        F.count("*").alias("held"), F.max("seeks").alias("sought"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who")
    )
    entries = entries.where("held > 1 and sought").groupBy("family", "held", "who").agg(F.min("element").alias("element"))
    entries = stage(entries.select("family", "element"), "similar-next")
    return listed.join(entries, ["family", "element"]).select(
        "family", "doc_id", F.xxhash64("family", "element").alias("next")
    )


def set_links(met: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Edges ``a, b`` that connect the same documents as all links between documents that share an entry.

    ``met`` has rows ``key, doc_id, members`` as from ``entries_met``; ``sets`` has one
    row ``doc_id, elements`` with distinct elements for each of these documents.  Every
    edge is itself a link: its Jaccard similarity is at least ``threshold_pct`` per cent.
    """
    unit, less = 100 + threshold_pct, 100 - threshold_pct
    weigh = (unit * F.size("apart") - less * F.col("size")).cast("bigint")
    hubs = sets.select(F.col("doc_id").alias("family"), F.col("elements").alias("hub_elements"))
    members = stage(
        stage(_families(met), "similar-families")
        .join(sets, "doc_id")
        .join(hubs, "family")
        .select(
            "family",
            "doc_id",
            F.size("elements").cast("bigint").alias("size"),
            _apart("elements", "hub_elements").alias("apart"),
        )
        .withColumn("excess", weigh),
        "similar-members",
    )
    edges = None
    while True:
        tested = _tested(members, threshold_pct)
        found = tested.where("linked and doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
        edges = found if edges is None else edges.union(found)
        open_families = tested.where("members > 2").groupBy("family").agg(
            F.min("linked").alias("done"), F.max("members").alias("n"), F.sum(F.size("apart")).alias("listed")
        )
        whole = (F.col("n") <= WHOLE_FAMILY) & (F.col("n") * F.col("listed") <= WHOLE_FAMILY_WORK)
        open_families = stage(open_families.where("not done").select("family", whole.alias("whole")), "similar-open")
        if open_families.isEmpty():
            return edges
        within = tested.join(open_families.where("whole"), "family")
        edges = edges.union(stage(_links_within(within, threshold_pct), "similar-within"))
        open_families = open_families.where("not whole")
        if open_families.isEmpty():
            return edges
        again = tested.join(open_families, "family").select("family", "members", "doc_id", "size", "apart")
        again = _recentred(again, weigh)
        centres = again.groupBy("family").agg(F.min(F.struct("excess", "doc_id")).alias("centre"))
        again = again.join(stage(centres, "similar-middles"), "family")
        seeks = F.col("excess") + F.col("centre.excess") > 0
        near = again.where(~seeks & (F.col("doc_id") != F.col("centre.doc_id")))
        edges = edges.union(stage(near.select(F.col("centre.doc_id").alias("a"), F.col("doc_id").alias("b")), "similar-near"))
        again = stage(again.withColumn("seeks", seeks), "similar-again")
        seekers = again.where("seeks").groupBy("family").agg(F.min("excess").alias("least"))
        again = again.join(stage(seekers, "similar-seekers"), "family")
        partner = F.when(F.col("seeks"), F.col("centre.excess")).otherwise(F.col("least"))
        needed = F.greatest(
            F.lit(1),
            F.ceil((F.col("excess") + partner) / (2 * unit)),
            # A partner shares no more than it has itself, and is not larger than size / t.
            F.ceil((F.col("excess") - less * F.col("size") * 100 / threshold_pct) / unit - 1e-6),
        )
        again = stage(
            again.withColumn("needed", needed).where("needed <= size(apart)").select("family", "doc_id", "size", "apart", "excess", "seeks", "needed"),
            "similar-seeking",
        )
        dealt = stage(_entries_of(again), "similar-dealt")
        members = dealt.join(again.select("family", "doc_id", "size", "apart", "excess"), ["family", "doc_id"])
        members = stage(members.drop("family").withColumnRenamed("next", "family"), "similar-members")
