"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text becomes the set of its distinct five-word shingles and a signature
of 128 minima.  Texts with equal sets form one class at once.  The signatures
of the classes are sorted in 32 orders, each starting at another minimum;
classes that stand near each other and share their first four minima are
candidates.  Where many classes share such a prefix, the sort has put those
with the longest common prefix side by side, so the depth at which partners
are taken adapts to how crowded the region is.  Candidates are confirmed on
their full shingle sets, and confirmed links are joined to components.  The
first few orders join most copies of a large group; the others compare only
classes that are still in different components, and in crowded regions only
the likeliest partner of each component.
Crowded regions that still hold several components are then searched exactly,
by the rarest shingles of each set, so that no link is lost there.

No region is gathered in one task: the orders are range-partitioned, and a
task holds a window of the sorted rows.  Candidates grow linearly with the
rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.components import connected_components
from meterline.llm.store import materialize, shuffled_join
from meterline.llm.text import mix, shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

MINIMA = 128
DEPTH = 4
ORDERS = MINIMA // DEPTH
# Orders that are searched together; each search looks only for links between components.
SEARCHES = (range(4), range(4, ORDERS))
# Rows of a sorted order that a row is compared with, on either side.
WINDOW = 32
# Partners a row keeps on either side where its region is longer than the window.
CROWDED_PARTNERS = 1
# Agreeing minima below which two signatures are not worth an exact check: 4.5
# standard deviations under what a similarity of 0.75 gives.
MIN_AGREEING = 74
# Ratio between the bounds of a band of set sizes.
SIZE_BAND = 1.05
# Shingles are counted in this many slots, as a power of two, to order them.
SLOT_BITS = 22
# Bits of the map that tells which documents' sets the exact check needs (2 MB).
MAP_BITS = 1 << 24

_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = np.random.default_rng(6).integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def _signature(shingles: np.ndarray) -> bytes:
    """128 minima of the set under different hash functions, 16 bits of each."""
    low = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    folded = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    for at in range(0, len(folded), 2048):
        part = folded[None, at : at + 2048] * _MULTIPLIERS[:, None] + _OFFSETS[:, None]
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x85EBCA6B)
        np.minimum(low, part.min(axis=1), out=low)
    return mix(low.astype(np.uint64)).astype(">u2").tobytes()


def _class_key(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets only."""
    return np.array([mix(shingles, 1).sum(), mix(shingles, 2).sum()], dtype=np.uint64).tobytes()


def _texts_with_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingles of every text of the batch."""
    for first, end, data, offsets in text_blocks(batch.column("text")):
        words, at = word_hashes(data, offsets)
        shingles, at = shingle_hashes(words, at, SHINGLE_WORDS)
        for i in range(end - first):
            yield first + i, np.unique(shingles[at[i] : at[i + 1]])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for _, shingles in _texts_with_sets(batch):
            sizes.append(len(shingles))
            keys.append(_class_key(shingles) if len(shingles) else None)
            signatures.append(_signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "node", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among the rows of one sorted run of (tree, minima, node, root, crowded)."""
    held_rows, held_trees, held_nodes = np.zeros((0, MINIMA), np.uint16), np.zeros(0, np.int32), np.zeros((0, 2), object)
    held_crowded = np.zeros(0, dtype=bool)
    for batch in batches:
        fresh = len(batch)
        if not fresh:
            continue
        rows = np.frombuffer(b"".join(batch.column("minima").to_pylist()), dtype=np.uint16).reshape(fresh, MINIMA)
        rows = np.concatenate([held_rows, rows])
        trees = np.concatenate([held_trees, batch.column("tree").to_numpy()])
        named = np.array([batch.column("node").to_pylist(), batch.column("root").to_pylist()], dtype=object).T
        named = np.concatenate([held_nodes, named])
        nodes, roots = named.T
        n, old = len(rows), len(held_rows)
        prefix = np.ascontiguousarray(rows[:, :DEPTH]).view(np.uint64)[:, 0]

        def same_region(step: int) -> np.ndarray:
            return (prefix[step:] == prefix[:-step]) & (trees[step:] == trees[:-step])

        crowded = np.concatenate([held_crowded, batch.column("crowded").to_numpy(zero_copy_only=False)])
        left, right, agreeing = [], [], []
        for step in range(1, min(WINDOW, n - 1) + 1):
            at = np.flatnonzero(same_region(step))
            at = at[at + step >= old]
            if not len(at):
                break
            equal = (rows[at] == rows[at + step]).sum(axis=1)
            good = equal >= MIN_AGREEING
            good[good] = roots[at[good]] != roots[at[good] + step]
            left.append(at[good])
            right.append(at[good] + step)
            agreeing.append(equal[good])
        if left:
            i, j, equal = np.concatenate(left), np.concatenate(right), np.concatenate(agreeing)
            keep = ~crowded[i]
            for side in (i, j):
                order = np.lexsort((-equal, side))
                own = side[order]
                place = np.arange(len(own)) - np.searchsorted(own, own)
                keep[order[place < CROWDED_PARTNERS]] = True
            i, j, equal = i[keep], j[keep], equal[keep]
            i, j = np.where(nodes[i] > nodes[j], (j, i), (i, j))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(of, pa.binary()) for of in (nodes[i], nodes[j], roots[i], roots[j])), pa.array(equal.astype(np.int32)), pa.array(crowded[i])],
                ["a", "b", "root_a", "root_b", "agreeing", "crowded"])
        held_rows, held_trees, held_nodes = rows[-WINDOW:], trees[-WINDOW:], named[-WINDOW:]
        held_crowded = crowded[-WINDOW:]


def _placed(classes: DataFrame, orders: range) -> DataFrame:
    """(node, root, tree, prefix): the first minima of every class in some orders."""
    starts = F.sequence(F.lit(orders.start), F.lit(orders.stop - 1))
    prefix = F.expr(f"substring(signature, {2 * DEPTH} * tree + 1, {2 * DEPTH})")
    return classes.select("node", "root", "signature", F.explode(starts).alias("tree")).select("node", "root", "tree", prefix.alias("prefix"))


def _regions(placed: DataFrame) -> DataFrame:
    """(tree, prefix, count) of the first minima that classes of several components share."""
    return (placed.groupBy("tree", "prefix").agg(F.count("*").alias("count"), F.min("root").alias("low"), F.max("root").alias("high"))
            .where("low <> high").select("tree", "prefix", "count"))


def _candidates(classes: DataFrame, placed: DataFrame, regions: DataFrame, likeliest: bool) -> DataFrame:
    """Pairs (a, b) of classes that are neighbours in some order and
    in different components.

    Classes outside the regions are left out before the signatures are
    sorted, so unique texts cost a few bytes each.  A region within the window is
    dealt as a whole, so that all its classes meet; longer ones can be split anywhere.
    If ``likeliest``, a component keeps one partner from all longer regions.
    """
    place = F.struct("tree", (F.col("count") > WINDOW).alias("crowded"))
    places = shuffled_join(placed, regions, ["tree", "prefix"]).groupBy("node").agg(F.collect_list(place).alias("places"))
    turned = F.expr(f"concat(substring(signature, {2 * DEPTH} * tree + 1), substring(signature, 1, {2 * DEPTH} * tree))")
    rows = (shuffled_join(classes, places, "node").select("node", "root", "signature", F.inline("places"))
            .select("tree", turned.alias("minima"), "node", "root", "crowded"))
    dealt = rows.repartitionByRange("tree", F.expr(f"if(crowded, minima, substring(minima, 1, {2 * DEPTH}))"), F.expr("if(crowded, node, null)"))
    found = (dealt.sortWithinPartitions("tree", "minima", "node")
             .mapInArrow(_neighbours, "a binary, b binary, root_a binary, root_b binary, agreeing int, crowded boolean"))
    if not likeliest:
        return found.select("a", "b").distinct()
    rivals = F.when(F.col("crowded"), F.array("root_a", "root_b")).otherwise(F.array(F.concat("a", "b")))
    best = found.select("a", "b", "agreeing", F.explode(rivals).alias("rival")).groupBy("rival").agg(F.max(F.struct("agreeing", "a", "b")).alias("best"))
    return best.select("best.a", "best.b").distinct()


def _membership(ids: DataFrame) -> np.ndarray:
    """A map of ``MAP_BITS`` bits with the bit of every id set; its size is fixed."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS)) + 1
    rows = (ids.select(bit.alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect())
    bits = np.zeros(MAP_BITS // 8 + 4096, dtype=np.uint8)
    for row in rows:
        bits[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) for the given nodes, read again from their documents."""
    bits = docs.sparkSession.sparkContext.broadcast(_membership(nodes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("bit").to_numpy()
            wanted = (bits.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1
            batch = batch.filter(pa.array(wanted.astype(bool)))
            keys, sets = [], []
            for _, shingles in _texts_with_sets(batch):
                if len(shingles):
                    keys.append(_class_key(shingles))
                    sets.append(shingles.view(np.int64))
            ends = np.cumsum([0, *map(len, sets)])
            for first in range(0, len(keys), 500):
                part = sets[first : first + 500]
                values = pa.array(np.concatenate(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first : first + 500], pa.binary()),
                     pa.ListArray.from_arrays(pa.array((ends[first : first + len(part) + 1] - ends[first]).astype(np.int32)), values)],
                    ["node", "shingles"])

    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS)).alias("bit")
    sets = docs.select(bit, "text").mapInArrow(read, "node binary, shingles array<bigint>")
    return shuffled_join(sets, nodes.select("node"), "node", "left_semi")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (shuffled_join(shuffled_join(pairs.select("a", "b"), left, "a"), right, "b")
            .withColumn("both", both)
            .where(100 * F.col("both") >= MIN_SIMILARITY_PERCENT * (F.size("of_a") + F.size("of_b") - F.col("both")))
            .select("a", "b"))


def _sets_of(docs: DataFrame, nodes: DataFrame, owners: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(node, shingles) of some classes, each read from its owner, and of all ``known`` ones."""
    wanted = nodes.select("node").distinct()
    if known is not None:
        wanted = shuffled_join(wanted, known, "node", "left_anti")
    ends = materialize(shuffled_join(wanted, owners, "node"), "set-owners")
    if known is not None and ends.isEmpty():
        return known
    found = materialize(_shingle_sets(docs, ends).dropDuplicates(["node"]), "shingle-sets")
    return found if known is None else known.unionByName(found)


def _with_roots(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (a, b) with root_a and root_b."""
    of = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    return shuffled_join(shuffled_join(pairs, of("a"), "a"), of("b"), "b")


def _join_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after its components are joined by more links."""
    links = materialize(links, "links")
    if links.isEmpty():
        return roots
    moved = connected_components(_with_roots(links, roots).select("root_a", "root_b"))
    moved = moved.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return materialize(shuffled_join(roots, moved, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")


def _open_classes(classes: DataFrame, regions: DataFrame) -> DataFrame:
    """(node, root) of the classes in those of the ``regions`` that still hold several components."""
    inside = shuffled_join(_placed(classes, range(ORDERS)), regions.distinct(), ["tree", "prefix"])
    return shuffled_join(inside, _regions(inside), ["tree", "prefix"], "left_semi").select("node", "root").distinct()


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _set_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about a million shingles: the rows, their shingles and offsets."""
    for batch in batches:
        ends = np.concatenate(([0], np.cumsum(batch.column("shingles").value_lengths().to_numpy())))
        first = 0
        while first < len(batch):
            end = max(first + 1, int(np.searchsorted(ends, ends[first] + (1 << 20), side="right")) - 1)
            part = batch.slice(first, end - first)
            yield part, part.column("shingles").flatten().to_numpy(), ends[first : end + 1] - ends[first]
            first = end


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot of a block: shingles in it, and the least and greatest root they stand under."""
    for rows, shingles, offsets in _set_blocks(batches):
        roots, codes = np.unique(np.array(rows.column("root").to_pylist(), dtype=object), return_inverse=True)
        slots, codes = _slots(shingles), np.repeat(codes, np.diff(offsets))
        order = np.lexsort((codes, slots))
        slots, codes = slots[order], codes[order]
        first = np.flatnonzero(np.diff(slots, prepend=-1))
        last = np.append(first[1:], len(slots)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots[first]), pa.array(last - first + 1), pa.array(roots[codes[first]], pa.binary()), pa.array(roots[codes[last]], pa.binary())],
            ["slot", "frequency", "low", "high"])


def _slot_frequencies(rooted: DataFrame) -> np.ndarray:
    """Shingles in each of the ``2 ** SLOT_BITS`` slots (16 MB), 0 where all of
    them stand in one component."""
    counted = (rooted.mapInArrow(_count_slots, "slot bigint, frequency bigint, low binary, high binary").groupBy("slot")
               .agg(F.sum("frequency").alias("frequency"), F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high")
               .select(F.col("slot").cast("int"), F.least("frequency", F.lit((1 << 31) - 1)).cast("int").alias("frequency")).toArrow())
    frequencies = np.zeros(1 << SLOT_BITS, dtype=np.int32)
    frequencies[counted["slot"].to_numpy()] = counted["frequency"].to_numpy()
    return frequencies


def _early_shingles(rooted: DataFrame) -> DataFrame:
    """(node, root, n, shingle, left): of each set of n shingles the first ones in
    an order that all sets share, with the number of shared ones from there on.

    Shingles found within one component only are passed over, the others stand
    by rising frequency of their slot.  Listed are those that leave enough
    shingles for a similar set to begin its overlap there.
    """
    frequencies = rooted.sparkSession.sparkContext.broadcast(_slot_frequencies(rooted))

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingles, offsets in _set_blocks(batches):
            frequency = frequencies.value[_slots(shingles)]
            owners, sizes, found, left = [], [], [], []
            for i in range(len(rows)):
                own, rank = shingles[offsets[i] : offsets[i + 1]], frequency[offsets[i] : offsets[i + 1]]
                own, rank, n = own[rank > 0], rank[rank > 0], len(own)
                places = len(own) + 1 + (-MIN_SIMILARITY_PERCENT * n) // 100
                if places > 0:
                    found.append(own[np.lexsort((own, rank))[:places]])
                    left.append(len(own) - np.arange(len(found[-1])))
                    owners.append(np.full(len(found[-1]), i))
                    sizes.append(np.full(len(found[-1]), n))
            if found:
                at = pa.array(np.concatenate(owners))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node").take(at), rows.column("root").take(at), pa.array(np.concatenate(sizes)),
                     pa.array(np.concatenate(found)), pa.array(np.concatenate(left))], ["node", "root", "n", "shingle", "left"])

    return rooted.mapInArrow(early, "node binary, root binary, n bigint, shingle bigint, left bigint")


def _pairs_across(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """All pairs (a, b) of classes in different components that can be similar
    enough, and few others.

    Similar sets of two components share a shingle early in their common
    order, and what follows it in either set must be long enough for the
    overlap that the similarity calls for.
    """
    # Similar sets of n and m shingles overlap in at least s / (100 + s) of n + m, and m is at least s % of n.
    share = MIN_SIMILARITY_PERCENT
    early = _early_shingles(materialize(shuffled_join(sets, roots, "node").select("node", "root", "shingles"), "rooted-sets"))
    early = materialize(early, "early-shingles")

    # The smaller set stands in the band of its size, the larger one in those
    # of the sizes that its remaining shingles still allow.
    band = lambda size: F.floor(F.log(size) / F.log(F.lit(SIZE_BAND))).cast("int")
    least = F.ceil(F.col("n") * share / 100)
    most = F.least("n", F.floor(F.col("left") * (100 + share) / share) - F.col("n"))
    smaller = early.where((100 + share) * F.col("left") >= 2 * share * F.col("n")).withColumn("band", band(F.col("n")))
    larger = early.where(least <= most).withColumn("band", F.explode(F.sequence(band(least), band(most))))
    side = lambda rows, name: rows.select("shingle", "band", *[F.col(c).alias(f"{c}_{name}") for c in ("root", "node", "n", "left")])
    smaller, larger = side(smaller, "a"), side(larger, "b")
    # Components are paired before their members, so that none is compared with itself.
    across = shuffled_join(smaller.select("shingle", "band", "root_a").distinct(),
                           larger.select("shingle", "band", "root_b").distinct(), ["shingle", "band"]).where("root_a <> root_b")
    return (shuffled_join(shuffled_join(across, smaller, ["shingle", "band", "root_a"]), larger, ["shingle", "band", "root_b"])
            .where((F.col("n_a") <= F.col("n_b")) & ((100 + share) * F.least("left_a", "left_b") >= share * (F.col("n_a") + F.col("n_b"))))
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct())


def _components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` as (doc_id, text_key, n_shingles, node), and the root of each node's component."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = materialize(docs.mapInArrow(_sign, "doc_id bigint, text_key bigint, n_shingles bigint, node binary, signature binary"), "signatures")
    classes = (signed.where("node is not null").groupBy("node")
               .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))
    classes = materialize(classes, "classes")
    owners = classes.select("node", "doc_id")
    roots = owners.select("node", F.col("node").alias("root"))
    doubtful, sets = [], None
    for orders in SEARCHES:
        rooted = shuffled_join(classes, roots, "node")
        placed = _placed(rooted, orders)
        regions = materialize(_regions(placed), "regions")
        doubtful.append(regions.where(F.col("count") > WINDOW).select("tree", "prefix"))
        pairs = materialize(_candidates(rooted, placed, regions, likeliest=orders.start > 0), "candidates")
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
        sets = _sets_of(docs, ends, owners, sets)
        roots = _join_roots(roots, _similar(pairs, sets))

    unsettled = materialize(_open_classes(shuffled_join(classes, roots, "node"), reduce(DataFrame.unionByName, doubtful)), "unsettled")
    if not unsettled.isEmpty():
        sets = _sets_of(docs, unsettled, owners, sets)
        roots = _join_roots(roots, _similar(_pairs_across(sets, unsettled), sets))
    return signed.drop("signature"), roots


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id, kept.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; component_id is the smallest doc_id that
    links reach, and ``kept`` marks the document that bears it.  Null, empty
    and blank texts have no shingles and are linked with nothing.  Repeated
    rows are returned as often as they occur.  A row with a null doc_id takes
    part; its component has a null id only if no member has one.
    """
    signed, roots = _components(docs)
    rooted = shuffled_join(signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), roots, "node")
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = shuffled_join(rooted, smallest, "root").select("node", "component_id")
    result = shuffled_join(signed.select("doc_id", "n_shingles", "node"), component, "node", "left")
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component_id.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with the
    smallest doc_id, null ids last, and then by a hash of the text.

    Different texts that bear the same id are told apart.  Texts without words all
    stay, but of rows that repeat both id and text, one does.
    """
    signed, roots = _components(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    linked = shuffled_join(signed, roots, "node").groupBy("root").agg(F.min(row).alias("row"))
    kept = linked.select("row.doc_id", "row.text_key").union(signed.where("node is null").select("doc_id", "text_key")).distinct()
    # As one value, so that null ids are equal and the texts are shuffled once for both steps.
    kept = kept.select(F.struct("doc_id", "text_key").alias("_row"))
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    return shuffled_join(rows, kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*[F.col(f"`{c}`") for c in docs.columns])
