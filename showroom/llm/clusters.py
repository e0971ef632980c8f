"""Groups of similar texts: what the ways to find near-duplicates have in common.

Each way deals texts into buckets so that any two similar ones share a bucket,
and gives every text a small sketch. Here, rows of a bucket whose sketches don't
rule a link out are joined into clusters, and each cluster's full shingle sets
are compared. No pair of rows ever leaves a task; what does is one leader per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.llm.components import components
from showroom.llm.shingles import mix, shingled
from showroom.session import stage

BUCKET_ROWS = 1024
CLUSTER_SHINGLES = 1_000_000
BROADCAST_IDS = 1_000_000
#: Tells which of some rows may link with one: (their sketches, its sketch, their sizes, its size).
Test = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Two longs that together name each set; 0, 0 for an empty one."""
    keys = [[np.sum(mix(s + np.uint64(k)), dtype=np.uint64) for k in (1, 2)] for s in sets]
    return np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)


def distinct_sets(texts: DataFrame) -> DataFrame:
    """One row for each set of ``texts (doc_id, n_shingles, k1, k2, sketch)``,
    numbered by ``row``; texts without words are left out."""
    rows = (texts.filter("n_shingles > 0").groupBy("k1", "k2", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")))
    return stage(rows.withColumn("row", F.monotonically_increasing_id()), "distinct-sets")


def connect_in_buckets(members: DataFrame, kind: type, test: Test) -> DataFrame:
    """Edges ``(a, b)`` that connect the rows of each bucket which ``test`` lets
    pass. ``members (bucket, row, n_shingles, sketch)``, sketches being arrays of ``kind``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), kind).reshape(batch.num_rows, -1)
            rows = (*(batch.column(c).to_numpy() for c in ("bucket", "row", "n_shingles")), sketches)
            if held:
                rows = tuple(np.concatenate(x) for x in zip(held, rows))
            starts = np.append(np.flatnonzero(np.append(True, np.diff(rows[0]) != 0)), len(rows[0]))
            yield joined(rows, starts[:-1])  # the last bucket may go on in the next batch
            held = tuple(x[starts[-2]:] for x in rows)
        if held:
            yield joined(held, np.array([0, len(held[0])]))

    def joined(rows: tuple, starts: np.ndarray) -> pa.RecordBatch:
        _, row, sizes, sketches = rows
        counts, first = np.diff(starts), starts[:-1]
        two = first[counts == 2]
        alike = two[test(sketches[two], sketches[two + 1], sizes[two], sizes[two + 1])]
        a, b = [row[alike]], [row[alike + 1]]
        for start, count in zip(first[counts > 2].tolist(), counts[counts > 2].tolist()):
            own, size, label = sketches[start:start + count], sizes[start:start + count], np.arange(count)
            for i in range(count - 1):
                others = i + 1 + np.flatnonzero(label[i + 1:] != label[i])
                alike = others[test(own[others], own[i], size[others], size[i])]
                if len(alike):
                    label[np.isin(label, label[alike])] = label[i]
            moved = np.flatnonzero(label != np.arange(count))
            a.append(row[start + moved])
            b.append(row[start + label[moved]])
        return pa.record_batch({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return (members.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "row", "n_shingles", "sketch")
            .mapInArrow(compare, "a long, b long"))


def clusters(dealt: DataFrame, tests: list[tuple[DataFrame, Test]], kind: type, bucket_rows: int) -> DataFrame:
    """``(row, cluster)`` for rows that may link with others. ``dealt (bucket,
    row)`` has the buckets. Each of ``tests`` comes with the rows it is for,
    ``(row, n_shingles, sketch)``. A bucket of more than ``bucket_rows`` rows, too
    large for one task, becomes a cluster unseen."""
    buckets = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("low")).filter("n > 1")
    met = stage(dealt.join(buckets, "bucket"), "buckets")
    edges = met.filter((F.col("n") > bucket_rows) & (F.col("row") != F.col("low"))).select(F.col("row").alias("a"), F.col("low").alias("b"))
    small = met.filter(F.col("n") <= bucket_rows).select("bucket", "row")
    for rows, test in tests:
        edges = edges.unionByName(connect_in_buckets(small.join(rows, "row"), kind, test))
    return components(edges).select(F.col("node").alias("row"), F.col("component").alias("cluster"))


def join_similar(sets: list[np.ndarray], percent: int, visitors: int = 0, label: np.ndarray | None = None) -> np.ndarray:
    """A group for each set, so that linked ones share it: the place of one of its members.

    This is the product of the sparse matrix of sets by shingles with its own
    transpose, a row at a time: common shingles are added up for all other rows of
    fitting size that aren't in the row's group yet, and overlaps below the bound
    of both sizes are dropped.
    With ``visitors``, only pairs with one of the first so many sets are compared.
    ``label`` holds groups found before.
    """
    sizes = np.array([len(s) for s in sets])
    names, columns = np.unique(np.concatenate(sets), return_inverse=True)
    columns = np.split(columns, np.cumsum(sizes)[:-1])
    held = np.zeros(len(names), np.int64)
    label = np.arange(len(sets)) if label is None else label.copy()
    for i in range(visitors or len(sets) - 1):
        near = (100 * np.minimum(sizes[i + 1:], sizes[i]) >= percent * np.maximum(sizes[i + 1:], sizes[i]))
        others = i + 1 + np.flatnonzero(near & (label[i + 1:] != label[i]))
        if not len(others):
            continue
        held[columns[i]] = 1
        flat = np.concatenate([columns[j] for j in others])
        ends = np.cumsum(sizes[others])
        overlap = np.add.reduceat(held[flat], ends - sizes[others])
        held[columns[i]] = 0
        linked = (100 + percent) * overlap >= percent * (sizes[i] + sizes[others])
        label[np.isin(label, label[others[linked]])] = label[i]
    return label


def group_clusters(members: DataFrame, percent: int, most: int = CLUSTER_SHINGLES) -> DataFrame:
    """Edges ``(a, b)`` that connect linked rows of the same cluster, from
    ``members (cluster, row, shingles)``.

    About ``most`` shingles are compared in one task. Larger clusters are cut into
    blocks: groups form within blocks first, and only rows outside the cluster's
    main group then visit the other blocks.
    """

    def unpack(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        row, first = np.unique(table.column("row").to_numpy(), return_index=True)
        column = table.column("shingles")
        return row, [np.frombuffer(column[int(i)].as_py(), np.uint64) for i in first]

    def leaders(table: pa.Table) -> pa.Table:
        row, sets = unpack(table)
        label = join_similar(sets, percent)
        return pa.table({"a": row, "b": row[label]})

    def visit(table: pa.Table) -> pa.Table:
        guest = table.column("guest").to_numpy(zero_copy_only=False).astype(bool)
        row, group, sets = [], [], []
        for part in (table.filter(pa.array(guest)), table.filter(pa.array(~guest))):
            names, first = np.unique(part.column("row").to_numpy(), return_index=True)
            row.append(names)
            group.append(part.column("leader").to_numpy()[first])
            sets += [np.frombuffer(part.column("shingles")[int(i)].as_py(), np.uint64) for i in first]
        if not len(row[0]) or not len(row[1]):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        names, before = np.unique(np.concatenate(group), return_inverse=True)
        after = join_similar(sets, percent, len(row[0]), before)
        pairs = np.unique(np.stack([before, after]), axis=1)
        return pa.table({"a": names[pairs[0]], "b": names[pairs[1]]})

    weights = members.groupBy("cluster").agg(F.sum(F.length("shingles") / 8).alias("weight"))
    weights = stage(weights.withColumn("blocks", F.ceil(F.col("weight") / most).cast("int")), "clusters")
    sized = members.join(weights.select("cluster", "blocks"), "cluster")
    if not weights.filter("blocks > 1").limit(1).count():
        return sized.select("cluster", "row", "shingles").groupBy("cluster").applyInArrow(leaders, "a long, b long")

    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    sized = stage(sized.withColumn("block", block), "blocks")
    links = stage(sized.select("cluster", "block", "row", "shingles").groupBy("cluster", "block")
                  .applyInArrow(leaders, "a long, b long"), "block-groups")
    # Leaders of the largest group of each block are compared with each other.
    large = sized.filter("blocks > 1").join(links.select(F.col("a").alias("row"), F.col("b").alias("leader")), "row")
    counted = large.groupBy("cluster", "block", "leader").count()
    heads = counted.groupBy("cluster", "block").agg(F.max_by("leader", F.struct("count", "leader")).alias("row"))
    heads = sized.select("row", "shingles").join(heads, "row").select("cluster", "row", "shingles")
    links = stage(links.unionByName(heads.groupBy("cluster").applyInArrow(leaders, "a long, b long")), "head-groups")
    # Rows outside the cluster's main group visit the blocks of all others.
    group = components(links.filter("a != b"))
    placed = stage(sized.filter("blocks > 1").join(group.withColumnRenamed("node", "row"), "row", "left")
                   .withColumn("leader", F.coalesce("component", "row")).drop("component"), "placed")
    main = (placed.groupBy("cluster", "leader").count().groupBy("cluster")
            .agg(F.max_by("leader", F.struct("count", "leader")).alias("main")))
    guests = placed.join(main, "cluster").filter("leader != main")
    rooms = guests.groupBy("cluster").agg(F.ceil(F.sum(F.length("shingles") / 8) / most).cast("int").alias("rooms"))
    shape = "cluster", "room", "block", "row", "leader", "shingles", "guest"
    hosts = placed.join(rooms, "cluster").select("*", F.explode(F.sequence(F.lit(0), F.col("rooms") - 1)).alias("room"))
    guests = (guests.join(rooms, "cluster").withColumn("room", F.pmod(F.xxhash64("row", F.lit(1)), F.col("rooms")).cast("int"))
              .drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    both = (hosts.withColumn("guest", F.lit(False)).select(*shape).unionByName(guests.withColumn("guest", F.lit(True)).select(*shape)))
    met = both.groupBy("cluster", "room", "block").applyInArrow(visit, "a long, b long")
    return links.unionByName(met)


def shingle_sets_of(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows (k1, k2, doc_id, ...)`` with the shingle sets that their keys name."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in shingled(batches):
            keys = set_keys(sets)
            yield pa.record_batch({"k1": pa.array(keys[:, 0]), "k2": pa.array(keys[:, 1]),
                                   "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    needed = rows.select(F.col("doc_id").alias("_id")).distinct()
    if rows.count() <= BROADCAST_IDS:  # spares a shuffle of all texts
        needed = F.broadcast(needed)
    texts = documents.select("doc_id", "text").join(needed, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return rows.drop("doc_id").join(texts.mapInArrow(pack, "k1 long, k2 long, shingles binary"), ["k1", "k2"])


def clustered_sets(documents: DataFrame, rows: DataFrame, clustered: DataFrame) -> DataFrame:
    """``(cluster, row, shingles)`` of the rows in ``clustered (row, cluster)``."""
    named = stage(rows.select("row", "k1", "k2", "doc_id").join(clustered, "row"), "clustered")
    return stage(shingle_sets_of(documents, named).select("cluster", "row", "shingles"), "sets")


def group_texts(texts: DataFrame, rows: DataFrame, sets: DataFrame, percent: int, most: int = CLUSTER_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every text, the component being
    the smallest ``doc_id`` that links lead to, the text's own included. Texts
    link when ``percent`` of their shingles in union are common, which is
    looked for within the clusters of ``sets (cluster, row, shingles)``."""
    links = group_clusters(sets, percent, most)
    groups = components(links.filter("a != b")).select(F.col("node").alias("row"), F.col("component").alias("group"))

    placed = stage(rows.drop("sketch").join(groups, "row", "left").withColumn("group", F.coalesce("group", "row")), "groups")
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(least, "group").select("k1", "k2", "component_id")
    linked = texts.select("doc_id", "n_shingles", "k1", "k2").join(found, ["k1", "k2"], "left")
    return linked.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
