"""Removing long repeated passages, byte by byte.

A byte goes when it lies in a 50-byte string that also starts in a document
with a smaller id. Strings are compared exactly, through suffix arrays of
those parts of the corpus where repeats can be:

1. Every 50-byte string is named by the smallest hash among its 16-byte parts.
   Equal strings have equal names, wherever they stand, and neighbouring
   strings mostly share one, so a text has about one name per 18 bytes.
2. Names found in one text only are dropped; most of the corpus ends here.
3. The strings of all other names are dealt out by name. Each block sorts its
   suffixes and widens intervals of equal beginnings in front: neighbours share
   twice as many bytes if the suffixes that begin after the shared ones are
   neighbours of that kind too. Common prefixes thus appear by increasing length,
   and the search stops at 50.
4. A passage that very many texts hold has very common names, and around its
   edges the strings differ from text to text. Names above a bound are
   therefore not given to a block. Their 50-byte strings are dealt out one by
   one, each by its own bytes, and the smallest id of each is looked up.

Documents with equal texts enter once, with their smallest id; the others are
repeats as a whole. So no block grows with the number of texts that share a passage.

Cases: null texts are empty; texts under 50 bytes stay whole; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showroom.llm.common import BROADCAST_IDS, among, packed, pieces, unpacked, utf8
from showroom.llm.shingles import mix
from showroom.session import stage

LEAST = 50
PART = 16
NAMES_PER_BLOCK = 1_000_000
BYTES_PER_BLOCK = 4_000_000
MOST_RUNS = 20_000  # of one name in a block, of up to 84 bytes each
BROADCAST_STRINGS = 200_000
STRINGS_PER_BATCH = 100_000
BYTES_PER_PARCEL = 16 << 20
BYTES_PER_BUNDLE = 32 << 20  # of texts
BYTES_PER_STEP = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)  # bits for a place within a step
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _least_parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings whose least part is the same one: first and last start
    of each, and where that part is. Of equal parts in a string the first counts."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    least = words[:-8] * _FACTOR
    least += words[8:]
    least ^= least >> np.uint64(32)
    least *= _FACTOR
    least &= ~_PLACE
    least |= np.arange(len(least), dtype=np.uint64)
    span, size = LEAST - PART + 1, 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return start, np.append(start[1:], len(least)) - 1, (least[start] & _PLACE).astype(np.int64)


def named_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings with one name: ``(text, first start, last start, name)``."""
    if len(data) < LEAST:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    found = [[x + at for x in _least_parts(data[at:at + BYTES_PER_STEP + LEAST - 1])]
             for at in range(0, len(data) - LEAST + 1, BYTES_PER_STEP)]
    first, last, part = map(np.concatenate, zip(*found))
    # Runs are shorter than a string, so each has strings of one text at most.
    text = np.searchsorted(offsets, first, side="right") - 1
    text = np.where(first + LEAST <= offsets[text + 1], text, np.searchsorted(offsets, last, side="right") - 1)
    first, last = np.maximum(first, offsets[text]), np.minimum(last, offsets[text + 1] - LEAST)
    inside = first <= last
    text, first, last, part = text[inside], first[inside], last[inside], part[inside]

    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    name = mix(words[part] * _FACTOR + words[part + 8])
    fresh = np.ones(len(name), bool)
    fresh[1:] = (name[1:] != name[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(fresh)
    end = np.append(start[1:], len(name))[:len(start)] - 1
    return text[start], first[start], last[end], name[start]


def _order(key: np.ndarray, bits: int) -> np.ndarray:
    """Positions by ascending key of so many bits. Where there is room, the position
    is sorted along with its key, which is several times faster."""
    own = len(key).bit_length()
    if bits + own > 64:
        return np.argsort(key)
    return (np.sort(key << np.uint64(own) | np.arange(len(key), dtype=np.uint64)) & np.uint64((1 << own) - 1)).astype(np.int64)


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Positions ordered by their next 50 bytes, from ranks by 5, 10, 20 and 40 bytes."""
    padded = np.concatenate([data, np.zeros(5, np.uint8)])
    key, bits, half = np.zeros(len(data), np.uint64), 40, (len(data) + 1).bit_length()
    for i in range(5):
        key = key << np.uint64(8) | padded[i:i + len(data)]
    for further in (5, 10, 20, LEAST - 40, None):
        order = _order(key, bits)
        if further is None:
            return order
        ordered = key[order]
        rank = np.zeros(len(data) + further, np.uint64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        key, bits = rank[:len(data)] << np.uint64(half) | rank[further:], 2 * half


def common_groups(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and for each the number of its group of equal
    50-byte beginnings."""
    order = suffix_order(data)
    split = np.ones(len(data), bool)
    split[1:] = data[order[1:]] != data[order[:-1]]
    group = np.arange(-LEAST - len(data), 0)  # past the end of the data nothing is alike
    size = 1
    while size < LEAST:
        step = min(size, LEAST - size)
        group[order] = np.cumsum(split)
        alike = np.flatnonzero(~split)
        split[alike[group[order[alike] + step] != group[order[alike - 1] + step]]] = True
        size += step
    return order, np.cumsum(split)


def shared_names(documents: DataFrame, blocks: int, most_runs: int = MOST_RUNS, bundles: int = 1) -> DataFrame:
    """``(text_key, names)``: names that a text has in common with another text.
    Rows without a key list the names of more than ``most_runs`` runs.

    Names are told apart by their lower 32 bits within a block. Two that agree
    there only cost a comparison, since strings are compared later. A text's names
    come from many blocks; they travel in ``bundles`` of texts, not one by one.
    """

    def list_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                text, first, last, name = named_runs(*utf8(part.column("text")))
                if not len(name):
                    continue
                times = 1 + (last - first) // LEAST  # periodic text has long runs
                text, name = np.repeat(text, times), np.repeat(name, times)
                block = (name >> np.uint64(32)) % np.uint64(blocks)
                order = np.argsort(block, kind="stable")
                block, text, name = block[order], text[order], name[order].astype(np.uint32)
                # Within a block, one key and one count stand for all names of a text.
                first = np.flatnonzero((np.diff(block, prepend=block[0]) != 0) | (np.diff(text, prepend=-1) != 0))
                keys = part.column("text_key").to_numpy()[text[first]]
                counts = np.diff(np.append(first, len(name))).astype(np.uint32)
                numbers, starts = np.unique(block, return_index=True)
                ends, cuts = np.append(starts[1:], len(name)), np.searchsorted(first, np.append(starts, len(name)))
                yield pa.record_batch({"block": pa.array(numbers.astype(np.int32)), **{
                    column: pa.array([values[i:j].tobytes() for i, j in zip(lows, highs)], pa.binary())
                    for column, values, lows, highs in (("names", name, starts, ends), ("texts", keys, cuts[:-1], cuts[1:]),
                                                        ("counts", counts, cuts[:-1], cuts[1:]))}})

    def meet(table: pa.Table) -> pa.Table:
        names, keys, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                               for c, t in (("names", np.uint32), ("texts", np.int64), ("counts", np.uint32)))
        keys, text = np.unique(keys, return_inverse=True)
        found = np.sort(names.astype(np.uint64) << np.uint64(32) | np.repeat(text, counts).astype(np.uint64))
        listed, runs = np.unique(found >> np.uint64(32), return_counts=True)
        common = listed[runs > most_runs].astype(np.uint32)
        found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        same = found[1:] >> np.uint64(32) == found[:-1] >> np.uint64(32)
        found = found[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        text, names = (found & np.uint64(0xFFFFFFFF)).astype(np.int64), (found >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(text, kind="stable")
        held, starts = np.unique(text[order], return_index=True)
        names, sizes, keys = names[order], np.diff(np.append(starts, len(order))), keys[held]
        bundle = keys % bundles
        rows = [(b, keys[bundle == b].tobytes(), sizes[bundle == b].tobytes(), names[np.repeat(bundle == b, sizes)].tobytes())
                for b in np.unique(bundle).tolist()]
        if len(common):
            rows.append((0, None, None, common.tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, (pa.int64(), *[pa.binary()] * 3))],
                        names=["bundle", "keys", "sizes", "names"])

    def unbundle(table: pa.Table) -> pa.Table:
        common = table.filter(pc.is_null(table.column("keys"))).column("names").to_pylist()
        table = table.filter(pc.is_valid(table.column("keys")))
        keys, sizes, names = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                              for c, t in (("keys", np.int64), ("sizes", np.int64), ("names", np.uint32)))
        held, text = np.unique(keys, return_inverse=True)
        text = np.repeat(text, sizes)
        names = names[np.argsort(text, kind="stable")]
        ends = np.cumsum(np.bincount(text, minlength=len(held))).tolist()
        parts = [names[a:b].tobytes() for a, b in zip([0, *ends], ends)]
        return pa.table({"text_key": pa.array([*held.tolist(), *[None] * len(common)], pa.int64()), "names": pa.array([*parts, *common], pa.binary())})

    texts = documents.select("text", F.xxhash64("text").alias("text_key"))
    return texts.mapInArrow(list_names, "block int, names binary, texts binary, counts binary").groupBy("block").applyInArrow(
        meet, "bundle long, keys binary, sizes binary, names binary").groupBy("bundle").applyInArrow(unbundle, "text_key long, names binary")


def dealt_strings(documents: DataFrame, blocks: int, common: np.ndarray) -> DataFrame:
    """``(block, doc_id, begin, strings)``: the runs of all shared names but the ``common`` ones."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            for part in pieces(batch):
                data, offsets = utf8(part.column("text"))
                text, first, last, name = named_runs(data, offsets)
                wanted = [np.frombuffer(b"".join(x), np.uint32) for x in part.column("names").to_pylist()]
                bounds = np.searchsorted(text, np.arange(len(offsets)))
                kept = np.concatenate([np.isin(name[a:b].astype(np.uint32), w) for a, b, w in zip(bounds[:-1], bounds[1:], wanted)])
                kept &= ~np.isin(name.astype(np.uint32), common)
                text, first, last, name = text[kept], first[kept], last[kept], name[kept]
                whole, ids = data.tobytes(), part.column("doc_id").to_numpy()[text]
                yield pa.record_batch({
                    "block": pa.array(((name >> np.uint64(8)) % np.uint64(blocks)).astype(np.int32)),
                    "doc_id": pa.array(ids), "begin": pa.array(first - offsets[text]),
                    "strings": pa.array([whole[a:b + LEAST] for a, b in zip(first.tolist(), last.tolist())], pa.binary())})

    return documents.mapInArrow(deal, "block int, doc_id long, begin long, strings binary")


def parcels(dealt: DataFrame) -> DataFrame:
    """Dealt strings with those for one block in one row, compressed together."""

    def parcel(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        table = table.take(pa.array(np.argsort(table.column("block").to_numpy(), kind="stable")))
        data, offsets = utf8(table.column("strings").cast(pa.large_binary()))
        block, starts = np.unique(table.column("block").to_numpy(), return_index=True)
        cuts, codec, whole = np.append(starts, len(table)).tolist(), pa.Codec("zstd"), memoryview(data)
        columns = {"doc_id": table.column("doc_id").to_numpy(), "begin": table.column("begin").to_numpy(), "size": np.diff(offsets)}
        return pa.record_batch({
            "block": pa.array(block), **{name: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                                         for name, values in columns.items()},
            "strings": pa.array([codec.compress(whole[offsets[a]:offsets[b]], asbytes=True) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= BYTES_PER_PARCEL:
                yield parcel(waiting)
                waiting, size = [], 0
        if size:
            yield parcel(waiting)

    return dealt.mapInArrow(gather, "block int, doc_id binary, begin binary, size binary, strings binary")


def opened(table: pa.Table) -> pa.Table:
    """``(doc_id, begin, strings)`` from parcels."""
    ids, begin, sizes = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("doc_id", "begin", "size"))
    codec = pa.Codec("zstd")
    data = b"".join(codec.decompress(strings, int(np.frombuffer(size, np.int64).sum()), asbytes=True)
                    for strings, size in zip(table.column("strings").to_pylist(), table.column("size").to_pylist()))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    strings = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.table({"doc_id": ids, "begin": begin, "strings": strings})


def common_spans(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """``(doc_id, begin, end)`` of repeated 50-byte strings with ``common`` names.
    The texts are read twice and had better not come from a shuffle."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                data, offsets = utf8(part.column("text"))
                text, first, last, name = named_runs(data, offsets)
                kept = np.isin(name.astype(np.uint32), common)
                text, first, count = text[kept], first[kept], (last - first + 1)[kept]
                start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                text, ids = np.repeat(text, count), part.column("doc_id").to_numpy()
                for i in range(0, len(start), STRINGS_PER_BATCH):
                    at, owner = start[i:i + STRINGS_PER_BATCH], text[i:i + STRINGS_PER_BATCH]
                    strings = np.lib.stride_tricks.sliding_window_view(data, LEAST)[at]
                    ends = np.arange(0, LEAST * len(at) + 1, LEAST, dtype=np.int32)
                    yield pa.record_batch({
                        "string": pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(strings.tobytes())]),
                        "doc_id": pa.array(ids[owner], pa.int64()), "begin": pa.array(at - offsets[owner], pa.int64())})

    strings = documents.select("doc_id", "text").mapInArrow(single, "string binary, doc_id long, begin long")
    repeated = strings.groupBy("string").agg(F.min("doc_id").alias("_least"), F.max("doc_id").alias("_most")).filter("_least < _most")
    repeated = stage(repeated.select("string", "_least"), "repeated-strings")
    if repeated.count() <= BROADCAST_STRINGS:  # spares a shuffle of all strings
        repeated = F.broadcast(repeated)
    return strings.join(repeated, "string").filter("doc_id > _least").select(
        "doc_id", "begin", (F.col("begin") + LEAST).alias("end"))


def holders(named: DataFrame, common: np.ndarray) -> DataFrame:
    """``(doc_id)`` of the texts among ``(doc_id, names)`` that have a common name."""

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [bool(np.isin(np.frombuffer(b"".join(x), np.uint32), common).any()) for x in batch.column("names").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id").filter(pa.array(held, pa.bool_()))})

    return named.select("doc_id", "names").mapInArrow(hold, named.select("doc_id").schema)


def repeated_spans(documents: DataFrame, blocks: int, common: np.ndarray) -> DataFrame:
    """``(doc_id, begin, end)`` of repeats under all but the ``common`` names, from
    ``(doc_id, text, names)`` of distinct texts."""

    def compare(table: pa.Table) -> pa.Table:
        table = opened(table)
        # A string that a smaller id holds unchanged is a repeat as a whole; the others are sorted.
        code = table.column("strings").combine_chunks().dictionary_encode().indices.to_numpy()
        ids, begin = table.column("doc_id").to_numpy(), table.column("begin").to_numpy()
        lowest = np.full(len(code), np.iinfo(np.int64).max)
        np.minimum.at(lowest, code, ids)
        copied = ids > lowest[code]
        length = pc.binary_length(table.column("strings")).to_numpy()
        copies = pa.table({"doc_id": ids[copied], "begin": begin[copied], "end": (begin + length)[copied]})
        table = table.filter(pa.array(~copied))
        data, offsets = utf8(table.column("strings"))
        order, group = common_groups(data)
        segment = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order]
        inside = order + LEAST <= offsets[segment + 1]
        order, group, segment = order[inside], group[inside], segment[inside]
        ids = table.column("doc_id").to_numpy()[segment]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))
        again = np.sort(order[ids > least])
        segment = np.searchsorted(offsets, again, side="right") - 1
        fresh = np.ones(len(again), bool)
        fresh[1:] = (np.diff(again) > 1) | (np.diff(segment) > 0)
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(again))[:len(first)] - 1
        base = table.column("begin").to_numpy()[segment] - offsets[segment]
        parts = pa.table({"doc_id": table.column("doc_id").to_numpy()[segment[first]],
                          "begin": (again + base)[first], "end": (again + base)[last] + LEAST})
        return pa.concat_tables([copies, parts])

    return parcels(dealt_strings(documents, blocks, common)).groupBy("block").applyInArrow(compare, "doc_id long, begin long, end long")


def remove_repeats(documents: DataFrame, most_runs: int = MOST_RUNS) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every
    document, ``kept`` being the bytes that stay."""
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length("text").cast("long").alias("n"))
    firsts = stage(keys.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")), "first-texts")
    size = firsts.agg(F.sum("n")).first()[0] or 0
    names = shared_names(documents, 1 + size // 18 // NAMES_PER_BLOCK, most_runs, 1 + size // BYTES_PER_BUNDLE)
    shared = stage(names.select("text_key", F.array("names").alias("names")).join(firsts, "text_key", "left"), "shared-names")
    common = shared.filter("text_key IS NULL").select(F.explode("names")).collect()
    common = np.unique(np.frombuffer(b"".join(row[0] for row in common), np.uint32))
    named = shared.filter("text_key IS NOT NULL").select("doc_id", "names")
    few = named.count() <= BROADCAST_IDS
    held = packed(among(documents, named) if few else documents).join(named, "doc_id")
    suspect = shared.agg(F.sum("n")).first()[0] or 0
    spans = repeated_spans(held, 1 + 4 * suspect // BYTES_PER_BLOCK, common)
    if len(common):
        holding = stage(holders(named, common), "holders-of-common-names")
        spans = spans.unionByName(common_spans(among(documents, holding), common))
    spans = stage(spans, "spans")
    listed = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    copies = keys.join(firsts.select("text_key", F.col("doc_id").alias("_first")), "text_key").filter(
        f"doc_id > _first AND n >= {LEAST}").select("doc_id", F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("n").alias("end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpacked(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, at, count = text.encode(), [], 0, 0
                for span in spans or ():
                    if span["begin"] > at or not count:
                        kept.append(data[at:span["begin"]])
                        count += 1
                    at = max(at, span["end"])
                whole = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(whole), count, hashlib.sha256(whole).hexdigest(), whole))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    removed = stage(listed.unionByName(copies), "removed-spans")
    if removed.count() > BROADCAST_IDS:
        return packed(documents).join(removed, "doc_id", "left").mapInArrow(cut, schema)
    # Only texts with repeats are shuffled to meet their spans.
    whole = among(documents, removed, kept=False).withColumn("spans", F.lit(None).cast(removed.schema["spans"].dataType))
    parted = packed(among(documents, removed)).join(removed, "doc_id")
    return whole.mapInArrow(cut, schema).unionByName(parted.mapInArrow(cut, schema))
