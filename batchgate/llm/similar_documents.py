"""Links documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more, exactly.

A linked document shares at least T of its n shingles with its partner, so this is a
T-occurrence search over inverted lists, done as DivideSkip does it: the lists are
divided into short ones, which are merged (here by a shuffle) and must give a document
some of its occurrences, and long ones, which are only probed by binary search for
the candidates that remain.

* Documents with equal sets form one class; everything below works on classes.
* A first merge keeps classes that could have a partner at all: enough of their shingles
  occur in another class.
* Groups with a common MinHash value are linked through a few leaders each, so a group of
  thousands of near copies needs as many comparisons as it has members, not as it has pairs.
* The lists then only have to give pairs whose components still differ, and whose parity
  maps allow the similarity: two sets differ in at least as many shingles as their maps do in bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import materialize, partitions, read
from batchgate.llm.words import Block, blocks, mix, ngrams, texts_of

SHINGLE = 5
SIMILAR = 80  # per cent
SALTS = 8  # parts of a group with one MinHash value, each with its own leaders
LEADERS = 16  # leaders a document is compared with; the lists find what this misses
TURNS = 4  # MinHash values, each with its own groups and leaders
MAP_BITS = 512  # of a set's parity map
WHOLE = 128  # shingles; leaders compare larger sets by half of each hash
CELLS = 1 << 18  # of the summary of list lengths, whose size does not depend on the data


def least_overlap(n):
    """The fewest shingles that a set of ``n`` shares with any set similar to it."""
    return (SIMILAR * n + 99) // 100


def spare(n):
    """How many common shingles two similar sets must both have in their short lists."""
    return (least_overlap(n) + 4) // 5


def short_lists(n):
    """How many of a set's lists are merged; the others are probed."""
    return n - least_overlap(n) + spare(n)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer than five words make one shingle."""
    block = Block(texts)
    words = block.hashes(lower=True)
    grams = ngrams(words, SHINGLE)
    out = []
    for a, b in itertools.pairwise(block.first.tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(grams[a : b - SHINGLE + 1]))
        else:
            out.append(ngrams(words[a:b], b - a) ^ np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return out


def class_of(hashes: np.ndarray) -> int:
    """A name for a set of shingles."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))]))[0].astype(np.int64))


def similar(a: np.ndarray, b: np.ndarray, by_chance: int = 0) -> bool:
    """Whether two sorted sets reach the similarity, by binary search of the smaller in the larger.

    ``by_chance`` of the common hashes do not count.
    """
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < SIMILAR * len(large):
        return False
    common = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    common -= by_chance
    return 100 * common >= SIMILAR * (len(a) + len(b) - common)


def certain(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two similar sets would be so without more chance hits than halves of hashes ever have."""
    if a.dtype != np.uint32:
        return True
    return similar(a, b, 2 + max(len(a), len(b)) // 1000 + (len(a) * len(b) >> 30))


def parity_map(hashes: np.ndarray) -> bytes:
    """MAP_BITS bits, each telling whether an odd number of the set's shingles falls on it."""
    odd = np.bincount((mix(hashes) % np.uint64(MAP_BITS)).astype(np.int64), minlength=MAP_BITS) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def may_be_similar(n: np.ndarray, maps: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of sets could be similar, judged by sizes and parity maps; never misses one.

    Similar sets differ in a share of (100 - SIMILAR) / (100 + SIMILAR) of their sizes' sum at most.
    """
    close = (100 * n >= SIMILAR * sizes) & (100 * sizes >= SIMILAR * n)
    apart = np.bitwise_count(maps[close] ^ np.broadcast_to(others, maps.shape)[close]).sum(axis=1, dtype=np.int64)
    close[close] = (100 + SIMILAR) * apart <= (100 - SIMILAR) * (n + sizes)[close]
    return close


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        sets = shingle_sets(texts_of(batch))
        yield pa.record_batch(
            [batch.column(0), pa.array([class_of(s) for s in sets]), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["doc_id", "class", "n", "hashes"],
        )


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.select(["doc_id", "class", "n"]) for b in _sets(batches))


_POSTING = pa.schema([("class", pa.int64()), ("n", pa.int32()), ("hash", pa.uint64())])


def _post(buckets: int):
    """Documents to one compressed message of (class, shingle) for each block and bucket."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            own = {class_of(s): s for s in shingle_sets(texts_of(batch)) if len(s)}
            if not own:
                continue
            size = np.array([len(s) for s in own.values()])
            hashes = np.concatenate([s[:k] for s, k in zip(own.values(), short_lists(size).tolist(), strict=True)])
            names, sizes = (np.repeat(x, short_lists(size)) for x in (np.array(list(own)), size.astype(np.int32)))
            bucket = (mix(hashes) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            table = pa.record_batch([pa.array(x[order]) for x in (names, sizes, hashes)], schema=_POSTING)
            edges = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) != 0, [True]]))
            messages = []
            for a, b in itertools.pairwise(edges.tolist()):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, _POSTING, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(table.slice(a, b - a))
                messages.append(sink.getvalue().to_pybytes())
            yield pa.record_batch([pa.array(bucket[order][edges[:-1]]), pa.array(messages, pa.binary())], names=["bucket", "packed"])

    return post


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of each class occur in another class, by bucket."""
    rows = ((b, m) for batch in batches for b, m in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
    for _, messages in itertools.groupby(rows, lambda row: row[0]):
        table = pa.concat_tables(pa.ipc.open_stream(m.as_buffer()).read_all() for _, m in messages)
        name, size, h = (table[c].to_numpy() for c in ("class", "n", "hash"))
        order = np.lexsort((name, h))
        name, size, h = name[order], size[order], h[order]
        new = np.concatenate([[True], (np.diff(h) != 0) | (np.diff(name) != 0)])
        name, size, h = name[new], size[new], h[new]
        same = np.concatenate([[False], np.diff(h) == 0, [False]])
        found = same[1:] | same[:-1]
        classes, first, count = np.unique(name[found], return_index=True, return_counts=True)
        yield pa.record_batch([pa.array(classes), pa.array(size[found][first].astype(np.int64)), pa.array(count)], names=["class", "n", "shared"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each set to the leaders of its key that are similar; rows come sorted by key.

    A set leads if it has no similar leader, or if it is central: similar to half of them. Leaders
    without a similar set for the longest time give way to new ones. Leaders that links of this key
    connect already need one link only, so a group gets no more links than it has members.

    A certain link names the smaller class first. One that names the larger first is so close to the limit that
    the whole hashes have to decide.
    """
    key, leaders, part = None, [], {}
    for batch in batches:
        edges = []
        for k, name, data in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
            if k != key:
                key, leaders, part = k, [], {}
            own = np.frombuffer(data, np.uint32 if k & 1 else np.uint64)
            close = [similar(own, hashes) for _, hashes in leaders]
            near = list(itertools.compress(leaders, close))
            joined = {part[leader]: leader for leader, _ in near}
            found = dict(leaders)
            edges.extend(sorted((name, leader), reverse=not certain(own, found[leader])) for leader in joined.values())
            others = [leader for leader, same in zip(leaders, close, strict=True) if not same]
            leads = [(name, own)] if 2 * len(near) >= len(leaders) or not near else []
            leaders = [*leads, *near, *others][:LEADERS]
            part[name] = name
            part = {leader: name if part[leader] in joined else part[leader] for leader, _ in leaders}
        yield pa.record_batch([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set under several MinHash values, salted by different parts of its name.

    Sets of more than WHOLE shingles travel as the first half of each hash and have odd keys.
    """
    for batch in batches:
        names = batch.column(0)
        sets = [np.frombuffer(d, np.uint64) for d in batch.column(1).to_pylist()]
        large = np.array([len(s) > WHOLE for s in sets], np.uint64)
        data = pa.array([((s >> np.uint64(32)).astype(np.uint32) if half else s).tobytes() for s, half in zip(sets, large, strict=True)], pa.binary())
        for turn in range(TURNS):
            salt = (names.to_numpy() >> (8 * turn + 5)).astype(np.uint64) % np.uint64(SALTS)
            lowest = np.array([mix(s + np.uint64(turn)).min() for s in sets], np.uint64)
            keys = (mix(lowest) * np.uint64(SALTS) + salt) * np.uint64(2) + large
            yield pa.record_batch([pa.array(keys.astype(np.int64)), names, data], names=["key", "class", "hashes"])


def components(edges: DataFrame) -> DataFrame:
    """The connected components of (a, b) links: node, component (its smallest node)."""
    both = materialize(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "components")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        new = materialize(step.join(jump, "next", "left").select("node", F.least("next", "root").alias("component"), F.col("component").alias("old")), "components")
        labels = new.select("node", "component")
        if new.where("component <> old").isEmpty():
            return labels


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A summary of how long the lists are: shingles counted by the first bits of their hash."""
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        hashes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        total += np.bincount((hashes >> np.uint64(46)).astype(np.int64), minlength=CELLS)
    some = np.flatnonzero(total)
    yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["cell", "count"])


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut so that no list of rows with one value is split."""
    held, value = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(0).to_numpy()
        if held and value != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
        value = values[-1]
    if held:
        yield pa.Table.from_batches(held)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes in one list whose components differ, and these; rows come sorted by shingle and component.

    Every row meets the first row of a later component in its list, then the one after it, and so on, all rows at once.
    """
    for table in _whole_lists(batches):
        lists, part, name, n = (table.column(c).to_numpy() for c in range(4))
        maps = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint64).reshape(len(lists), -1)
        end = np.searchsorted(lists, lists, side="right")
        edges = np.append(np.flatnonzero((np.diff(lists) != 0) | (np.diff(part) != 0)) + 1, len(lists))
        other = edges[np.searchsorted(edges, np.arange(len(lists)), side="right")]
        one = np.flatnonzero(other < end)
        other = other[one]
        while len(one):
            close = may_be_similar(n[one], maps[one], n[other], maps[other])
            i, j = one[close], other[close]
            if len(i):
                need = np.minimum(spare(n[i]), spare(least_overlap(n[i])))
                ends = [pa.array(pick(x[i], x[j])) for x in (name, part) for pick in (np.minimum, np.maximum)]
                yield pa.record_batch([*ends, pa.array(need)], names=["a", "b", "low", "high", "need"])
            left = other + 1 < end[one]
            one, other = one[left], other[left] + 1


def _probe(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs of classes whose whole sets are similar. Only the sets of these classes are shuffled."""
    columns = pairs.columns
    pairs = materialize(pairs, "pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = materialize(sets.join(named, "class", "left_semi"), "named_sets")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(d, np.uint64) for d in batch.column(c).to_pylist()] for c in (0, 1))
            keep = pa.array([similar(x, y) for x, y in zip(left, right, strict=True)], pa.bool_())
            yield batch.select(columns).filter(keep)

    one, other = (sets.select(F.col("class").alias(c), F.col("hashes").alias(f"{c}_hashes")) for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").select("a_hashes", "b_hashes", *columns).mapInArrow(probe, pairs.schema)


def _links_across(sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Links between different components, from the short lists of their classes and then from the long ones.

    However many classes link two components, they get one link.
    """
    spark = sets.sparkSession
    lengths = np.zeros(CELLS, np.int64)
    for r in sets.select("hashes").mapInArrow(_lengths, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("n")).collect():
        lengths[r["cell"]] = r["n"]
    shared = spark.sparkContext.broadcast(lengths)

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, name, data in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                own = np.frombuffer(data, np.uint64)
                parity = parity_map(own)
                own = own[np.lexsort((own, shared.value[(own >> np.uint64(46)).astype(np.int64)]))][: short_lists(len(own))]
                same = [pa.array(np.full(len(own), x)) for x in (part, name, len(data) // 8)]
                yield pa.record_batch([pa.array(own.astype(np.int64)), *same, pa.array([parity] * len(own), pa.binary())], names=["hash", "part", "class", "n", "parity"])

    placed = sets.join(parts, sets["class"] == parts["node"], "left").select(F.coalesce("component", "class").alias("part"), "class", "hashes")
    lists = materialize(placed.mapInArrow(short, "hash long, part long, class long, n long, parity binary"), "lists")
    mixed = lists.groupBy("hash").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("hash")
    pairs = (
        lists.join(mixed, "hash", "left_semi")
        .repartition(partitions(spark), "hash")
        .sortWithinPartitions("hash", "part", "class")
        .mapInArrow(_across, "a long, b long, low long, high long, need long")
    )
    pairs = pairs.groupBy("a", "b", "low", "high").agg(F.count("*").alias("found"), F.min("need").alias("need")).where("found >= need")
    return _probe(pairs.select("a", "b", "low", "high"), sets).select(F.col("low").alias("a"), F.col("high").alias("b")).distinct()


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components (node, component) after links between them; a node that is in none is one of its own."""
    whole = components(links)
    inside = parts.join(whole.toDF("component", "whole"), "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
    return inside.union(whole.join(parts, "node", "left_anti"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Each row's doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts without words, and null texts, are linked with nothing and stay alone. Rows that
    repeat a doc_id are rows of their own; a row without a doc_id never names a component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    classes = materialize(docs.mapInArrow(_classes, "doc_id long, class long, n long"), "classes")
    shared = (
        docs.mapInArrow(_post(partitions(spark)), "bucket long, packed binary")
        .repartition(partitions(spark), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_shared, "class long, n long, shared long")
    )
    n = F.col("n")
    overlap = F.ceil(n * SIMILAR / 100)
    need = F.ceil(F.ceil(overlap * SIMILAR / 100) / 5)
    able = shared.groupBy("class", "n").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= need)
    rows = classes.join(able.select("class"), "class", "left_semi").where("doc_id is not null").groupBy("class", "doc_id").agg(F.count("*").alias("copies"))
    chosen = materialize(rows.groupBy("class").agg(F.min(F.struct("doc_id", "copies")).alias("first")).select("class", "first.*"), "chosen")
    texts = docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = texts.mapInArrow(_sets, "doc_id long, class long, n long, hashes binary").join(chosen, ["doc_id", "class"])
    sets = materialize(sets.select("class", "hashes", "copies"), "sets")
    repeated = sets.where("copies > 1").dropDuplicates(["class"])  # only repeated rows have to be shuffled for this
    sets = sets.where("copies = 1").union(repeated).select("class", "hashes")
    led = materialize(
        sets.mapInArrow(_minhash, "key long, class long, hashes binary")
        .repartition(partitions(spark), "key")
        .sortWithinPartitions("key", "class")
        .mapInArrow(_follow, "a long, b long"),
        "led",
    )
    checked = materialize(_probe(led.where("a > b").distinct(), sets), "checked")
    parts = components(led.where("a < b").union(checked))
    parts = _merged(parts, materialize(_links_across(sets, parts), "linked"))
    named = classes.join(parts, classes["class"] == parts["node"], "left").select("doc_id", "class", "n", F.coalesce("component", "class").alias("part"))
    first = named.where("n > 0").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    return named.join(first, (named["part"] == first["part"]) & (named["n"] > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their group, with all their columns.

    Repeated rows are kept once. Rows without a doc_id all stay.
    """
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").withColumn("_text_key", F.xxhash64("text"))
    kept = named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)
    return kept.union(docs.where("doc_id is null"))


def similarity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read(spark, sf_dir, "documents"))
