"""Exact Jaccard join of documents on word shingles, filtered under several global token orders.

Sort the shingles of every document by one global order.  Two documents that are similar enough must then
share a shingle among the first few of each (the prefix), whatever the order is.  One order alone lets
many chance pairs through, so a pair is verified only if it passes under every order.  All orders put rare
shingles first, by exact counts over all texts still in question.

The first order sees every document and only tells shingles that stand in one text from the rest: most
documents have enough of their own, and meet nobody.  In the second, prefixes are a tenth longer than need
be, and in return must have about a tenth of the set in common, which drops the many documents that share a
passage only.  The third gives the pairs.

No group of documents is ever paired out in full.  Documents with equal sets are one entry.  Candidates
form groups; a large group is cut into blocks that share a few members, most of it links up through
these, and only what stays apart is compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.words import SPACE, blocks, hash_words, mix, windows
from logmill.operators.planning import broadcast_if_small
from logmill.session import work_path

SEEDS = (0x51ED270B, 0x2545F491)


def saved(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` written to the shared working folder and read back, in few tasks if it has at most ``rows`` and these are few.

    This ends its lineage as a checkpoint does, but the planner also learns the true size.  A checkpoint
    keeps the estimate, which in loops with joins grows until planning alone takes all memory.  What was
    shuffled for the table is of no further use and is removed once it is written.
    """
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = work_path(spark, "step"), spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        (df if rows is None else df.coalesce(1 + rows // 500_000)).write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


def _sets(batch: pa.RecordBatch, column: str, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text."""
    for a, b in blocks(batch, column, 1_000_000):
        words, bounds = hash_words(batch[column].slice(a, b - a), SPACE)
        for i in range(b - a):
            yield a + i, np.unique(windows(words[bounds[i]:bounds[i + 1]], width))


def prefix(shingles: np.ndarray, seen: np.ndarray, seed: int, length: int) -> np.ndarray:
    """The first shingles of a set under one order: rare before frequent (``seen``), then by a seeded hash."""
    return shingles[np.lexsort((mix(shingles ^ np.uint64(seed)), seen))[:length]]


def shared_enough(texts: DataFrame, key: Callable[[np.ndarray], int], width: int, percent: int, slices: int) -> DataFrame:
    """``set``: keys of the sets that have enough shingles in common with others to be similar to any.

    Rarest first is the order that drops most: shingles that stand in one text only come first, and a set with
    too many of them for its similarity meets nobody.  Bundles of texts send their shingles to the slices of the
    hashes, where all texts' shingles of a slice meet, and learn how many of each set's stand alone.  Equal sets
    of different bundles count as others, which lets more through and never less.
    """
    def pack(held: dict[int, np.ndarray], bundle: int) -> pa.RecordBatch:
        shingles, sizes = np.concatenate(list(held.values())), np.array([len(s) for s in held.values()])
        part = (shingles >> np.uint64(32)) % np.uint64(slices)
        order = np.argsort(part.astype(np.min_scalar_type(slices)), kind="stable")
        used, n = np.unique(part, return_counts=True)
        place = np.searchsorted(used, part) * len(sizes) + np.repeat(np.arange(len(sizes)), sizes)
        each = np.bincount(place, minlength=len(used) * len(sizes)).astype(np.uint32).reshape(len(used), -1)
        codes = np.split(shingles[order].astype(np.uint32), np.cumsum(n)[:-1])
        column = lambda arrays, last: pa.array([*[x.tobytes() for x in arrays], last.tobytes()], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([*used.tolist(), int(used[0])], pa.int32()), pa.array([bundle] * (len(used) + 1)), column(codes, np.fromiter(held, np.int64, len(held))),
                                           column(each, sizes), pa.array([False] * len(used) + [True])], names=["slice", "bundle", "codes", "sizes", "keys"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, bundle = {}, 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, shingles in _sets(batch, "text", width):
                if len(shingles) and (k := key(shingles)) not in held:
                    held[k] = shingles
                    size += len(shingles)
                if size > 2_000_000:
                    yield pack(held, bundle)
                    held, size, bundle = {}, 0, bundle + 1
        if held:
            yield pack(held, bundle)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            found = list(zip(*(batch[c].to_pylist() for c in ("bundle", "codes", "sizes", "keys"))))
            rows += [r[:3] for r in found if not r[3]]
            own = [r for r in found if r[3]]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in own], pa.int64()), *[pa.array([r[i] for r in own], pa.binary()) for i in (1, 2)], pa.array([None] * len(own), pa.binary())], names=names)
        codes = np.concatenate([np.empty(0, np.uint32), *[np.frombuffer(r[1], np.uint32) for r in rows]])
        order = np.argsort(codes)
        same = np.diff(codes[order]) == 0
        alone = np.empty(len(codes), np.int64)
        alone[order] = ~(np.append(same, False) | np.append(False, same))[:len(codes)]
        sums, at = np.append(0, np.cumsum(alone)), 0
        for bundle, _, sizes in rows:
            ends = at + np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64)
            n = np.diff(sums[np.append(at, ends)]).astype(np.uint32).tobytes()
            at = int(ends[-1])
            yield pa.RecordBatch.from_arrays([pa.array([bundle]), *[pa.array([None], pa.binary())] * 2, pa.array([n], pa.binary())], names=names)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, sizes, alone in zip(*(batch[c].to_pylist() for c in names[1:])):
                sizes, alone = np.frombuffer(sizes, np.int64), np.sum([np.frombuffer(n, np.uint32) for n in alone], axis=0, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)[100 * (sizes - alone) >= percent * sizes])], names=["set"])

    names = ["bundle", "sets", "sizes", "alone"]
    sent = texts.select("text").mapInArrow(send, "slice int, bundle long, codes binary, sizes binary, keys boolean")
    counted = sent.repartitionById(slices, "slice").mapInArrow(meet, "bundle long, sets binary, sizes binary, alone binary")
    return (counted.groupBy("bundle").agg(F.max("sets").alias("sets"), F.max("sizes").alias("sizes"), F.collect_list("alone").alias("alone"))
            .mapInArrow(choose, "set long").distinct())


def _distinct(shingles: bytes, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by slice, their slices and counts, and the place of each given one among them."""
    found, place, n = np.unique(np.frombuffer(shingles, np.uint64), return_inverse=True, return_counts=True)
    part = ((found >> np.uint64(32)) % np.uint64(slices)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return found[order], part[order], n[order], moved[place]


def counts_of(shingles: bytes, answers: list[dict], slices: int) -> np.ndarray:
    """The count of each shingle of a bundle, from the answers in order of slice."""
    return np.frombuffer(b"".join(a["n"] for a in answers), np.uint32)[_distinct(shingles, slices)[3]]


def with_answers(sets: DataFrame, slices: int) -> DataFrame:
    """``sets, sizes, shingles, answers``: the sets (``set, shingles``) in bundles, with the number of sets that have each shingle.

    Bundles ask for the counts of their distinct shingles, packed by slice of the hash, and get them back in
    the same order, so neither the driver nor a task holds the whole list.  ``counts_of`` reads the answers.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch, "shingles", 2_000_000):
                rows = batch["shingles"].slice(a, b - a).to_pylist()
                columns = [np.asarray(batch["set"].slice(a, b - a)).tobytes(), np.array([len(r) // 8 for r in rows]).tobytes(), b"".join(rows)]
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], names=["sets", "sizes", "shingles"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, shingles in zip(batch["bundle"].to_pylist(), batch["shingles"].to_pylist()):
                found, part, n, _ = _distinct(shingles, slices)
                cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
                split = lambda x: pa.array([v.astype(np.uint32).tobytes() for v in np.split(x, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(cuts)), pa.array(part[cuts]), split(found & np.uint64(0xFFFFFFFF)), split(n)],
                                                 names=["bundle", "slice", "codes", "n"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("bundle", pa.int64()), ("slice", pa.int32()), ("codes", pa.binary()), ("n", pa.binary())]))
        codes, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("codes", "n"))
        if len(codes):
            _, place = np.unique(codes, return_inverse=True)
            total = np.minimum(np.bincount(place, n), 2**32 - 1).astype(np.uint32)[place]
            ends = np.cumsum([len(c) // 4 for c in table["codes"].to_pylist()])
            yield pa.RecordBatch.from_arrays([table["bundle"].combine_chunks(), table["slice"].combine_chunks(), pa.array([v.tobytes() for v in np.split(total, ends[:-1])], pa.binary())],
                                             names=["bundle", "slice", "n"])

    bundles = (sets.mapInArrow(bundle, "sets binary, sizes binary, shingles binary").withColumn("bundle", F.monotonically_increasing_id()).transform(saved))
    answers = (bundles.select("bundle", "shingles").mapInArrow(ask, "bundle long, slice int, codes binary, n binary").repartitionById(slices, "slice")
               .mapInArrow(answer, "bundle long, slice int, n binary").groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("slice", "n"))).alias("answers")))
    return bundles.join(answers, "bundle")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of an undirected graph given as ``a, b``; the component is its smallest node.

    Each round points every node to the first of its neighbours and itself, then follows the pointer once
    more, and goes on with the graph of the nodes reached.  First is the smallest in the first round, which
    folds stars around their smallest node at once, and later what a fresh hash puts first, which also
    shrinks long chains fast.
    """
    first = lambda c, seed: F.struct((F.xxhash64(c, F.lit(seed)) if seed else F.col(c)).alias("h"), F.col(c).alias("up"))
    labels, n = None, None
    for seed in count():
        ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = saved((ordered if labels is None else ordered.where("a <> b")).distinct(), n)
        n = edges.count()
        if labels is not None and not n:
            break
        nodes = 2 * n if labels is None else nodes
        both = edges.union(edges.select("b", "a"))
        up = saved(both.groupBy("a").agg(F.min(first("b", seed)).alias("m")).select(F.col("a").alias("node"), F.least("m", first("a", seed))["up"].alias("up")), 2 * n)
        far = up.join(up.toDF("up", "far"), "up").select("node", F.col("far").alias("up"))
        labels = far.toDF("node", "label") if labels is None else labels.join(far.toDF("label", "up"), "label", "left").select(
            "node", F.coalesce("up", "label").alias("label"))
        edges = edges.join(far.toDF("a", "x"), "a").join(far.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    labels = saved(labels, nodes)
    if seed == 1:
        # One round was enough, and it points to the smallest nodes.
        return labels.toDF("node", "component")
    return saved(labels.join(labels.groupBy("label").agg(F.min("node").alias("component")), "label").select("node", "component"), nodes)


def _tally(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and the sum of their weights."""
    if not len(a):
        return a, b, weight
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return a[first], b[first], np.add.reduceat(weight[order], first)


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges ``a, b``, and for each the smallest node that these edges connect it with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    up = np.arange(len(nodes))
    while (apart := up[x] != up[y]).any():
        x, y = x[apart], y[apart]
        low, high = np.minimum(up[x], up[y]), np.maximum(up[x], up[y])
        np.minimum.at(up, high, low)
        while ((above := up[up]) != up).any():
            up = above
    return nodes, nodes[up]


def meetings(rows: DataFrame, first: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]], slices: int, paired: bool) -> DataFrame:
    """``a, b, n``: set ``a`` has ``n`` prefix shingles in common with others; at most one row a set and slice.

    ``first`` gives the key and prefix of each set of a batch.  Unless ``paired``, ``b`` is ``a``.  If so, ``b`` is
    the smallest set that ``a`` is connected with over the shingles of the slice, and ``n`` is 1.  A set that stands
    in several tasks may be counted more than once.

    Shingles travel as packed arrays, one for each of the ``slices`` of their hashes.  A task sends a shingle
    once, however many of its sets have it, so one that is in most sets costs no more than a row per task.
    """
    def merge(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not paired:
            return _tally(a, b, n)
        a, b = stars(a, b)
        return a, b, np.ones(len(a), np.int64)

    def pack(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(list(held.values()))
        sets = np.repeat(np.fromiter(held, np.int64, len(held)), [len(s) for s in held.values()])
        code = ((shingles >> np.uint64(32)) % np.uint64(slices)) << np.uint64(32) | shingles & np.uint64(0xFFFFFFFE)
        order = np.argsort(code)
        code, sets = code[order], sets[order]
        start = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        size, least = np.diff(np.append(start, len(code))), np.minimum.reduceat(sets, start)
        met = np.repeat(size > 1, size)
        a, b, n = merge(sets[met], np.repeat(least, size)[met] if paired else sets[met], np.ones(met.sum(), np.int64))
        # The lowest bit tells that the set was counted here.
        sent = code[start] | (size > 1).astype(np.uint64)
        part = (sent >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        split = lambda x: [v.tobytes() for v in np.split(x, cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(part[cuts], part[len(part) // 2])), pa.array(split(sent.astype(np.uint32)) + [n.tobytes()], pa.binary()),
             pa.array(split(least) + [a.tobytes()], pa.binary()), pa.array([None] * len(cuts) + [b.tobytes()], pa.binary())], names=["slice", "codes", "sets", "others"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for key, shingles in first(batch):
                if len(shingles) and key not in held:
                    held[key] = shingles
                    size += len(shingles)
                if size > 1_000_000:
                    yield pack(held)
                    held, size = {}, 0
        if held:
            yield pack(held)

    def meet(code: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(code >> 1, kind="stable")
        code, owner = code[order], owner[order]
        start = np.flatnonzero(np.concatenate([[True], code[1:] >> 1 != code[:-1] >> 1]))
        size, least = np.diff(np.append(start, len(code))), np.minimum.reduceat(owner, start)
        met = np.repeat((np.maximum.reduceat(code & 1, start) > 0) | (least < np.maximum.reduceat(owner, start)), size)
        return merge(owner[met], np.repeat(least, size)[met] if paired else owner[met], 1 - (code[met] & 1).astype(np.int64))

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sets, found = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], [(np.empty(0, np.int64),) * 3]
        for batch in batches:
            for c, s, o in zip(*(batch[name].to_pylist() for name in ("codes", "sets", "others"))):
                if o is None:
                    codes.append(np.frombuffer(c, np.uint32))
                    sets.append(np.frombuffer(s, np.int64))
                else:
                    found.append(tuple(np.frombuffer(x, np.int64) for x in (s, o, c)))
        code, owner = np.concatenate(codes), np.concatenate(sets)
        del codes, sets
        # About a million shingles are sorted at a time, since that takes several times their memory.
        parts = 1 + len(code) // 1_000_000
        for i in range(parts):
            at = np.flatnonzero((code >> 1) % parts == i)
            if len(at):
                found.append(meet(code[at], owner[at]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merge(*map(np.concatenate, zip(*found)))], names=["a", "b", "n"])

    packed = rows.mapInArrow(send, "slice int, codes binary, sets binary, others binary")
    return packed.repartitionById(slices, "slice").mapInArrow(receive, "a long, b long, n long")


def _enough(met: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Rows of ``sizes`` (``set, n_shingles``) whose set has as many shared shingles in its prefix as a partner would need."""
    counts = met.groupBy(F.col("a").alias("set")).agg(F.sum("n").alias("n")).transform(saved)
    return sizes.join(broadcast_if_small(counts, 2_000_000), "set").where(f"n >= ({percent} * n_shingles + 99) div 100 div 10 + 1")


def similar_pairs(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Boolean matrix of the pairs whose Jaccard similarity reaches ``percent``."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n[column] > 1
    owner, column = owner[common], (np.cumsum(n > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [at, at + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        both += part @ part.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _links(members: DataFrame, percent: int, keys: list[str]) -> DataFrame:
    """``a, b``: what is linked inside each group of ``members``, each set with the smallest it is connected with.

    Rows with ``guest`` set are compared with every row of the group; if a group has guests, the others
    are not compared with each other.
    """
    def run(key: tuple, g: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in g["shingles"]]
        linked = similar_pairs(sets, percent)
        guest = g["guest"].to_numpy(bool)
        if guest.any():
            linked &= guest[:, None] | guest[None, :]
        ids = g["set"].to_numpy()
        a, b = stars(*(ids[side] for side in np.nonzero(np.triu(linked, 1))))
        return pd.DataFrame({"a": a[a != b], "b": b[a != b]}, dtype="int64")

    return members.groupBy(*keys).applyInPandas(run, "a long, b long")


def link_groups(sets: DataFrame, groups: DataFrame, percent: int, block: int = 400, hubs: int = 24) -> DataFrame:
    """``node, component`` of the sets (``set, shingles``) linked within their group (``set, group``).

    Everything is placed by key first, so shingles travel only to be compared.
    """
    at_most = lambda n: F.ceil(n / block).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    placed = groups.join(sizes, "group").withColumn("slots", at_most(F.col("n"))).select(
        "set", "group", "n", "slots", F.pmod(F.xxhash64("set"), F.col("slots")).cast("int").alias("slot"), F.lit(False).alias("guest")).transform(saved)
    large = placed.where("slots > 1")
    # About ``hubs`` members of each large group stand in all of its blocks.
    hub = large.where(F.pmod(F.xxhash64("set", F.lit(1)), F.col("n")) < hubs).withColumn("own", F.col("slot")).withColumn("slot", every).where("slot <> own")
    spots = placed.unionByName(hub.drop("own")).select("set", "group", "slot", "guest").transform(saved)
    edges = _links(sets.join(broadcast_if_small(spots, 2_000_000), "set"), percent, ["group", "slot"]).transform(saved)
    joined = components(edges)
    if large.isEmpty():
        return joined
    known = large.join(joined.withColumnRenamed("node", "set"), "set", "left").withColumn("part", F.coalesce("component", "set")).transform(saved)
    main = known.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    apart = known.join(main, "group").where("part <> main").select("set", "group", "slots")
    sheets = apart.groupBy("group").agg(at_most(F.count(F.lit(1))).alias("sheets"))
    guests = apart.join(sheets, "group").select("set", "group", every.alias("slot"), F.pmod(F.xxhash64("set", F.lit(2)), F.col("sheets")).cast("int").alias("sheet"), F.lit(True).alias("guest"))
    hosts = large.join(sheets, "group").select("set", "group", "slot", F.explode(F.sequence(F.lit(0), F.col("sheets") - 1)).alias("sheet"), "guest")
    spots = hosts.unionByName(guests).transform(saved)
    return components(joined.toDF("a", "b").union(_links(sets.join(broadcast_if_small(spots, 2_000_000), "set"), percent, ["group", "slot", "sheet"])))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """``id, n_shingles, component_id``: one row per input row.

    The component is the smallest id reachable over links.  Texts without words link with nothing; a row
    without an id takes its component's id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    key = lambda s: int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), key(s)) for _, s in _sets(batch, "text", width)]
            yield pa.RecordBatch.from_arrays([batch["id"], *[pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1)]], names=["id", "n_shingles", "set"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key(s), s.tobytes()) for _, s in _sets(batch, "text", width) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["set", "shingles"])

    def by_order(seed: int, longer: int) -> Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]:
        """Prefixes under the order of ``seed``, ``longer`` percent of the set more than need be."""
        def prefixes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            for sets, sizes, shingles, answers in zip(*(batch[c].to_pylist() for c in ("sets", "sizes", "shingles", "answers"))):
                ends = np.cumsum(np.frombuffer(sizes, np.int64))[:-1]
                for k, s, n in zip(np.frombuffer(sets, np.int64).tolist(), np.split(np.frombuffer(shingles, np.uint64), ends), np.split(counts_of(shingles, answers, slices), ends)):
                    yield k, prefix(s, n, seed, len(s) * (100 - percent) // 100 + 1 + len(s) * longer // 100)
        return prefixes

    profiles = texts.mapInArrow(profile, f"id {kind}, n_shingles long, set long").transform(saved)
    shingles_of = lambda sizes: sizes.agg(F.sum("n_shingles")).first()[0] or 0
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles_of(profiles) // 10_000_000)
    passing = shared_enough(texts, key, width, percent, slices).transform(saved)
    owners = profiles.join(broadcast_if_small(passing, 2_000_000), "set", "left_semi").groupBy("set").agg(F.min("id").alias("id")).select("id").transform(saved)
    sets = texts.join(broadcast_if_small(owners, 2_000_000), "id", "left_semi").mapInArrow(full, "set long, shingles binary").transform(saved)
    # What is left is far less than the corpus, so its shingles can be put in order by exact counts.
    sizes = sets.select("set", F.expr("length(shingles) div 8").alias("n_shingles"))
    # Each set has a row per slice it meets others in, so there are no more slices than the sets' shingles need.
    total = shingles_of(sizes)
    slices, meeting_slices = max(8, total // 1_000_000), max(8, total // 20_000_000)
    passing = _enough(meetings(with_answers(sets, slices), by_order(SEEDS[0], 10), meeting_slices, False), sizes, percent).select("set").transform(saved)
    sets = sets.join(broadcast_if_small(passing, 2_000_000), "set", "left_semi").transform(saved)
    groups = components(meetings(with_answers(sets, slices), by_order(SEEDS[1], 0), meeting_slices, True).select("a", "b"))
    linked = link_groups(sets, groups.toDF("set", "group"), percent)
    whole = profiles.select("id", "n_shingles", "set").join(linked, profiles["set"] == linked["node"], "left").select(
        "id", "n_shingles", F.coalesce("component", "set").alias("part"))
    first = whole.where("n_shingles > 0").groupBy("part").agg(F.min("id").alias("least"))
    return whole.join(first, "part", "left").select(F.col("id").alias(id_col), "n_shingles",
                                                    F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, every column as it was."""
    extra = near_duplicates(docs, id_col).where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)
