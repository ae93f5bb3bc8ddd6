"""Texts whose sets of word shingles are similar: an exact Jaccard join by a token-group matrix.

Two linked texts differ in few shingles. When shingles are dealt into one block
more than that, the two agree on a whole block; with a quarter more blocks, on a
fifth of them. Texts that share fewer blocks with others are never compared, though
they may have passages in common. The rest falls into families, and each family into groups of
bounded size. Of every group the union of its shingles is known; it bounds what
a text can have in common with any member, and a group is opened only for texts
that reach the required overlap with its union.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.llm.components import components
from segwatch.llm.shared import documents, numbered, settled, stored
from segwatch.llm.textbytes import LOWER, STEP, batches_of, mixed, words

#: Members of a group, and texts that are compared with it at once.
GROUP = 512
#: Texts of a family that every group is compared with first: those that share the most blocks.
HUBS = 32
#: Blocks beyond the needed number, so that empty ones can be left out.
SPARE = 2
#: One block more for this many differences that two linked sets may have. Linked sets agree on the additional blocks, too.
SLACK = 4
#: Keys that are broadcast to find their texts; more of them are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Texts of a family that begin with the same shingle and are numbered in one task, about.
ALIKE = 200_000
#: Bits that stand for the union of a group's shingles, as a power of two.
UNION_BITS = 20
#: Texts and unions that meet in one task. Each text is sent to every so many unions, and each union to every so many texts.
ASKING = 8192
UNIONS = 128
#: Marks that are matched in one task, about.
PART = 4_000_000
#: Shingles compared at once.
COLUMNS = 4096


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 64-bit hashes, each text's in ascending
    order, and their n + 1 bounds. A text with fewer words than a shingle has one shingle of all its words."""
    starts, _, hashes = words(LOWER[data], bounds)
    cuts = np.searchsorted(starts, bounds)
    counts = np.diff(cuts)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        rolled[: len(hashes) - k] = rolled[: len(hashes) - k] * STEP + hashes[k:] if len(hashes) > k else 0
    rolled = mixed(rolled)
    sets = []
    for a, n in zip(cuts.tolist(), counts.tolist()):
        if n >= width:
            sets.append(distinct(rolled[a : a + n - width + 1]))
        elif n:
            whole = np.uint64(n)
            for h in hashes[a : a + n]:
                whole = mixed(np.array([whole * STEP + h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.empty(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def digests(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets ^ STEP), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), np.uint64(0))


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Smallest sizes of bands: linked sets lie in the same band or in neighbouring ones."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(bands[-1] * 100 // percent + 1)
    return np.array([*bands, bands[-1] * 100 // percent + 1])


def differences(band: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles may be in only one of two linked sets of a band."""
    return 2 * (bands[band + 1] - 1) * (100 - percent) // (100 + percent)


def needed_blocks(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many blocks a set of each size shares at least with a set that it is linked with."""
    bands = size_bands(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(bands, np.maximum(sizes, 1), "right") - 1
    return differences(own, bands, percent) // SLACK + 1


def block_signatures(sets: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text and block, a hash of the shingles there: (text, signature) in two arrays.

    Two sets of at most u shingles each that are linked differ in at most
    2u (100 - percent) / (100 + percent). They agree on SPARE blocks more than ``needed_blocks``
    at least; so empty blocks count only for a set that has more than SPARE of them.
    """
    sizes = np.diff(bounds)
    bands = size_bands(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(bands, sizes, "right") - 1
    found = []
    for up in (0, 1):  # as a member of its own band, and as the smaller set of a pair in the next one
        band = own + up
        rows = np.flatnonzero((sizes > 0) & (100 * sizes >= percent * bands[np.maximum(band, 0)]))
        blocks = np.zeros(len(sizes), np.int64)
        apart = differences(band[rows], bands, percent)
        blocks[rows] = apart + apart // SLACK + 1 + SPARE
        first = np.cumsum(blocks) - blocks
        text = np.repeat(np.arange(len(sizes)), sizes)
        use = blocks[text] > 0
        token, text = sets[use], text[use]
        block = first[text] + ((token >> np.uint64(32)) % blocks[text].astype(np.uint64)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        total = int(blocks.sum())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(token[order]), dtype=np.uint64)])
        ends = np.cumsum(np.bincount(block, minlength=total)) if total else np.empty(0, np.int64)
        starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        empty = ends == starts
        many = np.bincount(owner[empty], minlength=len(sizes)) > SPARE
        place = (np.arange(total) - first[owner]).astype(np.uint64) + (band[owner].astype(np.uint64) << np.uint64(32))
        signature = mixed(sums[ends] - sums[starts] + mixed(place * STEP))
        keep = ~empty | many[owner]
        found.append((owner[keep], signature[keep]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def described(texts: DataFrame, key: str, width: int, percent: int) -> DataFrame:
    """Per row: key, n_shingles, digest of the set, the blocks it needs in common with others to have a link, and its least shingle."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in batches_of(batches):
            sets, cuts = shingle_sets(data, bounds, width)
            sizes = np.diff(cuts)
            least = np.append(sets, np.uint64(0))[cuts[:-1]].view(np.int64)
            columns = [sizes, digests(sets, cuts).view(np.int64), needed_blocks(sizes, percent), least]
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], ["key", "n_shingles", "digest", "needed", "least"])

    rows = texts.select(key, "text")
    return rows.mapInArrow(describe, f"key {rows.schema[0].dataType.simpleString()}, n_shingles long, digest long, needed long, least long")


def neighbours(mark: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One place for each different mark, whether several digests have it, and (smallest digest, digest) for each of those."""
    order = np.lexsort((digest, mark))
    mark, digest = mark[order], digest[order]
    first = np.concatenate([[True], mark[1:] != mark[:-1]])[: len(order)]
    new = np.concatenate([[True], (mark[1:] != mark[:-1]) | (digest[1:] != digest[:-1])])[: len(order)]
    group = np.cumsum(first) - 1
    met = np.bincount(group, new, int(first.sum())) > 1
    again = new & met[group]
    return order[first], met, digest[first][group][again], digest[again]


Marks = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]


def meetings(rows: DataFrame, marks: Marks, amount: int, counting: bool = False) -> DataFrame:
    """Pairs of digests (least, digest) that have marks in common, and their number, as ``times``. All
    digests with one mark are paired with the smallest of them only, which is paired with itself, too.

    ``marks`` gives the 64-bit marks and digests of record batches, about ``amount`` in all. They travel in parts
    of bounded size, as packed numbers in the order of their texts, so that repeated digests are compressed. Digests of one batch
    that share a mark are paired there and send it once, so that no mark gathers a large group.

    When ``counting``, only the sum of ``times`` for each digest has a meaning. It is at least the number of
    its marks that others have; half of each mark travels, so a few may seem shared that aren't.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), amount // PART + 1)
    kind = np.uint32 if counting else np.uint64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mark, digest in marks(batches):
            place, met, least, other = neighbours(mark, digest)
            if counting:  # 0 stands for digests that are counted already
                digest[place[met]] = 0
            place.sort()
            mark, digest = mark[place], digest[place]
            part = (mark >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
            pairs = [(least.tobytes(), other.tobytes())] + [(b"", b"")] * len(rows)
            columns = [[mark[x].astype(kind).tobytes() for _, x in rows], [digest[x].tobytes() for _, x in rows]]
            columns += [[x[k] for x in pairs[: len(rows)]] for k in (0, 1)]
            yield pa.record_batch([pa.array([k for k, _ in rows], pa.int32()), *(pa.array(x, pa.binary()) for x in columns)], ["part", "marks", "digests", "least", "other"])

    def match(table: pa.Table) -> pa.Table:
        mark, digest, least, other = (b"".join(x.as_buffer() for x in table[name]) for name in ("marks", "digests", "least", "other"))
        digest, least, other = (np.frombuffer(x, np.int64) for x in (digest, least, other))
        _, _, a, b = neighbours(np.frombuffer(mark, kind), digest)
        return pa.table({"least": np.concatenate([a, least]), "digest": np.concatenate([b, other])})

    packed = rows.mapInArrow(pack, "part int, marks binary, digests binary, least binary, other binary")
    pairs = packed.groupBy("part").applyInArrow(match, "least long, digest long")
    return pairs.groupBy("least", "digest").agg(F.count(F.lit(1)).alias("times"))


def shared_blocks(texts: DataFrame, width: int, percent: int, amount: int, counting: bool = False) -> DataFrame:
    """The ``meetings`` of sets in their blocks."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, data, bounds in batches_of(batches):
            sets, cuts = shingle_sets(data, bounds, width)
            owner, signature = block_signatures(sets, cuts, percent)
            order = np.argsort(owner, kind="stable")
            yield signature[order], digests(sets, cuts).view(np.int64)[owner[order]]

    return meetings(texts.select("text"), blocks, amount, counting)


def small(keys: DataFrame) -> DataFrame:
    """The keys, to be broadcast if they are few enough; a join shuffles otherwise."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def sets_of(texts: DataFrame, key: str, members: DataFrame, width: int) -> DataFrame:
    """The columns of ``members`` (key, digest, ...) with the shingles of each digest. Rows that repeat a key may repeat its digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in batches_of(batches):
            sets, cuts = shingle_sets(data, bounds, width)
            raw = memoryview(sets.tobytes())
            shingles = pa.array([raw[8 * a : 8 * b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
            yield pa.record_batch([pa.array(digests(sets, cuts).view(np.int64)), shingles], ["digest", "shingles"])

    found = texts.select(F.col(key).alias("key"), "text").join(small(members.select("key")), "key", "left_semi").select("text")
    return found.mapInArrow(read, "digest long, shingles binary").join(small(members), "digest")


def linked(sizes: np.ndarray, shingles: list[np.ndarray], asking: np.ndarray, percent: int) -> np.ndarray:
    """The smallest row that each row of a group is connected to, by links that the group shows.

    Rows marked as ``asking`` are compared with the group's members only if they
    share enough with the union of the members' shingles.
    """
    members = np.flatnonzero(~asking)
    union = distinct(np.concatenate([shingles[i] for i in members])) if len(members) else np.empty(0, np.uint64)
    open_for = ~asking
    if len(members):
        for i in np.flatnonzero(asking):
            at = np.searchsorted(union, shingles[i])
            shared = int((union[np.minimum(at, len(union) - 1)] == shingles[i]).sum())
            smallest = max(int(sizes[members].min()), -(-percent * int(sizes[i]) // 100))
            open_for[i] = (100 + percent) * shared >= percent * (int(sizes[i]) + smallest)
    rows = np.flatnonzero(open_for)
    place = np.repeat(np.arange(len(rows)), sizes[rows])
    _, column, uses = np.unique(np.concatenate([shingles[i] for i in rows]), return_inverse=True, return_counts=True)
    shared = uses > 1
    numbers = np.cumsum(shared) - 1
    keep = shared[column]
    place, column = place[keep], numbers[column[keep]]
    order = np.argsort(column, kind="stable")
    place, column = place[order], column[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(rows), COLUMNS), np.float32)
        part[place[a:b], column[a:b] - start] = 1
        common += part @ part.T
    both = common.astype(np.int64)
    link = (100 + percent) * both >= percent * (sizes[rows][:, None] + sizes[rows][None])
    label = np.arange(len(rows))
    while True:
        new = np.where(link, label[None], len(rows)).min(1, initial=len(rows))
        new = np.minimum(new, label)
        new = new[new]
        if (new == label).all():
            break
        label = new
    root = np.arange(len(sizes))
    root[rows] = rows[label]
    return root


def grouped(members: DataFrame) -> DataFrame:
    """Add the group of each member of a family. Similar sets often have the same least shingle; they are put together."""
    many = members.groupBy("family", "least").agg(F.ceil(F.count(F.lit(1)) / ALIKE).alias("parts")).where("parts > 1")
    rows = members.join(small(settled(many)), ["family", "least"], "left").withColumn("part", F.pmod("digest", F.coalesce("parts", F.lit(1))))
    rows = numbered(rows, ["family"], ["least", "part"], "rank").withColumn("group", F.floor(F.col("rank") / GROUP))
    return rows.drop("rank", "part", "parts", "least")


def dealt(texts: DataFrame, unions: DataFrame) -> DataFrame:
    """Texts (``asking``) and unions of groups, each with the tasks (family, slice, tile) where every text of a family meets every union of it."""
    unions = unions.withColumns({"tile": F.floor(F.col("group") / UNIONS), "digest": F.lit(0).cast("long"), "asking": F.lit(False)})
    texts = numbered(texts, ["family"], ["digest"], "rank").withColumns({"slice": F.floor(F.col("rank") / ASKING), "asking": F.lit(True)})
    names = ["family", "group", "n_shingles", "shingles", "digest", "asking", "slice", "tile"]
    every = texts.join(unions.select("family", "tile").distinct(), "family").select(names)
    return every.unionByName(unions.join(texts.select("family", "slice").distinct(), "family").select(names))


def qualifying(asking: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The groups of its family, other than its own, that each asking text may have a link in: (family, digest, group).

    A group's union is a row of bits, one for each remainder of a shingle; so what a text has in common with it is
    never counted too low. A task holds up to ASKING texts and UNIONS unions.
    """
    last = np.uint64((1 << UNION_BITS) - 1)

    def unite(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << UNION_BITS, bool)
        for x in table["shingles"]:
            bits[np.frombuffer(x.as_buffer(), np.uint64) & last] = True
        size = pc.min(table["n_shingles"]).as_py()
        return pa.table({"family": table["family"][:1], "group": table["group"][:1], "n_shingles": [size], "shingles": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    def bound(table: pa.Table) -> pa.Table:
        every, unions = (table.filter(pc.equal(table["asking"], x)) for x in (True, False))
        found = [every.select(["family", "digest", "group"]).slice(0, 0)]
        for at in range(0, len(every), GROUP):
            texts = every.slice(at, GROUP)
            size, own = texts["n_shingles"].to_numpy(), texts["group"].to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) & last for x in texts["shingles"]]
            starts = np.cumsum([0, *map(len, sets)])[:-1]
            tokens = np.concatenate(sets)
            for group, least, union in zip(unions["group"].to_pylist(), unions["n_shingles"].to_pylist(), unions["shingles"]):
                bits = np.unpackbits(np.frombuffer(union.as_buffer(), np.uint8))
                shared = np.add.reduceat(bits[tokens], starts, dtype=np.int64)
                other = np.maximum(least, -(-percent * size // 100))
                rows = np.flatnonzero(((100 + percent) * shared >= percent * (size + other)) & (own != group))
                found.append(texts.select(["family", "digest"]).take(rows).append_column("group", pa.array(np.full(len(rows), group))))
        return pa.concat_tables(found)

    columns = ["family", "group", "n_shingles", "shingles"]
    unions = members.select(columns).groupBy("family", "group").applyInArrow(unite, "family long, group long, n_shingles long, shingles binary")
    return dealt(asking.select(*columns, "digest"), stored(unions, "unions")).groupBy("family", "slice", "tile").applyInArrow(bound, "family long, digest long, group long")


def links_within(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) between digests that connect what each group of ``rows`` (digest, n_shingles, shingles, asking) connects."""

    def compare(table: pa.Table) -> pa.Table:
        digest = table["digest"].to_numpy()
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        root = linked(table["n_shingles"].to_numpy(), shingles, table["asking"].to_numpy(zero_copy_only=False), percent)
        moved = root != np.arange(len(root))
        return pa.table({"a": digest[moved], "b": digest[root[moved]]})

    return rows.groupBy(*keys).applyInArrow(compare, "a long, b long")


def similar_sets(texts: DataFrame, key: str, width: int, percent: int) -> DataFrame:
    """Per row of ``texts``: key, n_shingles, and component: the smallest key that links lead to.

    Two rows are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. Rows without words have no links.
    """
    rows = settled(described(texts, key, width, percent))
    classes = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("key").alias("key"), *(F.first(name).alias(name) for name in ("n_shingles", "needed", "least")))

    amount = rows.agg(F.sum("n_shingles")).first()[0] or 0

    # Most texts share too few blocks with all others together to be linked with any.
    common = shared_blocks(texts, width, percent, amount, counting=True).groupBy("digest").agg(F.sum("times").alias("blocks"))
    classes_left = settled(classes.join(common, "digest").where("blocks >= needed").select("key", "digest", "n_shingles", "least"))
    left = texts.select(F.col(key).alias("key"), "text").join(small(classes_left.select("key")), "key", "left_semi")

    shared = settled(shared_blocks(left, width, percent, amount))
    families = components(shared.select(F.col("least").alias("a"), F.col("digest").alias("b")))
    central = shared.groupBy("digest").agg(F.sum("times").alias("blocks"))
    members = settled(families.select(F.col("node").alias("digest"), F.col("root").alias("family")).join(classes_left, "digest").join(central, "digest"))
    members = grouped(members)
    narrow = settled(members)
    members = stored(sets_of(texts, key, narrow, width), "shingle-sets")

    groups = narrow.select("family", "group").distinct()
    large = small(settled(groups.where("group = 1").select("family")))

    def sent(asking: DataFrame) -> DataFrame:
        """The asking texts of each family, sent to all of its groups."""
        return asking.drop("group").join(groups, "family").withColumn("asking", F.lit(True))

    central_first = Window.partitionBy("family").orderBy(F.desc("blocks"), "digest")
    hubs = narrow.join(large, "family").withColumn("place", F.row_number().over(central_first)).where(F.col("place") <= HUBS).select("digest")
    asking = sent(members.join(small(settled(hubs)), "digest", "left_semi"))
    links = settled(links_within(members.withColumn("asking", F.lit(False)).unionByName(asking), ["family", "group"], percent))

    # In families of several groups, whatever isn't connected to the largest component yet asks all groups that qualify.
    rest = unconnected(members.join(large, "family"), links, percent)
    if not rest.isEmpty():
        asked = settled(qualifying(rest, members.join(large, "family"), percent))
        asked = settled(numbered(asked, ["family", "group"], ["digest"], "rank").withColumn("slice", F.floor(F.col("rank") / GROUP)).drop("rank"))
        opened = members.join(asked.select("family", "group", "slice").distinct(), ["family", "group"]).withColumn("asking", F.lit(False))
        asking = rest.drop("group").join(asked, ["family", "digest"]).withColumn("asking", F.lit(True))
        links = links.unionByName(links_within(opened.unionByName(asking), ["family", "group", "slice"], percent))

    roots = components(links).withColumnsRenamed({"node": "digest"})
    least = roots.join(classes, "digest").groupBy("root").agg(F.min("key").alias("component"))
    named = classes.join(roots, "digest", "left").join(least, "root", "left").select("digest", F.coalesce("component", "key").alias("component"))
    return rows.select("key", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component")
    )


def one_of_each(texts: DataFrame, key: str, width: int, percent: int) -> DataFrame:
    """The rows whose key is the smallest of their component, unchanged. Rows that repeat such a key stay with it; so do rows without a key."""
    others = similar_sets(texts, key, width, percent).where(F.col("component") < F.col(key)).select(F.col(key).alias("key"))
    return texts.select(F.struct("*").alias("row"), F.col(key).alias("key")).join(small(settled(others)), "key", "left_anti").select("row.*")


def unconnected(members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The members outside their family's largest component that may still have a link there.

    A text can share only those shingles that another text of the family has, too.
    """
    roots = components(links).withColumnsRenamed({"node": "digest"})
    placed = members.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    sizes = placed.groupBy("family", "root").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("family").agg(F.max_by("root", F.struct("size", "root")).alias("root"))
    outside = placed.join(main, ["family", "root"], "left_anti").drop("root")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, len(batch), GROUP):
                family, digest, sets = (column.slice(at, GROUP) for column in batch.columns)
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in sets]
                lengths = [len(x) for x in sets]
                family = np.repeat(family.to_numpy().view(np.uint64), lengths)
                yield mixed(np.concatenate(sets) + family * STEP), np.repeat(digest.to_numpy(), lengths)

    amount = members.agg(F.sum("n_shingles")).first()[0] or 0
    common = meetings(members.select("family", "digest", "shingles"), shingles, amount, counting=True).groupBy("digest").agg(F.sum("times").alias("common"))
    smallest = members.groupBy("family").agg(F.min("n_shingles").alias("smallest"))
    least = F.greatest(F.col("smallest"), F.ceil(F.col("n_shingles") * percent / 100))
    enough = (100 + percent) * F.col("common") >= percent * (F.col("n_shingles") + least)
    return settled(outside.join(common, "digest").join(smallest, "family").where(enough).drop("common", "smallest"))


def link_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that links of 90 % similar sets of three-word shingles connect.

    One row per row of ``documents``: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to. Null and empty texts have no shingles
    and are their own component. Repeated rows share a component; other columns are ignored.
    """
    rows = similar_sets(documents(spark, tables), "doc_id", 3, 90)
    return rows.withColumnRenamed("component", "component_id")
