"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document is the set of its shingles, runs of a few words; two documents link
when their sets' intersection is a large enough share of their union (by default
0.9, on three-word shingles). The join is exact:

* documents with equal sets form one class, and classes with equal size and
  equal prefixes (their rarest shingles) form one group, so only groups are
  matched on shared prefix shingles;
* buckets of groups that share a shingle are expanded to their classes, and
  links are verified on the whole sets;
* first each class is compared with one hub of its buckets, which joins most
  copies into components at one comparison each; then all pairs that are still
  in different components and pass the size and bitmap filters are compared.

Pairs within a component are never listed, so a large group of copies costs
about one comparison for each member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize

#: An odd multiplier; its powers make a shingle's hash depend on the order of its words.
_ORDER = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
#: The bits of a shingle's hash that tell the length of its words.
_LENGTH = np.uint64(63)
#: Shingles in at least this share of a batch's documents (three at least) count as frequent.
FREQUENT = 0.002
#: Most frequent shingles that are sent to every task.
MOST_FREQUENT = 1_000_000
#: Ids of compared documents that are sent to every task; more are joined by id.
BROADCAST_ROWS = 500_000
#: Sets that are compared with one other in the same place.
FOLLOWERS = 1000


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of the distinct ``width``-word shingles, sorted.

    Words end at ASCII white space and are compared with A-Z in lower case. A
    text of fewer words is one shingle; one without words has none. The last six
    bits of a hash are smaller the longer the shingle's words are: long words are
    rare ones, so shingles in order of these bits come roughly rarest first.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    n = max(1, len(words) - width + 1) if words else 0
    total, chars = np.full(n, min(len(words), width), "uint64"), np.zeros(n, "int64")
    sizes = np.fromiter(map(len, words), "int64", len(words))
    for k in range(min(width, len(words))):
        total += _scrambled(hashes[k : k + n]) * np.uint64(pow(_ORDER, k + 1, 2**64))
        chars += sizes[k : k + n]
    return np.unique(_scrambled(total) & ~_LENGTH | (63 - np.minimum(chars, 63)).astype("uint64"))


def long_from(percent: int) -> int:
    """Shingles from which a set is told from others by 256 counts, as its 256 bits say too little.

    Unrelated sets differ in about half of the bits, seldom in fewer than 84. Two sets
    of this size may differ in as many shingles and still link.
    """
    return 42 * (100 + percent) // (100 - percent)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view("int64")


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Hashes of shingles that many documents share, the most frequent last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, width) for text in batch.column(0).to_pylist()]
            found, n = np.unique(np.concatenate([np.zeros(0, "uint64"), *sets]), return_counts=True)
            often = n >= max(3, FREQUENT * len(sets))
            yield pa.RecordBatch.from_arrays([pa.array(_signed(found[often])), pa.array(n[often])], ["shingle", "n"])

    n_docs = docs.count()
    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counts.where(F.col("n") >= max(3, FREQUENT * n_docs / 4)).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT)
    rows = often.toPandas()
    return rows["shingle"].to_numpy("int64").view("uint64")[::-1]


def described(docs: DataFrame, frequent: np.ndarray, percent: int, width: int) -> DataFrame:
    """``doc_id, text_hash, n, class, group, bits, prefix, counts`` of each document.

    ``class`` identifies the set, ``group`` its size and prefix. ``prefix`` are
    the rarest shingles, enough that linked documents share one. ``bits`` tells
    for 256 parts of the hash range whether the set has an odd number there;
    ``counts`` has these numbers, up to 127, for sets of :func:`long_from` shingles or more.
    """
    order = np.argsort(frequent, kind="stable")
    ordered = frequent[order]
    long = long_from(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                own = shingles(text, width)
                n = len(own)
                place = np.searchsorted(ordered, own)
                known = place < len(ordered)
                known[known] = ordered[place[known]] == own[known]
                rank = np.zeros(n, "int64")
                rank[known] = order[place[known]] + 1
                prefix = own[np.lexsort((own & _LENGTH, rank))[: n - (percent * n + 99) // 100 + 1 if n else 0]]
                counts = np.bincount((own >> np.uint64(8)) & np.uint64(255), minlength=256)
                bits = np.packbits((counts & 1).astype("uint8")).view("int64")
                counts = np.minimum(counts, 127).astype("int8") if n >= long else None
                rows.append((n, _identity(own, n), _identity(prefix, n), bits.tolist(), _signed(prefix), counts))
            n, kind, group, bits, prefix, counts = zip(*rows, strict=True) if rows else [()] * 6
            longs = pa.list_(pa.int64())
            columns = [pa.array(n, pa.int64()), pa.array(kind, pa.int64()), pa.array(group, pa.int64())]
            columns += [pa.array(bits, longs), pa.array(prefix, longs), pa.array(counts, pa.list_(pa.int8()))]
            names = ["doc_id", "text_hash", "n", "class", "group", "bits", "prefix", "counts"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names)

    schema = "doc_id long, text_hash long, n long, class long, group long"
    schema += ", bits array<long>, prefix array<long>, counts array<tinyint>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(describe, schema)


def _identity(own: np.ndarray, n: int) -> int:
    """One signed number for a set of shingles."""
    return int(_signed(_scrambled(own + np.uint64(n)).sum(dtype="uint64", keepdims=True))[0])


def shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``class, set`` for the classes in ``wanted``, which names a document of each (``doc_id, class``)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(text, width) for text in batch.column(1).to_pylist()]
            # another row may repeat the id with another text
            rows = [(k, _signed(x)) for k, x in zip(batch.column(0).to_pylist(), own, strict=True) if k == _identity(x, len(x))]
            kinds, found = zip(*rows, strict=True) if rows else ((), ())
            columns = [pa.array(kinds, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["class", "set"])

    side = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    texts = docs.join(side, "doc_id").select("class", "text")
    return texts.mapInArrow(sets, "class long, set array<long>")


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps of ``a`` and ``b`` leave room for a link; true for every linked pair."""
    bits = (F.bit_count(F.get(f"{a}.bits", F.lit(k)).bitwiseXOR(F.get(f"{b}.bits", F.lit(k)))) for k in range(4))
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (small * 100 >= large * percent) & (sum(bits, F.lit(0)) * (100 + percent) <= (small + large) * (100 - percent))


def _of_several_groups(rows: DataFrame, key: str) -> DataFrame:
    """The different ``rows`` whose ``key`` occurs with two groups or more; ``rows`` are shuffled once."""
    same = Window.partitionBy(key)
    found = rows.withColumns({"least": F.min("group").over(same), "most": F.max("group").over(same)})
    return found.where("least != most").select(rows.columns).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every linked node, from ``a, b``; a component's name is its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to the larger ones, then to the smaller ones. Stars result, in a
    number of rounds that grows with the logarithm of the nodes.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(small.unionAll(small_least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", percent: int = 90, width: int = 3
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at least
    ``percent`` percent similarity on shingles of ``width`` words, the row's own
    included. Documents without words link with nothing.
    """
    found = grouped(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), percent=percent, width=width)
    return found.select("doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id"))


def grouped(docs: DataFrame, *, percent: int, width: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, keeper`` of every row of ``docs`` (``doc_id, text``).

    ``keeper`` names one row of each group of near duplicates by ``doc_id`` and
    ``text_hash``, as rows may share an id and differ in their texts. It has the
    smallest id; rows without an id are keepers of nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    told = materialize(described(docs, frequent_shingles(docs, width), percent, width))
    full = told.where("n > 0")
    classes = full.groupBy("class").agg(
        F.min(row).alias("first"), F.min("n").alias("n"), F.min("group").alias("group"), F.min(F.col("bits")).alias("bits")
    )

    # groups that share a prefix shingle and whose sizes are near enough, and groups of several classes
    speakers = full.groupBy("group").agg(F.min("doc_id").alias("doc_id"))
    speakers = F.broadcast(speakers) if speakers.count() <= BROADCAST_ROWS else speakers
    tokens = full.join(speakers, ["group", "doc_id"]).select(F.explode("prefix").alias("token"), "group", "n")
    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int")
    banded = (
        _of_several_groups(tokens, "token")
        .select(F.explode(F.array(F.xxhash64("token", band), F.xxhash64("token", band + 1))).alias("bucket"), "group")
    )
    several = classes.groupBy("group").agg(F.count("*").alias("m")).where("m > 1")
    buckets = _of_several_groups(banded, "bucket").unionAll(several.select(F.col("group").alias("bucket"), "group"))
    # kept as dealt out by bucket, so that the steps below need no further shuffle of it
    members = buckets.join(classes, "group").select("bucket", "class", "n", "bits").repartition("bucket").persist()

    long_sets = full.where("counts is not null").groupBy("class").agg(F.min("n").alias("n"), F.min("counts").alias("counts"))

    def near_enough(pairs: DataFrame) -> DataFrame:
        """The pairs without those of long sets whose counts differ by more than a link allows."""
        a, b = (long_sets.select(F.col("class").alias(x), F.struct("n", "counts").alias(f"long_{x}")) for x in "ab")
        apart = F.aggregate(
            F.zip_with("long_a.counts", "long_b.counts", lambda x, y: F.abs(x.cast("int") - y)), F.lit(0), lambda total, x: total + x
        )
        close = apart * (100 + percent) <= (F.col("long_a.n") + F.col("long_b.n")) * (100 - percent)
        return pairs.join(a, "a", "left").join(b, "b", "left").where(F.coalesce(close, F.lit(True))).select("a", "b")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar enough.

        Sets are shuffled once, to where the set of the pair's ``b`` leads; one that many pairs
        name leads in several places, each with a share of them.
        """
        pairs = materialize(near_enough(pairs))
        leaders = pairs.groupBy("b").agg(F.ceil(F.count("*") / FOLLOWERS).alias("shares"))
        share = F.pmod(F.xxhash64("a"), "shares").alias("share")
        follow = pairs.join(leaders, "b").select(F.col("a").alias("class"), "b", share, F.lit(False).alias("leads"))
        lead = leaders.select(
            F.col("b").alias("class"), "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.lit(True).alias("leads")
        )
        roles = materialize(follow.unionAll(lead))
        wanted = roles.select("class").distinct().join(classes, "class").select(F.col("first.doc_id").alias("doc_id"), "class")
        roles = F.broadcast(roles) if roles.count() <= BROADCAST_ROWS else roles
        leader = F.first(F.when(F.col("leads"), F.col("set"))).over(Window.partitionBy("b", "share").orderBy(F.desc("leads")))
        met = shingle_sets(docs, materialize(wanted), width).join(roles, "class").withColumn("other", leader).where("not leads")
        checked = met.withColumn("common", F.size(F.array_intersect("set", "other")))
        alike = 100 * F.col("common") >= percent * (F.size("set") + F.size("other") - F.col("common"))
        return checked.where(alike).select(F.col("class").alias("a"), "b")

    links = None
    place = members.withColumn("component", F.col("class"))
    for turn in range(2):
        ranked = F.struct(F.xxhash64(F.lit(turn), "class").alias("o"), "class", "n", "component", "bits")
        hubs = place.groupBy("bucket").agg(F.min(ranked).alias("hub"))
        pairs = place.alias("own").join(hubs, "bucket").where((F.col("hub.component") != F.col("own.component")) & _alike("own", "hub", percent))
        pairs = pairs.groupBy(F.col("own.class").alias("a")).agg(F.min("hub.class").alias("b"))  # one hub for each class
        found = verified(pairs)
        links = materialize(found if links is None else links.unionAll(found))
        named = components(links)
        small = F.broadcast(named) if named.count() <= BROADCAST_ROWS else named
        place = members.join(small, F.col("class") == F.col("node"), "left").select(
            "bucket", "class", "n", "bits", F.coalesce("component", "class").alias("component")
        )

    mixed = place.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    place = place.join(mixed.select("bucket"), "bucket")
    rest = place.alias("a").join(
        place.alias("b"),
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.class") < F.col("b.class"))
        & (F.col("a.component") != F.col("b.component"))
        & _alike("a", "b", percent),
    ).select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
    named = components(links.unionAll(verified(rest.distinct())))
    members.unpersist()

    joined = classes.join(named, F.col("class") == F.col("node"), "left").select(
        "class", "first", F.coalesce("component", "class").alias("component")
    )
    ids = joined.groupBy("component").agg(F.min("first").alias("keeper"))
    found = joined.join(ids, "component").select("class", "keeper")
    linked = full.select("doc_id", "text_hash", "n", "class").join(found, "class")
    alone = told.where("n = 0").withColumn("keeper", row)
    columns = ["doc_id", "text_hash", F.col("n").alias("n_shingles"), "keeper"]
    return linked.select(columns).unionAll(alone.select(columns))
