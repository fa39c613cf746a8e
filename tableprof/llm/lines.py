"""Removing lines that repeat an earlier line, exactly or with a few words changed.

Lines are sequences of words. A line goes if an earlier one has the same words
or differs by few enough edits, each a word inserted, left out or replaced: one
for every ``near_words`` words of the shorter line. Earlier means a smaller
document id, then a smaller place in the document.

Near copies are found by an exact join on runs of words. An edit changes only runs
that overlap, so of the runs of a line, in an order that is the same for all lines,
the first few always hold one that a near copy shares. Runs have five words, as
unrelated lines seldom share so many in a row. Lines that share such a run are
compared with the earliest of them, and those that aren't its near copies with
all earlier ones; word counts and bitmaps rule out most pairs before the edits
are counted on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprof.checkpoint import materialize
from tableprof.llm.columns import free_name, let

LINE = ["h1", "h2"]
#: Rows of two numbers that are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _words(line: Column) -> Column:
    """The words of one line; splitting at a plain space is much faster than at a pattern."""
    others = "\t\x0b\x0c\r"
    odd = F.contains(line, F.lit(others[0]))
    for space in others[1:]:
        odd = odd | F.contains(line, F.lit(space))
    return F.array_remove(F.split(F.when(odd, F.translate(line, others, " " * len(others))).otherwise(line), " "), "")


def _marks(tokens: Column, near_words: int) -> Column:
    """Hashes of some runs of words; two lines within their edits share at least one.

    Runs are taken by their hashes, smallest first, until more of them stand apart
    than the line may have edits, so that one of these outlives the edits.
    """
    width = max(1, min(5, near_words // 2))  # short enough that some run outlives the edits of the shortest line
    places = (1 << 10) - 1  # the lowest bits of a run's number hold its place

    def numbered(codes: Column) -> Column:
        def run(own: Column, at: Column) -> Column:
            for k in range(1, width):
                own = own + F.get(codes, at + k)
            return F.shiftleft(own.bitwiseAND((1 << 53) - 1), 10) + F.least(at, F.lit(places))

        return F.transform(codes, run)  # null where the line ends within the run

    def first(runs: Column, edits: Column) -> Column:
        def add(apart: Column, run: Column) -> Column:
            def overlaps(at: Column) -> Column:
                return F.exists(apart, lambda other: F.abs(other.bitwiseAND(places) - at) < width)

            full = F.size(apart) > edits
            return F.when(full, apart).when(let(run.bitwiseAND(places), overlaps), apart).otherwise(F.array_append(apart, run))

        def until_last(apart: Column) -> Column:
            return F.when(F.size(apart) > edits, F.filter(runs, lambda run: run <= F.element_at(apart, -1))).otherwise(runs)

        return let(F.aggregate(runs, F.array().cast("array<bigint>"), add), until_last)

    def chosen(edits: Column) -> Column:
        codes = F.transform(tokens, lambda word: F.shiftrightunsigned(F.xxhash64(word), 11))  # the sum of five is a long
        runs = F.sort_array(F.array_compact(let(codes, numbered)))
        enough = F.slice(runs, F.lit(1), width * edits + 1)  # the edits can't change so many
        short = F.size(tokens) <= places  # the search for places takes long in long lines
        return let(enough, lambda runs: F.when(short, first(runs, edits)).otherwise(runs))

    runs = let(F.floor(F.size(tokens) / near_words).cast("int"), chosen)
    return F.array_distinct(F.transform(runs, lambda run: F.shiftright(run, 10)))


def _bitmap(tokens: Column) -> Column:
    """For 256 parts of the hash range, whether an odd number of the words lies there."""
    one = F.lit(1).cast("long")

    def part(k: int) -> Column:
        def flip(bits: Column, word: Column) -> Column:
            place = F.hash(word)
            bit = F.call_function("shiftleft", one, F.shiftright(place, 2).bitwiseAND(63))
            return F.when(place.bitwiseAND(3) == k, bits.bitwiseXOR(bit)).otherwise(bits)

        return F.aggregate(tokens, F.lit(0).cast("long"), flip)

    return F.array(*[part(k) for k in range(4)])


def _letters(tokens: Column, seed: int) -> Column:
    """A text with one character for each word, equal for equal words."""
    code = F.transform(tokens, lambda w: F.hex(F.xxhash64(F.lit(seed), w).bitwiseAND(0x7FFFF) + 0x10000))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(code, "000"))), "UTF-32")


def _likely(rows: DataFrame, key: str, keys: DataFrame, n: int) -> DataFrame:
    """``rows`` whose ``key``, a hash, is among the ``n`` ``keys``, and less than an eighth of the others.

    Every task gets a bitmap with eight places or more for each key instead of the keys.
    """
    parts = 1 << (n // 512).bit_length()  # of 64 numbers of 64 bits
    place = F.col(key).bitwiseAND((parts << 12) - 1)
    part, number, bit = F.shiftright(place, 12), F.shiftright(place, 6).bitwiseAND(63).cast("int"), place.bitwiseAND(63).cast("int")
    ones = keys.select(part.alias("part"), number.alias("number"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    known = ones.groupBy("part", "number").agg(F.bit_or("bits").alias("bits")).groupBy("part")
    known = known.agg(F.map_from_entries(F.collect_list(F.struct("number", "bits"))).alias("known"))
    every = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.coalesce(F.try_element_at("known", k), F.lit(0).cast("long")))
    bitmap = F.broadcast(known.select("part", every.alias("bitmap")))
    return rows.withColumn("part", part).join(bitmap, "part").where(F.getbit(F.get("bitmap", number), bit) == 1).select(rows.columns)


def _matched(rows: DataFrame, keys: DataFrame, on: list[str], share: int = 1) -> DataFrame:
    """``rows`` joined to stored ``keys`` by hashes; if these are many, most rows without a match aren't shuffled.

    ``share`` times as many keys as rows of two numbers are sent to every task.
    """
    n = keys.count()
    return rows.join(F.broadcast(keys), on) if n <= share * BROADCAST_ROWS else _likely(rows, on[0], keys, n).join(keys, on)


def near_copies(candidates: DataFrame, shared: DataFrame, near_words: int) -> DataFrame:
    """``h1, h2`` of lines within their edits of an earlier line.

    ``candidates`` holds each different line once: ``h1, h2`` (its hashes),
    ``first`` (where it first stands, sortable) and ``tokens`` (its words).
    ``shared`` lists each ``run`` that several of them have.
    """
    tokens = F.col("tokens")
    known = materialize(
        candidates.select(
            *LINE,
            F.struct("first", *LINE, F.size(tokens).alias("n"), _bitmap(tokens).alias("bits")).alias("line"),
            _marks(tokens, near_words).alias("runs"),
            F.array(_letters(tokens, 0), _letters(tokens, 1)).alias("letters"),  # two, as words may share a character
        )
    )
    places = _matched(known.select("line", F.explode("runs").alias("run")), shared, ["run"], 4)

    def edits(a: str, b: str) -> Column:
        return F.floor(F.least(f"{a}.n", f"{b}.n") / near_words).cast("int")

    def verified(pairs: DataFrame) -> DataFrame:
        """The later lines of those pairs of ``line`` and ``other`` that are within their edits."""
        apart = (F.bit_count(F.get("line.bits", F.lit(k)).bitwiseXOR(F.get("other.bits", F.lit(k)))) for k in range(4))
        bound = edits("line", "other")
        close = (F.abs(F.col("line.n") - F.col("other.n")) <= bound) & (sum(apart, F.lit(0)) <= 2 * bound)
        chosen = materialize(
            pairs.where((F.col("other.first") < F.col("line.first")) & close)
            .select("line.h1", "line.h2", F.col("other.h1").alias("p1"), F.col("other.h2").alias("p2"), bound.alias("bound"))
            .distinct()
        )
        others = known.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("letters").alias("earlier"))
        others = _matched(others, chosen.select("p1", "p2").distinct(), ["p1", "p2"])  # only the words of chosen lines are shuffled
        texts = _matched(known.select(*LINE, "letters"), chosen, LINE).join(others, ["p1", "p2"])
        same = [F.call_function("levenshtein", F.get("letters", F.lit(k)), F.get("earlier", F.lit(k)), F.col("bound")) >= 0 for k in (0, 1)]
        return texts.where(same[0] & same[1]).select(*LINE).distinct()

    earliest = F.min("line").over(Window.partitionBy("run"))  # a join would shuffle all places twice
    found = materialize(verified(places.withColumn("other", earliest)))
    rest = places.join(found, (F.col("line.h1") == F.col("h1")) & (F.col("line.h2") == F.col("h2")), "left_anti")
    return found.unionAll(verified(rest.join(places.select("run", F.col("line").alias("other")), "run")))


def deduplicate_lines(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_words: int = 5, near_words: int = 10
) -> DataFrame:
    """``docs`` without repeated lines, and ``n_lines_removed``.

    Lines of fewer than ``min_words`` words always stay; those of ``near_words``
    or more also go if they nearly repeat an earlier one, with one edit allowed
    for every ``near_words`` words. Rows with equal id and
    text count as one document, so repeated rows keep the same lines; null ids
    come first. Null and empty texts stay as they are. Columns of ``docs`` keep
    their names; an existing ``n_lines_removed`` is replaced.
    """
    docs = docs.drop("n_lines_removed")
    doc, gone = free_name(docs, "_doc"), free_name(docs, "_removed")
    known_id = F.col(id_column).isNotNull()  # equality of structs treats null fields as equal, so null ids join
    owner = F.struct(known_id.alias("known"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("t"))

    def hashed(least: int) -> DataFrame:
        split = docs.select(owner.alias("doc"), F.posexplode(F.split(text_column, "\n")).alias("at", "line"))
        return (
            split.withColumn("tokens", _words(F.col("line")))
            .where(F.size("tokens") >= least)
            .select("doc", "at", F.xxhash64("tokens").alias("h1"), F.xxhash64(F.lit(1), "tokens").alias("h2"), "tokens", "line")
        )

    runs = F.when(F.size("tokens") >= near_words, _marks(F.col("tokens"), near_words)).alias("runs")
    lines = materialize(hashed(min_words).select(*LINE, F.struct("doc", "at").alias("first"), runs))
    places = lines.select(*LINE, "first")

    marked = lines.select(*LINE, F.explode("runs").alias("run"))
    shared = materialize(marked.groupBy("run").agg(F.min("h1").alias("x"), F.max("h1").alias("y")).where("x != y").select("run"))
    chosen = materialize(_matched(marked, shared, ["run"], 4).select(*LINE).distinct())
    texts = hashed(near_words).drop("tokens")  # as an array, words take several times the disk of their line
    candidates = (
        _matched(texts, chosen, LINE)
        .groupBy(*LINE)
        .agg(F.min(F.struct("doc", "at")).alias("first"), F.any_value("line").alias("line"))
        .select(*LINE, "first", _words(F.col("line")).alias("tokens"))
    )
    near = near_copies(candidates, shared, near_words)

    # lines to remove: all places but the earliest of a repeated line, and every place of a near copy
    repeated = places.groupBy(*LINE).agg(F.min("first").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    targets = materialize(repeated.unionByName(near, allowMissingColumns=True))
    targets = F.broadcast(targets) if targets.count() <= BROADCAST_ROWS else targets
    removed = (
        places.join(targets, LINE)
        .where(F.col("earliest").isNull() | (F.col("first") > F.col("earliest")))
        .groupBy(F.col("first.doc").alias(doc))
        .agg(F.collect_set("first.at").alias(gone))
    )
    removed = materialize(removed)
    if (removed.agg(F.sum(F.size(gone) + 4)).first()[0] or 0) <= 8 * BROADCAST_ROWS:
        removed = F.broadcast(removed)
    kept = F.array_except(F.sequence(F.lit(0), F.size(F.split(text_column, "\n")) - 1), gone)
    parts = F.split(text_column, "\n")
    joined = docs.withColumn(doc, owner).join(removed, doc, "left")
    text = F.when(F.col(gone).isNull(), F.col(text_column)).otherwise(_chosen(parts, kept))
    return joined.select(
        *[text.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_lines_removed"),
    )


def _chosen(parts: Column, places: Column) -> Column:
    """The ``parts`` at ``places``, joined by line feeds."""
    return let(parts, lambda all_parts: F.array_join(F.transform(places, lambda i: F.get(all_parts, i)), "\n"))
