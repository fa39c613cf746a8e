"""Finding secrets in text with patterns and a randomness test battery.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
Any other long token that mixes letters and digits goes through tests of
randomness: an encoding is inferred from its characters, and chi-squared
uniformity over that alphabet, the number of runs above and below its middle
and the serial correlation of neighbours each give a p-value. Ordinary
identifiers fail one of the tests. How strict to be is decided per length class
from the p-values of the whole corpus, by the Benjamini-Hochberg procedure, so
that few random tokens are dismissed and short tokens, on which the tests have
less power, are held to their own bound.

All of it is built-in column expressions: texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprof.llm.columns import let

#: name, pattern, group that must be long enough, its least length
PATTERNS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Tokens that the randomness tests look at.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Alphabets by encoding, each with the pattern its tokens match; the first match counts.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)
#: Upper bounds of the length classes, and steps of log10 p in which p-values are counted.
LENGTHS, P_STEPS = (24, 32, 48, 64, 128), 60


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches: an array of ``start, end, value`` in code points, end exclusive."""
    regex = F.lit(pattern)

    def placed(found: Column) -> Column:
        gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, regex, F.lit(group))
        sizes = F.arrays_zip(
            F.transform(gaps, F.char_length).alias("gap"), F.transform(found, F.char_length).alias("size"), values.alias("value")
        )
        empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
        start = F.struct(F.lit(0).alias("at"), empty.alias("out"))

        def step(state: Column, x: Column) -> Column:
            at = state["at"] + x["gap"]
            span = F.struct(at.alias("start"), (at + x["size"]).alias("end"), x["value"].alias("value"))
            done = F.coalesce(at + x["size"], at)
            return F.struct(done.alias("at"), F.when(x["size"].isNull(), state["out"]).otherwise(F.array_append(state["out"], span)).alias("out"))

        return F.when(F.size(found) == 0, empty).otherwise(F.aggregate(sizes, start, step, lambda state: state["out"]))

    return let(F.regexp_extract_all(text, regex, F.lit(0)), placed)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _two_sided(z: Column) -> Column:
    """The chance of a normal value at least as far from zero as ``z``, within 2 % for the middle range."""
    x = F.least(F.abs(z), F.lit(12.0))
    return 2 / (1 + F.exp(1.5976 * x + 0.070565 * x * x * x))


def randomness_p(token: Column) -> Column:
    """The battery's p-value under the assumption that ``token`` is random in its inferred encoding."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def tests(t: Column) -> Column:
        n, k = F.size(t["codes"]).cast("double"), t["k"].cast("double")
        neighbours = F.slice(t["codes"], F.lit(2), F.size(t["codes"]) - 1)
        squares = F.aggregate(
            F.array_distinct(t["codes"]),
            F.lit(0.0),
            lambda a, c: a + F.pow(F.size(F.filter(t["codes"], lambda x: x == c)).cast("double"), 2),
        )
        chi = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        ups = F.size(F.filter(t["codes"], lambda c: c >= k / 2)).cast("double")
        expected = 2 * ups * (n - ups) / n + 1
        turns = F.zip_with(t["codes"], neighbours, lambda a, b: (a >= k / 2) != (b >= k / 2))
        changes = F.size(F.filter(turns, lambda x: x))
        spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25))
        runs = (changes + 1 - expected) / F.sqrt(spread)
        total, products = _sum(t["codes"]), F.zip_with(t["codes"], neighbours, lambda a, b: a * b)
        mean = total / n
        shared = _sum(F.filter(products, lambda x: x.isNotNull())) - mean * (
            2 * total - F.get(t["codes"], F.lit(0)) - F.get(t["codes"], F.size(t["codes"]) - 1)
        ) + (n - 1) * mean * mean
        variance = _sum(F.transform(t["codes"], lambda c: c * c)) - total * mean
        serial = shared / F.greatest(variance, F.lit(1e-9)) * F.sqrt(n)
        one_sided = F.when(chi > 0, _two_sided(chi)).otherwise(F.lit(1.0))
        return F.least(F.lit(1.0), 3 * F.least(one_sided, _two_sided(runs), _two_sided(serial)))

    def coded(letters: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda c: (F.position(c, letters) - 1).cast("double"))
        return F.struct(codes.alias("codes"), F.char_length(letters).alias("k"))

    return let(let(alphabet, coded), tests)


def _class(size: Column) -> Column:
    return sum((F.when(size > bound, 1).otherwise(0) for bound in LENGTHS), F.lit(0))


def _step(p: Column) -> Column:
    return F.least(F.floor(-4 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(P_STEPS)).cast("int")


def rejection_steps(counts: dict[tuple[int, int], int], share: float) -> list[int]:
    """For each length class, the p-value step from which tokens count as not random.

    Benjamini-Hochberg on counted p-values: the largest step bound ``p`` for
    which ``p * tokens <= share * (tokens at or below p)``.
    """
    bounds = []
    for kind in range(len(LENGTHS) + 1):
        total = sum(n for (c, _), n in counts.items() if c == kind)
        below, bound = 0, P_STEPS + 1
        for step in range(P_STEPS, -1, -1):
            below += counts.get((kind, step), 0)
            if below and 10 ** (-step / 4) * total <= share * below:
                bound = step
        bounds.append(bound)
    return bounds


def find_secrets(docs: DataFrame, text_column: str = "text", *, share: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``start, rank, kind, end`` in order of start and kind.

    Kinds are those of ``PATTERNS`` and ``random``, for tokens that pass the
    battery and overlap no other span. ``share`` bounds the expected share of
    random tokens among those dismissed. A null text counts as empty; a column
    named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    tested = F.transform(
        matches(text, TOKEN), lambda m: F.struct(m["start"], m["end"], _class(m["end"] - m["start"]).alias("c"), _step(randomness_p(m["value"])).alias("p"))
    )
    rows = docs.select(F.explode(tested).alias("t")).groupBy("t.c", "t.p").count().collect()  # classes x steps at most
    bounds = rejection_steps({(r[0], r[1]): r[2] for r in rows}, share)

    def pattern_spans(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(matches(text, pattern, group), lambda m: F.char_length(m["value"]) >= least)
        return F.transform(long_enough, lambda m: _span(m, rank, kind))

    base = F.concat(*[pattern_spans(rank, *rule) for rank, rule in enumerate(PATTERNS)])
    limits = F.array(*[F.lit(b) for b in bounds])

    def with_random(spans: Column) -> Column:
        free = F.filter(
            tested,
            lambda t: (t["p"] < F.get(limits, t["c"]))
            & ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
        )
        new = F.transform(free, lambda t: _span(t, len(PATTERNS), "random"))
        return F.array_sort(F.concat(spans, new))

    return docs.withColumn("secrets", let(base, with_random))


def _span(match: Column, rank: int, kind: str) -> Column:
    """A match as a struct that sorts by start, then kind."""
    return F.struct(
        match["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), match["end"].alias("end")
    )


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
