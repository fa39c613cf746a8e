"""Quality rules for web text, as one Spark projection.

``measures`` turns whole texts into counts; ``THRESHOLDS`` is a table of
bounds on ratios of those counts; ``passes`` compiles the table into a single
boolean column. Everything is built-in column expressions: no shuffle, no
Python in tasks, and a text is only ever held in its own row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprof.llm.columns import SPACE, let

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: Very common short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with on by this are "
    "der die das und in zu den ist von mit sich auf für nicht ein eine "
    "le la les de des et en un une du que qui dans pour sur est "
    "el los las y en un una que del por con para se su al es"
).split()


@dataclass(frozen=True)
class Threshold:
    """Texts pass when ``top / bottom`` lies within ``low`` and ``high``; a zero ``bottom`` passes."""

    rule: str
    top: str
    bottom: str
    low: float | None = None
    high: float | None = None


#: The rules of :func:`passes`, on the columns of :func:`measures`.
THRESHOLDS = (
    Threshold("mean_word_length", "word_chars", "n_words", low=2, high=15),
    Threshold("symbols_per_word", "n_symbols", "n_words", high=0.3),
    Threshold("exclamation_marks_per_word", "n_exclaimed", "n_words", high=0.3),
    Threshold("repeated_line_share", "n_dup_lines", "n_lines", high=0.5),
    Threshold("stop_word_share", "n_stop_words", "n_words", low=0.02),
)


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """How many of ``words`` lie in a ``width``-word window that occurs twice or more.

    Windows are compared by hash. Texts whose windows all differ, the usual
    case, stop after one pass; for the others the hashes are sorted with their
    places, neighbours compared, and the covered words counted once each.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (width - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))

    def neighbours(pairs: Column) -> Column:
        """The places, in order, of hashes that a neighbour in hash order equals."""
        same = F.transform(
            pairs,
            lambda x, k: F.when(
                (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"]), x["i"]
            ),
        )
        return F.array_sort(F.filter(same, lambda i: i.isNotNull()))

    def covered(places: Column) -> Column:
        """Words in the windows that start at ``places``."""
        steps = F.transform(places, lambda i, k: F.least(F.coalesce(F.get(places, k + 1) - i, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(all_hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(all_hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(let(pairs, neighbours), covered)

    return F.when(F.size(words) <= width, F.lit(0).cast("long")).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(repeated(h)))
    )


def measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with its counts added; a null text counts as empty.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (see
    :func:`repeated_window_words`), ``n_lines`` (lines with a word),
    ``n_stop_words`` and ``n_exclaimed``, all long. Columns of these names are
    replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    counts = {
        "n_words": lambda t: F.size(t["words"]),
        "word_chars": lambda t: F.char_length(F.translate(t["text"], " \t\n\x0b\x0c\r", "")),
        "n_symbols": lambda t: F.char_length(t["text"]) - F.char_length(F.translate(t["text"], SYMBOLS, "")),
        "n_dup_lines": lambda t: F.size(t["lines"]) - F.size(F.array_distinct(t["lines"])),
        "n_repeat_words": lambda t: repeated_window_words(t["words"]),
        "n_lines": lambda t: F.size(t["lines"]),
        "n_stop_words": lambda t: F.size(F.filter(t["words"], lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_exclaimed": lambda t: F.char_length(t["text"]) - F.char_length(F.translate(t["text"], "!", "")),
    }
    kept = [c for c in docs.columns if c not in counts]
    parts = F.struct(
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\n\x0b\x0c\r", "") != "").alias("lines"),
    )
    counted = let(parts, lambda t: F.struct(*[make(t).cast("long").alias(name) for name, make in counts.items()]))
    hidden = "_counts"
    while hidden in docs.columns:
        hidden += "_"
    return docs.withColumn(hidden, counted).select(*[F.col(f"`{c}`") for c in kept], *[F.col(hidden)[c].alias(c) for c in counts])


def passes(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """One boolean column: true for rows of :func:`measures` within every threshold."""
    good = F.lit(True)
    for rule in thresholds:
        ratio = F.col(rule.top) / F.when(F.col(rule.bottom) > 0, F.col(rule.bottom))
        if rule.low is not None:
            good = good & F.coalesce(ratio >= rule.low, F.lit(True))
        if rule.high is not None:
            good = good & F.coalesce(ratio <= rule.high, F.lit(True))
    return good
