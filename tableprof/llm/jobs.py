"""Jobs of ``(spark, folder)`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprof.llm import (
    alignment,
    chat,
    decontaminate,
    extract,
    filter_audit,
    licenses,
    lines,
    neardup,
    packing,
    quality,
    rules,
    secrets,
    toxicity,
)
from tableprof.sources.tables import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules.

    ``base_failed`` marks texts that are too short or mostly repeated windows;
    ``kept`` also asks for the ratios of the threshold table.
    """
    counted = rules.measures(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & rules.passes()).alias("kept"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.placed(
        packing.token_pieces(
            read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _scored(spark: SparkSession, data_dir: str, kind, folds: int, held: int, bound: float) -> DataFrame:
    """Every document scored by a model of ``kind`` that never saw labels of fold ``held``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held, F.lit(False))
    model = kind.train(docs, read_table(spark, data_dir, "labels"), chosen=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), kind.score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= bound).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out for evaluation."""
    return _scored(spark, data_dir, quality, 4, 2, quality.GOOD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out for evaluation."""
    return _scored(spark, data_dir, toxicity, 5, 0, 0.5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    hits = decontaminate.benchmark_hits(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract.main_texts(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted into training windows and read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chat.read_back(chat.training_windows(conversations, tokenizer))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of each pattern and the spans of all kinds."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind, *_ in secrets.PATTERNS
    ]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.written(base).cast("binary"), 256).alias("base_sha256"),
        secrets.written(F.col("secrets")).alias("spans"),
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    return lines.deduplicate_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or whose notices it holds.

    ``score`` is 1 where a license is named, else the share of a notice's words
    in the line that matches it best, and 0 without any.
    """
    found = licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    own = F.col("licenses")
    labels = F.array_sort(F.array_distinct(F.concat(own["named"], own["notices"]["label"])))
    best = F.coalesce(F.array_max(own["notices"]["containment"]), F.lit(0.0))
    return found.select(
        "doc_id",
        own["n_words"].alias("n_words"),
        own["n_named"].alias("n_base"),
        own["first_word"].alias("first_word"),
        own["last_word"].alias("last_word"),
        F.array_join(own["named"], ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(own["n_named"] > 0, 1.0).otherwise(best).alias("score"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from the documents, for every order of the filters."""
    cells = filter_audit.failure_cells(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), read_table(spark, data_dir, "labels")
    )
    return filter_audit.order_effects(cells)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual its pairs of tokens are."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.alignment_figures(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
