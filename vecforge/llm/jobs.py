"""The corpus operators applied to a folder of tables, one report row per document, page or match.

Each job is called with (spark, folder). Texts themselves are summarised by
counts and SHA-256 digests, so that results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecforge.llm.decontamination import mark_overlaps
from vecforge.llm.fill_middle import fill_in_middle, restore_text
from vecforge.llm.forest_search import nearest_neighbors
from vecforge.llm.html_text import extract_main_text
from vecforge.llm.language import fit_language, identify_language
from vecforge.llm.near_duplicates import near_duplicate_groups
from vecforge.llm.ngram_scores import fit_ngrams, score_texts
from vecforge.llm.packing import pack_documents
from vecforge.llm.pieces import round_trip
from vecforge.llm.sampling import fold, labelled_sample
from vecforge.llm.secret_scan import PATTERNS, find_secrets, spans_text
from vecforge.llm.toxicity import ROWS_PER_LABEL, fit_toxicity, score_toxicity
from vecforge.llm.url_reputation import judge_urls
from vecforge.llm.whitening import fit_whitening, whiten
from vecforge.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def is_contaminated(overlap: str = "overlap"):
    """At least one word in twenty stands in a benchmark passage."""
    part = F.col(overlap)
    return (part["n_hit"] > 0) & (20 * part["n_hit"] >= part["n_words"])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labelled ones."""
    docs, held_out = _texts(spark, tables_dir), fold("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out & F.col("toxic").isin(0, 1))
    # Few labels are used, so their texts are picked in one pass and no text is shuffled.
    sample = labelled_sample(labels, "toxic", "doc_id", ROWS_PER_LABEL)
    scored = score_toxicity(docs, fit_toxicity(docs.join(F.broadcast(sample), "doc_id")), output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    encoded = round_trip(_texts(spark, tables_dir), piece_model()).select("doc_id", "round_trip.*")
    return encoded.select(
        "doc_id", F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", *(F.col("judged")[c].alias(c) for c in ("host", "path", "rule", "verdict", "share")))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return nearest_neighbors(read_table(spark, tables_dir, "embeddings"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words in benchmark passages and whether it counts as contaminated."""
    marked = mark_overlaps(_texts(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    part = F.col("overlap")
    return marked.select(
        "doc_id", part["n_words"].alias("n_words"), part["n_hit"].alias("n_hit"),
        F.size(part["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(part["items"], ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    found = identify_language(docs.drop("lang"), fit_language(docs.where(~held_out)))
    part = F.col("language")
    return found.select("doc_id", held_out.alias("held_out"), part["lang"].alias("lang_pred"), part["score"].alias("score"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts per pattern and all spans."""
    found = find_secrets(_texts(spark, tables_dir)).select("doc_id", "secrets")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *(count(k).alias(f"n_{p[0]}") for k, p in enumerate(PATTERNS)),
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return near_duplicate_groups(_texts(spark, tables_dir))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability, learnt from nine tenths of them."""
    docs, held_out = _texts(spark, tables_dir), fold("doc_id", 10) == 0
    model = fit_ngrams(docs.where(~held_out))
    part = F.col("lm")
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), part["n_tokens"].alias("n_tokens"), part["n_known"].alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), part["base_score"].alias("base_score"), part["score"].alias("score"),
    )


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle example: cuts, form and digests of the example and the text restored from it."""
    made = fill_in_middle(_texts(spark, tables_dir))
    part = F.col("example")
    return made.select(
        "doc_id", part["units"].alias("n"), part["form"].alias("form"), part["prefix_chars"].alias("prefix_chars"),
        part["middle_chars"].alias("middle_chars"), F.sha2(part["text"], 256).alias("output_sha256"),
        F.sha2(restore_text(part["text"], part["form"]), 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of a document in a training sequence of at most 4,096 ids, each document ended by id 2."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(_texts(spark, tables_dir), tokenizer, end=2)
    length = F.octet_length("ids").cast("long") / 4
    return packed.select(
        "doc_id", "start", length.cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 16 main directions, one row each, with figures on the fit."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(e)) for e in (model.explained if model else [0.0])))
    rows = whiten(vectors, model).select("vec_id", "whitened.deviation", F.posexplode("whitened.components").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.vectors if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
