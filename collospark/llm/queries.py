"""Training-data operations as functions of a session and a data folder.

The folder holds Parquet tables ``documents`` (doc_id, text, lang, source),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels``
(doc_id, quality).  Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import personal_data as pii
from collospark.llm import decontamination, divergence_audit, line_dedup, merkle_manifest, near_duplicates
from collospark.llm import pu_quality, quality_rules, sentence_pieces, token_files, url_filters, word_tokens
from collospark.session import new_work_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return word_tokens.token_counts(_table(spark, data_dir, "documents"), _tokenizer(WORD_TOKENIZER))


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind and where each span lies.

    ``base_sha256`` is a digest of the e-mail, address, card and phone spans
    alone, to compare runs without exposing positions.
    """
    base = ("email", "ip", "card", "phone")
    found = _table(spark, data_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    sure = F.filter("found", lambda s: s.kind.isin(*base))
    return found.select(
        "doc_id",
        *(_count("found", kind) for kind in base),
        F.sha2(_span_text(sure), 256).alias("base_sha256"), _span_text(F.col("found")).alias("spans"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files, read them back and describe each document.

    Ids follow each other in document order, each document closed by an end
    id; ``ids_crc32`` lets a later reader verify them.
    """
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer(WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids, decode them, and give a digest of both."""
    model = _tokenizer(PIECE_MODEL)
    encoded = _table(spark, data_dir, "documents").select(
        "doc_id", sentence_pieces.encode_pieces(spark, F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", sentence_pieces.decode_pieces(spark, F.col("ids"), model).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, judged against its own language and source."""
    rated = quality_rules.rate_documents(_table(spark, data_dir, "documents"), ["doc_id"])
    return rated.select("row.doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after dropping those that an earlier document holds."""
    cleaned = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"), ["doc_id"])
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by its two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url by rules and by a block list of addresses and hosts without text worth reading."""
    pages = _table(spark, data_dir, "pages")
    return url_filters.filter_urls(pages, URL_RULES, url_filters.thin_addresses(pages))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of every source depart from the other sources of its language."""
    return divergence_audit.audit_sources(_table(spark, data_dir, "documents"))


GOOD_SCORE = 0.7
HELD_OUT = 2  # of the four parts that ids are dealt into


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is good text, learned from labelled good ones and all other text.

    A quarter of the ids is held out: their labels are never read, so the
    scores can be checked against them.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out)
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct().withColumn("trusted", F.lit(True))
    measured = docs.select("doc_id", pu_quality.text_measures(F.col("text")).alias("measures"))
    path = new_work_dir(spark, "text-measures")
    measured.join(good, "doc_id", "left").na.fill(False, ["trusted"]).write.parquet(path)
    measured = spark.read.parquet(path)
    model = pu_quality.fit_quality(measured, pu_quality.estimate_prior(labels))
    scored = measured.select("doc_id", held_out.alias("held_out"), model.score("measures").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in the manifest, checked on copies of which a fifth were changed to lower case."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", divergence_audit.UPPER, divergence_audit.LOWER)
    return merkle_manifest.prove_documents(_table(spark, data_dir, "documents"),
                                           {"text": F.when(changed, lowered).otherwise(F.col("text"))})
