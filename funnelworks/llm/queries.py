"""Corpus jobs over a folder of tables, each applied to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.bpe import read_vocabulary, round_trip
from funnelworks.llm.labelled import held_out
from funnelworks.llm.line_rules import clean_lines
from funnelworks.llm.near_copies import near_copies
from funnelworks.llm.near_vectors import near_vectors
from funnelworks.llm.packing import pack_documents
from funnelworks.llm.quality_model import fit_quality, score_quality
from funnelworks.llm.rank_encoding import decode_ranked, encode_ranked, read_ranks
from funnelworks.llm.repeats import remove_repeats
from funnelworks.llm.shards import number_in_shards, rendezvous_shard
from funnelworks.llm.token_alignment import align_tokens, count_links, score_links
from funnelworks.llm.toxicity import fit_toxicity, score_toxicity
from funnelworks.llm.url_filter import judge_urls
from funnelworks.llm.word_runs import collapse_runs
from funnelworks.sources.tables import fresh_folder

N_SHARDS = 40
#: Bytes that a stored document takes beside its text.
ROW_BYTES = 16

ALLOW = ("com/", "www.example.com/en/")
BLOCK = ("example.com/en/", "net/es/", "net/fr/")


#: Files of the folder in TOKENIZER_DIR.
VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def vocabulary_path(name: str = VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places all documents in 40 shards by their key, and says where each would be in 41."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * N_SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (N_SHARDS + 1)).alias("grown_shard"),
    )
    return number_in_shards(placed)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for toxicity with a model learnt from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, folder, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for quality with a model learnt from the labels that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts words, marks and repetition of every document, and judges it line by line."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words", "base_failed", "kept"
    )


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every page's address by the allow and block rules."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), ALLOW, BLOCK).drop("url")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes it again, and returns digests of both."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return round_trip(docs, read_vocabulary(str(vocabulary_path()))).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Lays all documents out in sequences of at most 1024 tokens, with a digest of each piece's ids."""
    return pack_documents(_table(spark, folder, "documents"), read_vocabulary(str(vocabulary_path())), with_ids=False)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Removes all 20-word sequences that occur earlier in the documents, and returns a digest of what is left."""
    docs = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("kept_text", r"[ \t\n\x0B\f\r]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents connected by a similarity of 0.9 on three-word shingles."""
    return near_copies(_table(spark, folder, "documents"), words=3, threshold=0.9)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links all embeddings of one label from a cosine similarity of 0.98 on."""
    return near_vectors(_table(spark, folder, "embeddings"))


def document_ranked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document by ranks and decodes it again, and returns digests of both."""
    ranks = read_ranks(str(vocabulary_path(RANKS)))
    docs = encode_ranked(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_ranked(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Aligns the tokens of two tokenizers in every document, and scores the links against the corpus.

    The links are stored once, so that no text is encoded again for the scores.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, str(vocabulary_path()), str(vocabulary_path(PIECES))).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    path = fresh_folder(spark, "token-links")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    links = spark.read.parquet(path)
    return score_links(links, count_links(links)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Finds periodic runs in every document, and returns the strongest one with digests of all runs and of what is left."""
    found = collapse_runs(docs)
    stronger = lambda best, r: F.when(best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best)
    run = "struct<start:long,length:long,period:long>"
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    words = F.trim(F.regexp_replace("collapsed_text", r"[ \t\n\x0B\f\r]+", " "))
    return found.withColumn("best", F.aggregate("runs", F.lit(None).cast(run), stronger)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(words.cast("binary"), 256).alias("collapsed_sha256"),
    )
