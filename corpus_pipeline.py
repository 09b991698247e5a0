"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before wrote. The last returns the training
sequences, one row per piece of a document with its token ids and its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.bpe import read_vocabulary
from funnelworks.llm.line_rules import clean_lines
from funnelworks.llm.near_copies import near_copies
from funnelworks.llm.packing import pack_documents
from funnelworks.llm.queries import vocabulary_path
from funnelworks.llm.repeats import remove_repeats
from funnelworks.llm.toxicity import fit_toxicity, score_toxicity
from funnelworks.sources.tables import fresh_folder


def _with_text(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The documents with a new text and its length."""
    new = {"text": F.col(text)} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in columns else {})
    return docs.withColumns(new).select(*columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes failing lines, and documents that fail or lose too much."""
    return _with_text(clean_lines(docs).where("kept"), "clean_text", docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that a model of the labelled ones takes for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the smallest id.

    Ids may be missing or shared, so a row is known by its place in the stored
    files. Among rows with one id the place decides; those without come last.
    """
    place = {"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    placed = docs.withColumns(place)
    rows = placed.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *place).alias("place"), "text")
    copies = near_copies(rows, "place").where("component_id <> place").select("place._file", "place._row")
    return placed.join(copies, [*place], "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages of 20 words or more that an earlier document holds too."""
    return _with_text(remove_repeats(docs), "kept_text", docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of at most 1024."""
    return pack_documents(docs, read_vocabulary(str(vocabulary_path())))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
