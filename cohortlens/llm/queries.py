"""The corpus queries: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    decontaminate, language, line_spread, piece_table, quality, section_tokens, similarity_join, toxicity, warc, whitening,
)
from cohortlens.llm.near_vectors import near_vectors as near_vectors_of
from cohortlens.llm.staging import table, texts
from cohortlens.session import work_dir


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of each document."""
    return section_tokens.section_tokens(table(spark, folder, "documents"), section_tokens.default_ranks())


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, lines shown by ten or more sources among differing text cut out."""
    return line_spread.without_widespread_lines(table(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return piece_table.piece_digests(table(spark, folder, "documents"), piece_table.default_model())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, cut into members, and read back by offset."""
    root = work_dir(spark, "warc")
    warc.write_pages(table(spark, folder, "pages"), f"{root}/streams", date="2024-01-01T00:00:00Z")
    warc.normalise(spark, f"{root}/streams", f"{root}/records")
    return warc.read_records(spark, f"{root}/records").select(
        warc.page_key(F.col("record_id")).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        warc.page_key(F.col("refers_to")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from heuristics over all of them."""
    return quality.quality_scores(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fifth document by checksum is held out of learning."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    examples = texts(documents).filter(~held_out).join(labels, "doc_id")
    return toxicity.toxicity_scores(documents, examples).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return similarity_join.similar_documents(table(spark, folder, "documents"), words=3, percent=90)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings within a cosine of 0.95."""
    return near_vectors_of(table(spark, folder, "embeddings"), least=0.95)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it begins."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; every fifth document by checksum is held out of learning."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.detect_languages(documents, documents.select("doc_id", "text", "lang").filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four main components, each of variance 1.

    Vectors count in whole steps of 1/256, so that sums and distances are exact."""
    vector = F.col("embedding")
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * 256))
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    given = table(spark, folder, "embeddings").filter(vector.isNotNull() & ~unusable).select("vec_id", whole.alias("x"))
    return whitening.whitened(given).withColumn("deviation", F.col("deviation").try_cast("bigint"))
