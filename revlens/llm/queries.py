"""The operators applied to whole tables, each returning one compact row per input row.

Every function takes the session and the folder of the tables ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.filter_audit import audit_documents
from revlens.llm.language_id import fit_dictionaries, identify_language
from revlens.llm.mixing import mix_to_targets, tempered_targets, with_topics
from revlens.llm.personal_data import KINDS, personal_data
from revlens.llm.repeated_text import without_repeats
from revlens.llm.sharding import assign_shards
from revlens.llm.similar_texts import similar_documents
from revlens.llm.source_divergence import audit_sources
from revlens.llm.subword_dropout import encode_pieces
from revlens.llm.token_counts import count_tokens
from revlens.llm.vector_links import link_vectors
from revlens.llm.vector_search import nearest_by_product
from revlens.llm.warc import read_archive, write_archive
from revlens.session import materialize, scratch_path

SHARDS = 24
TOKEN_LIMIT = 512


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _bytes(text: str = "text"):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in 24 shuffled shards whose row counts differ by one at most.

    ``grown_shard`` is null: with another shard count, every row is dealt anew.
    """
    sizes = _table(spark, tables, "documents").select(
        "doc_id", (_bytes() + 8).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(sizes, ["doc_id", "text_crc32", "size"], SHARDS, seed=20)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and byte-pair tokens of every document, and whether it exceeds 512 tokens."""
    counted = _table(spark, tables, "documents").select(
        "doc_id", _bytes().alias("n_bytes"), count_tokens(spark, F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Subword pieces of every document with one merge in ten skipped.

    ``lossless`` tells that the pieces decode to exactly the document's text.
    """
    encoded = _table(spark, tables, "documents").select(
        "doc_id", _bytes().alias("n_bytes"), encode_pieces(spark, F.col("text"), dropout=0.1, seed=1).alias("pieces"))
    return encoded.select("doc_id", "n_bytes", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.lossless",
                          F.col("pieces.ids").alias("piece_ids"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled documents.

    Documents in the held-out quarter never enter the dictionaries.
    """
    docs = _table(spark, tables, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    found = identify_language(F.col("text"), fit_dictionaries(docs.where("not held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin", "found.accepted")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages as WARC files in the shared scratch folder and reports each record read back."""
    folder = scratch_path(spark, "warc")
    folder = folder if ":/" in folder else f"file://{folder}"
    write_archive(_table(spark, tables, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Chance and decision of every document in a mix of half the words.

    Sources, languages and topics get shares that are evener than those they have.
    """
    docs = with_topics(_table(spark, tables, "documents")).select("doc_id", "source", "lang", "topic", "n_words")
    stored = materialize(docs, "topics")
    targets = {c: tempered_targets(stored, c, "n_words") for c in ("source", "lang", "topic")}
    return mix_to_targets(stored, "n_words", targets, 0.5, ["doc_id"], seed=11)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the largest whole-number product for every fiftieth vector."""
    vectors = _table(spark, tables, "embeddings")
    found = nearest_by_product(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of every vector at a cosine of 0.95; one vector of each component is kept."""
    return link_vectors(_table(spark, tables, "embeddings"), 0.95).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Shingles of every document and the group of documents that similar texts tie it to."""
    return similar_documents(_table(spark, tables, "documents"), percent=75).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur elsewhere are removed."""
    cut = without_repeats(_table(spark, tables, "documents").select("doc_id", "text"), length=400)
    return cut.select("doc_id", _bytes().alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def source_word_use(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's word use is from its language's other sources, and its ten most typical terms."""
    return audit_sources(_table(spark, tables, "documents"), min_docs=10)


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source, in all 120 orders and at every step."""
    return audit_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def document_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts and digest of what is plainly written, and all spans.

    A span is written as kind:start:end. Disguised identifiers are in ``spans`` and
    ``n_disguised`` only.
    """
    found = _table(spark, tables, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
                        (F.size("found") - F.size(plain)).cast("long").alias("n_disguised"))
