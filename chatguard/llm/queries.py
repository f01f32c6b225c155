"""Reports over a data folder, one function of ``(spark, data_dir)`` each.

Every report applies one operator of this package to a whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatguard.llm import byte_bpe, host_reputation, language_id, packing, toxicity, vector_search
from chatguard.llm.common import id_remainder, limit_batches, stored
from chatguard.llm.host_reputation import ALLOW, BLOCK, Rule
from chatguard.llm.license_scan import scan_licenses
from chatguard.llm.license_templates import TEMPLATES
from chatguard.llm.main_text import extract_main_text
from chatguard.llm.near_duplicates import find_near_duplicates
from chatguard.llm.repetition import find_runs
from chatguard.llm.token_alignment import align_tokenizers
from chatguard.llm.word_tokens import token_pieces
from chatguard.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
URL_RULES = [Rule("org", "/", ALLOW), Rule("example.org", "/es/", BLOCK), Rule("example.org", "/en/1", BLOCK),
             Rule("com", "/fr/", ALLOW), Rule("com", "/de/", BLOCK)]
LICENSE_PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
SHINGLE_WORDS, SIMILARITY_PERCENT = 3, 85
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 4, 2
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    rows = vector_search.usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    built = vector_search.build_index(rows)
    if built is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    index, entries = built
    return vector_search.search(rows.where(F.col("id") % QUERY_EVERY == 0), entries, index, NEIGHBOURS)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by rules and by its host's reputation.

    The number that ends a url's path names the document the page shows; its
    labels say whether the page was good (of quality and not toxic)."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract(host_reputation.path_of(F.col("url")), r"/(\d+)(?:\.html)?/?$", 1).try_cast("bigint")
    labels = read_table(spark, data_dir, "labels").where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    outcomes = (pages.select(host_reputation.host_of(F.col("url")).alias("host"), shown.alias("doc_id"))
                .join(labels, "doc_id", "left").select("host", "good"))
    return host_reputation.judge_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "expected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    limit_batches(spark)
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of three words."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=SHINGLE_WORDS,
                                percent=SIMILARITY_PERCENT)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of their decoding."""
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"))
    return byte_bpe.decode(encoded).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4,096."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), packing.CAPACITY)
    return packing.pack(stored(pieces, "pieces"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DECISION).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language_id.fit_languages(documents.where(~held_out))
    return language_id.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``): how many periodic runs of words it
    has, the longest one, and digests of all runs and of the collapsed text."""
    found = find_runs(documents.select("doc_id", "text")).select("doc_id", "repetition.*")
    # The greatest of these structs is the longest run; ties go to the first start, then to the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("best", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording in every document: places of three fixed phrases, and
    the labels of all templates that occur.  ``score`` is the share of the text's
    words that are licence wording."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), templates=[*LICENSE_PHRASES, *TEMPLATES])
    fixed = F.filter("found", lambda m: m.template < len(LICENSE_PHRASES))
    starts = F.transform("fixed", lambda m: m.start)

    def labels(matches: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return found.select("doc_id", "licenses.*").withColumn("fixed", fixed).select(
        "doc_id", "n_words", F.size("fixed").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("fixed").alias("base_labels"), labels("found").alias("labels"),
        (F.col("covered") / F.greatest("n_words", F.lit(1))).alias("score"))


def _digest(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens by two tokenizers aligned, with a digest of the groups."""
    return align_tokenizers(read_table(spark, data_dir, "documents"), kept=_digest).withColumnRenamed("groups", "groups_sha256")
