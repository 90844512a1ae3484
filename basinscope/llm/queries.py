"""Queries that run each operator with its production settings on a full table from the corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.llm.bpe import round_trip
from basinscope.llm.expressions import null_to_empty, total_length
from basinscope.llm.jaccard_join import jaccard_join
from basinscope.llm.language_id import fit_language_model, identify_language
from basinscope.llm.line_dedup import drop_repeated_lines
from basinscope.llm.neighbours import nearest_neighbours
from basinscope.llm.packing import pack_documents
from basinscope.llm.quality import assess_quality
from basinscope.llm.substring_dedup import (
    bytes_outside_spans,
    find_repeated_spans,
    text_outside_spans,
)
from basinscope.llm.tables import read_table
from basinscope.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from basinscope.llm.vocabulary import (
    read_rank_file,
    read_tokenizer_json,
    tokenizer_file,
)
from basinscope.operators.skew import salted_join

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# A page's URL path ends with the id of the document extracted from it.
URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:\.html|/)?(?:[?#]|$)"

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_JSON = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rule or path template, labelling those with high-quality, non-toxic documents as good."""
    is_good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.bool_and(is_good).alias("good"))
    )
    # Pages without a document share the join key "", which is salted like any other skewed key.
    join_key = F.regexp_extract(null_to_empty("url"), URL_DOC_ID_PATTERN, 1)
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", join_key.alias("document")
    )
    labels = labels.selectExpr("CAST(doc_id AS string) AS document", "good")
    labelled_pages = salted_join(pages, labels, ["document"], "page_id", "left")
    return classify_urls(labelled_pages, F.col("good"), URL_RULES).drop(
        "url", "document", "good"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are marked `held_out` and excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, filter flags and quality probability from the rule votes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(docs, keep_text=False).select(
        "doc_id", *measures, "base_failed", "kept", "quality"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(docs, read_rank_file(tokenizer_file(RANK_FILE))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line windows removed, and the removed line count."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning each document's removal counts, remaining `text` and digest.

    The counts and digest are computed on bytes. `text` also drops any character split by a removed span.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeated_spans(docs, min_bytes=400).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(F.col("text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
        text_outside_spans(F.col("text"), F.col("spans")).alias("text"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences with the same source mix, and return each piece's position."""
    vocabulary = read_tokenizer_json(tokenizer_file(TOKENIZER_JSON))
    return pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary, END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
