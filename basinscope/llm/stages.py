"""Pipeline stages that turn a raw corpus into packed training data. All but the last preserve the input columns.

The stages share one signature so that a pipeline can chain them: the Spark session, the documents
output by the previous stage, and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinscope.llm.expressions import WORD_PATTERN
from basinscope.llm.frames import unwrap, wrap
from basinscope.llm.jaccard_join import drop_near_duplicates
from basinscope.llm.language_id import fit_language_model, identify_language
from basinscope.llm.line_dedup import drop_repeated_lines
from basinscope.llm.packing import pack_documents
from basinscope.llm.queries import END_OF_DOCUMENT, TOKENIZER_JSON
from basinscope.llm.substring_dedup import remove_repeated_spans
from basinscope.llm.vocabulary import read_tokenizer_json, tokenizer_file

# A text that resembles no known language scores 0.25, from two pairwise comparisons at even odds.
MIN_LANGUAGE_SCORE = 0.4
# About fifty short words.
MIN_PASSAGE_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident language prediction, and fill in missing `lang` values.

    The model is trained on the documents' own labels. If there are none, only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    keep_condition = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.within
        else F.col("text").rlike(r"\p{L}")
    )
    predictions = identify_language(wrap(docs, text=F.col("text")), model)
    return unwrap(
        predictions.filter(keep_condition), lang=F.coalesce("row.lang", "lang_pred")
    )


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents left with no words."""
    return _restore_edited_documents(
        docs, drop_repeated_lines(_wrap_extra_columns(docs))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages, and drop documents left with no words."""
    return _restore_edited_documents(
        docs, remove_repeated_spans(_wrap_extra_columns(docs), MIN_PASSAGE_BYTES)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus source mix. Return pieces with token ids."""
    pieces = pack_documents(
        docs, read_tokenizer_json(tokenizer_file(TOKENIZER_JSON)), END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _wrap_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the other columns in `row` so that operator output can't overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))


def _restore_edited_documents(docs: DataFrame, edited_docs: DataFrame) -> DataFrame:
    """Drop edited documents with no words, restore the columns of `docs` and recompute `n_chars`."""
    # Use explode because a filter would be pushed down below the edit, evaluating the edit twice.
    non_blank_docs = edited_docs.select(
        "row",
        F.explode(
            F.filter(F.array("text"), lambda text: text.rlike(WORD_PATTERN))
        ).alias("text"),
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return non_blank_docs.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )
