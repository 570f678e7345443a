"""Corpus cleaning and splitting: documents to clean text, sentences and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions import text as tx


def decode_references(texts: DataFrame) -> DataFrame:
    """Decode the HTML character references in column ``text``; only rows with '&' cross into Python."""
    needs = F.coalesce(F.col("text").contains("&"), F.lit(False))
    decoded = texts.filter(needs).withColumn("text", tx.html_unescape(F.col("text")))
    return decoded.unionByName(texts.filter(~needs))


def clean_corpus(docs: DataFrame, col: str = "text", keys=("split", "doc_id"), unescape_first: bool = False) -> DataFrame:
    """Undo the corpus markup of every document (see ``text.clean_markup``).

    The markup rules run before character references are decoded. With ``unescape_first`` the references of
    the stored text are decoded before them too, so that the rules no longer cut references apart.
    """
    texts = docs.select(*keys, F.col(col).alias("text"))
    if unescape_first:
        texts = decode_references(texts)
    replaced = texts.withColumn("text", tx.replace_markup(F.col("text")))
    return decode_references(replaced).withColumn("text", tx.collapse_spaces(F.col("text")))


def standardize_text(docs: DataFrame, col: str = "text", keys=("split", "doc_id")) -> DataFrame:
    """Standardize punctuation runs and white space for the causal transformer."""
    return docs.select(*keys, tx.standardize(F.col(col)).alias("text"))


def repair_text(docs: DataFrame, col: str = "text", keys=("split", "doc_id")) -> DataFrame:
    """Repair mojibake, quotes, line ends, control characters and Unicode form."""
    fixed = tx.repair(F.col(col))
    return docs.select(*keys, fixed.alias("text"),
                       (~F.col(col).eqNullSafe(fixed)).alias("changed"))


def sentence_table(docs: DataFrame, col: str = "text", keys=("split", "doc_id"),
                   newline_as_space: bool = True) -> DataFrame:
    """One row per trimmed, non-empty sentence with its 0-based order."""
    sents = tx.sentences(F.col(col), newline_as_space)
    return docs.select(*keys, F.posexplode(sents).alias("sent_idx", "sentence")).withColumn(
        "sent_idx", F.col("sent_idx").cast("int"))


def token_table(docs: DataFrame, col: str = "text", keys=("split", "doc_id")) -> DataFrame:
    """One row per lower-cased word or punctuation token with its position."""
    return docs.select(*keys, F.posexplode(tx.tokens(F.col(col))).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int"))


def token_arrays(docs: DataFrame, col: str = "text", keys=("split", "doc_id")) -> DataFrame:
    """The tokens of each document as one ordered array (no explode)."""
    return docs.select(*keys, tx.tokens(F.col(col)).alias("tokens"))
