"""Vocabularies and subword encoders.

Frequency-cut vocabularies are fit per fold with one aggregation: counts per
(token, fold of the document), so a fold's training count is the total minus
that fold's count.  Subword encoders (byte-pair merges, word pieces) apply a
fixed, size-checked tokenizer table that is broadcast to executors; each task
keeps a per-word cache, so the Python work is per distinct word, and the
documents never shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import regex

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.text import map_slices
from foldwise.operators.ordering import number_rows
from foldwise.session import materialize

# Special word-piece tokens and their ids in the uncased vocabulary.
WORDPIECE_SPECIALS = {"[PAD]": 0, "[UNK]": 100, "[CLS]": 101, "[SEP]": 102, "[MASK]": 103}
# Start and classify tokens appended to the byte-pair vocabulary.
BPE_SPECIALS = ["_start_", "_classify_"]
END_OF_WORD = "</w>"
MAX_WORD_CHARS = 100
# Tokenizer tables are fixed files; refuse to broadcast anything larger.
MAX_TABLE_ROWS = 2_000_000
# Tokens of a learned vocabulary that every task may get.
MOST_COMMON = 200_000
# Words whose pieces a task keeps at a time.
KEPT_WORDS = 50_000


# ---------------------------------------------------------------- vocabularies

def build_vocabulary(tokens: DataFrame, folds: DataFrame, k: int = 5,
                     min_count: int = 10) -> DataFrame:
    """Per fold f, tokens counted over training documents (fold != f).

    Ids rank tokens by count descending, then token by code points.
    """
    tagged = tokens.select("doc_id", "token").join(folds.select("doc_id", "fold"), "doc_id")
    per_fold = tagged.groupBy("token", "fold").agg(F.count(F.lit(1)).alias("_c"))
    per_token = per_fold.groupBy("token").agg(
        F.sum("_c").alias("_total"),
        F.map_from_entries(F.collect_list(F.struct("fold", "_c"))).alias("_by_fold"))
    exploded = per_token.select("token", "_total", "_by_fold",
                                F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    count = F.col("_total") - F.coalesce(F.element_at("_by_fold", F.col("fold")), F.lit(0))
    kept = (exploded.withColumn("count", count.cast("long"))
            .filter(F.col("count") >= min_count)
            .withColumn("_neg", -F.col("count")))
    numbered = number_rows(materialize(kept), ["_neg", "token"], within=["fold"], out="token_id")
    return numbered.select(F.col("fold").cast("int"), "token",
                           F.col("token_id").cast("int"), "count")


def with_token_ids(tokens: DataFrame, vocab: DataFrame, column: str = "token_id") -> DataFrame:
    """Add ``column`` of ``vocab`` (token, count, ``column``) to every row of ``tokens``, null for unknown tokens.

    Every task gets the most common tokens of the vocabulary, so that only occurrences of the others are moved.
    """
    known = vocab.select("token", column)
    if vocab.count() <= MOST_COMMON:
        return tokens.join(F.broadcast(known), "token", "left")
    common = materialize(vocab.orderBy(F.desc("count"), "token").limit(MOST_COMMON).select("token", column))
    without = lambda rows: rows.join(F.broadcast(common.select("token")), "token", "left_anti")
    return tokens.join(F.broadcast(common), "token").unionByName(without(tokens).join(without(known), "token", "left"))


def encode_tokens(token_lists: DataFrame, vocab: DataFrame, unk_id: int = -1, keys=("split", "doc_id")) -> DataFrame:
    """Ordered id lists per document; unknown tokens get ``unk_id``.

    ``token_lists`` has one row per document with its ``tokens``, ``vocab`` has token, token_id and count.
    """
    keys = list(keys)
    ided = with_token_ids(token_lists.select(*keys, F.posexplode("tokens").alias("pos", "token")), vocab)
    # Place and id go into one number, the place first: lists of numbers are short to move and quick to sort.
    room = 1 << 32
    packed = F.col("pos").cast("long") * room + F.coalesce("token_id", F.lit(unk_id)) + room // 2
    grouped = ided.groupBy(*keys).agg(F.sort_array(F.collect_list(packed)).alias("_packed"))
    out = token_lists.select(*keys).join(grouped, keys, "left")
    ids = F.transform(F.coalesce("_packed", F.array().cast("array<long>")), lambda x: (x % room - room // 2).cast("int"))
    return out.select(*keys, ids.alias("ids")).withColumn(
        "n_unknown", F.size(F.filter("ids", lambda x: x == unk_id)).cast("int"))


def add_special_tokens(bpe_vocab: DataFrame, names=tuple(BPE_SPECIALS)) -> DataFrame:
    """Append the start and classify tokens at ids V and V+1."""
    base = bpe_vocab.select("token", F.col("token_id").cast("int"))
    n = base.count()
    spark = bpe_vocab.sparkSession
    extra = spark.createDataFrame([(t, n + i) for i, t in enumerate(names)],
                                  "token string, token_id int")
    return base.unionByName(extra)


# ------------------------------------------------------------ tokenizer tables

def ranked_merges(merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge-file lines to (rank, left, right); also the rejected lines.

    Line 0 (the version header) and the last line are dropped; a kept line
    must split at single spaces into exactly two non-empty parts.
    """
    last = merges.agg(F.max("line_no")).first()[0]
    body = merges.filter((F.col("line_no") > 0) & (F.col("line_no") < F.lit(last)))
    parts = F.split(F.col("line"), " ", -1)
    ok = (F.size(parts) == 2) & (F.length(parts[0]) > 0) & (F.length(parts[1]) > 0)
    good = body.filter(ok).select((F.col("line_no") - 1).cast("int").alias("rank"),
                                  parts[0].alias("left"), parts[1].alias("right"))
    bad = body.filter(~ok).withColumn("reason", F.lit("not_a_pair"))
    return good, bad


def vocabulary_problems(token_vocab: DataFrame) -> DataFrame:
    """Problems of the vocabularies: repeated tokens or ids, missing specials."""
    rows = token_vocab.dropDuplicates(["vocab", "token_id", "token"])
    rep_tok = (rows.groupBy("vocab", "token").agg(F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select("vocab", F.concat(F.lit("repeated token "), "token").alias("problem")))
    rep_id = (rows.groupBy("vocab", "token_id").agg(F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("vocab", F.concat(F.lit("repeated id "), F.col("token_id").cast("string")).alias("problem")))
    spark = token_vocab.sparkSession
    need = spark.createDataFrame([("wordpiece", t) for t in WORDPIECE_SPECIALS], "vocab string, token string")
    missing = (need.join(rows.select("vocab", "token"), ["vocab", "token"], "left_anti")
               .select("vocab", F.concat(F.lit("missing "), "token").alias("problem")))
    return rep_tok.unionByName(rep_id).unionByName(missing)


def _collect_bounded(df: DataFrame, what: str, limit: int = MAX_TABLE_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not a tokenizer table")
    return rows


def broadcast_vocab(spark: SparkSession, vocab: DataFrame, what: str = "vocabulary"):
    rows = _collect_bounded(vocab.select("token", "token_id"), what)
    return spark.sparkContext.broadcast({r[0]: int(r[1]) for r in rows})


def broadcast_ranks(spark: SparkSession, merges: DataFrame):
    rows = _collect_bounded(merges.select("left", "right", "rank"), "merge table")
    return spark.sparkContext.broadcast({(r[0], r[1]): int(r[2]) for r in rows})


# ------------------------------------------------------------ per-word helpers

def bpe_word(word: str, ranks: dict) -> list[str]:
    """Apply ranked merges to one word ('</w>' marks its last symbol)."""
    symbols = list(word[:-1]) + [word[-1] + END_OF_WORD]
    while len(symbols) > 1:
        best, best_rank = None, None
        for pair in zip(symbols, symbols[1:]):
            r = ranks.get(pair)
            if r is not None and (best_rank is None or r < best_rank):
                best, best_rank = pair, r
        if best is None:
            break
        a, b = best
        merged, i = [], 0
        while i < len(symbols):
            if i + 1 < len(symbols) and symbols[i] == a and symbols[i + 1] == b:
                merged.append(a + b)
                i += 2
            else:
                merged.append(symbols[i])
                i += 1
        symbols = merged
    return symbols


def _is_punct(ch: str) -> bool:
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


# ASCII fast path: control characters other than tab, newline and carriage
# return are dropped; every printable non-alphanumeric character is punctuation.
_ASCII_CONTROLS = {c: None for c in list(range(0, 9)) + [11, 12] + list(range(14, 32)) + [127]}
_ASCII_WORD = re.compile(r"[a-z0-9]+|[^\sa-z0-9]")


# General path: combining marks, the null and replacement characters and
# control or format characters (Unicode category C, except tab, newline and
# carriage return) are dropped; Zs separators are spaces; each punctuation
# character (category P, or an ASCII symbol) is a word of its own.
_DROP = regex.compile(r"[\p{Mn}\x00\ufffd]|[^\P{C}\t\n\r]")
_SPACE = regex.compile(r"\p{Zs}")
_PUNCT = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(r"[^\s" + _PUNCT + r"]+|[" + _PUNCT + r"]")


def basic_words(text: str) -> list[str]:
    """Uncased basic tokenization: lower, strip accents, drop controls, split."""
    if text.isascii():
        return _ASCII_WORD.findall(text.lower().translate(_ASCII_CONTROLS))
    text = _SPACE.sub(" ", _DROP.sub("", unicodedata.normalize("NFD", text.lower())))
    return _WORD.findall(text)


def basic_words_by_char(text: str) -> list[str]:
    """Character-by-character statement of ``basic_words`` (the specification).

    The two agree on every character assigned in Python's Unicode database;
    code points assigned only in a newer database may be kept by the fast path.
    """
    text = unicodedata.normalize("NFD", text.lower())
    out = []
    for ch in text:
        if ch in " \t\n\r" or unicodedata.category(ch) == "Zs":
            out.append(" ")
            continue
        cat = unicodedata.category(ch)
        if ch == "\x00" or ch == "�" or cat.startswith("C") or cat == "Mn":
            continue
        out.append(f" {ch} " if _is_punct(ch) else ch)
    return "".join(out).split()


def wordpiece_word(word: str, vocab: dict, unk: str = "[UNK]") -> list[str]:
    """Greedy longest-match word pieces; the whole word is unknown on a miss."""
    if len(word) > MAX_WORD_CHARS:
        return [unk]
    pieces, start = [], 0
    while start < len(word):
        end, cur = len(word), None
        while start < end:
            sub = word[start:end] if start == 0 else "##" + word[start:end]
            if sub in vocab:
                cur = sub
                break
            end -= 1
        if cur is None:
            return [unk]
        pieces.append(cur)
        start = end
    return pieces


# ------------------------------------------------------------ Spark encoders

PIECES = T.StructType([T.StructField("pieces", T.ArrayType(T.StringType())),
                       T.StructField("piece_ids", T.ArrayType(T.IntegerType()))])


def _replace_words(lists: pa.Array, parts_of, part: pa.DataType) -> pa.Array:
    """Put the parts of each word in its place in every list; each distinct word is taken apart once."""
    words = lists.flatten().dictionary_encode()
    parts = pa.array([parts_of(w) for w in words.dictionary.to_pylist()], pa.list_(part)).take(words.indices)
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
    return pa.ListArray.from_arrays(parts.offsets.take(pa.array(ends.astype(np.int64))), parts.flatten(), mask=lists.is_null())


def wordpiece_udf(vocab_bc, unk: str = "[UNK]"):
    """Arrow UDF: text -> (pieces, piece_ids); words met lately are kept."""
    @F.arrow_udf(PIECES)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = vocab_bc.value
        pieces_of = lru_cache(KEPT_WORDS)(lambda word: wordpiece_word(word, vocab, unk))

        def convert(some: pa.Array) -> pa.Array:
            words = pa.array([None if t is None else basic_words(t) for t in some.to_pylist()], pa.list_(pa.string()))
            ids = lambda w: [vocab.get(p, vocab.get(unk, 100)) for p in pieces_of(w)]
            return pa.StructArray.from_arrays(
                [_replace_words(words, pieces_of, pa.string()), _replace_words(words, ids, pa.int32())], ["pieces", "piece_ids"])
        return map_slices(batches, convert)
    return encode


def wordpiece_encode(docs: DataFrame, vocab: DataFrame, col: str = "text",
                     keys=("split", "doc_id")) -> DataFrame:
    """Uncased word pieces and their ids for every document."""
    spark = docs.sparkSession
    bc = broadcast_vocab(spark, vocab, "word-piece vocabulary")
    enc = wordpiece_udf(bc)(F.col(col))
    return docs.select(*keys, enc.alias("_wp")).select(*keys, "_wp.pieces", "_wp.piece_ids")


def bpe_pieces_udf(ranks_bc):
    """Arrow UDF: word -> byte-pair pieces."""
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = ranks_bc.value
        return map_slices(batches, lambda some: pa.array(
            [None if w is None else bpe_word(w, ranks) for w in some.to_pylist()], pa.list_(pa.string())))
    return encode


def bpe_ids_udf(ranks_bc, vocab_bc, unk_id: int = 0):
    """Arrow UDF: token array -> byte-pair piece ids; words met lately are kept."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, vocab = ranks_bc.value, vocab_bc.value
        ids_of = lru_cache(KEPT_WORDS)(lambda word: [vocab.get(p, unk_id) for p in bpe_word(word, ranks)])
        return map_slices(batches, lambda some: _replace_words(some, ids_of, pa.int32()))
    return encode


def bpe_encode_words(words: DataFrame, merges: DataFrame, col: str = "token") -> DataFrame:
    """Byte-pair pieces of each distinct word."""
    bc = broadcast_ranks(words.sparkSession, merges)
    distinct = words.select(col).distinct()
    return distinct.select(F.col(col).alias("token"), bpe_pieces_udf(bc)(F.col(col)).alias("pieces"))


def bpe_encode_documents(token_lists: DataFrame, merges: DataFrame, bpe_vocab: DataFrame,
                         col: str = "tokens", unk_id: int = 0) -> DataFrame:
    """Replace each document's token array by its byte-pair piece ids."""
    spark = token_lists.sparkSession
    rb = broadcast_ranks(spark, merges)
    vb = broadcast_vocab(spark, bpe_vocab, "byte-pair vocabulary")
    return token_lists.withColumn("ids", bpe_ids_udf(rb, vb, unk_id)(F.col(col)))

