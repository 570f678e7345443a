"""Tokenizer jobs: vocabularies, subword encodings and fixed-length model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import text as tx
from foldwise.operators import encodings, features, text, vocab
from foldwise.plans import common
from foldwise.session import materialize, store
from foldwise.sources.tables import read_table

SEQ_LEN = 512
LM_BLOCK = 70
LM_MIN_COUNT = 10


def _vocab_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    return (read_table(spark, root, "token_vocab").filter(F.col("vocab") == name)
            .dropDuplicates(["token_id", "token"]).select("token", "token_id"))


def wordpiece_vocab(spark: SparkSession, root: str) -> DataFrame:
    return _vocab_rows(spark, root, "wordpiece")


def bpe_vocab(spark: SparkSession, root: str) -> DataFrame:
    return _vocab_rows(spark, root, "bpe")


def merges(spark: SparkSession, root: str) -> DataFrame:
    good, _ = vocab.ranked_merges(read_table(spark, root, "bpe_merges"))
    return good


def labelled_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token table of labelled documents with their fold and shuffled position."""
    toks = common.token_table(spark, root).filter(F.col("split") == "train").drop("split")
    return toks


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold frequency-cut vocabulary (min count 10) from training documents only."""
    return vocab.build_vocabulary(labelled_tokens(spark, root), common.folds(spark, root),
                                  min_count=LM_MIN_COUNT)


def add_special_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The byte-pair vocabulary with start and classify tokens appended."""
    return vocab.add_special_tokens(bpe_vocab(spark, root))


def encode_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids in fold 0's vocabulary; unknown tokens are -1."""
    lists = store(token_arrays(spark, root))
    lab = lists.filter(F.col("split") == "train").select("doc_id", F.explode("tokens").alias("token"))
    voc = materialize(vocab.build_vocabulary(lab, common.folds(spark, root), min_count=LM_MIN_COUNT).filter(F.col("fold") == 0))
    return vocab.encode_tokens(lists, voc, unk_id=-1)


def load_tokenizer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ranked merge pairs; fails when a vocabulary repeats entries or lacks specials."""
    problems = vocab.vocabulary_problems(read_table(spark, root, "token_vocab")).limit(5).collect()
    if problems:
        raise ValueError(f"tokenizer vocabulary problems: {[tuple(r) for r in problems]}")
    return merges(spark, root)


def gpt_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, repaired and standardized text: the causal transformer's input."""
    fixed = text.repair_text(common.cleaned(spark, root)).select("split", "doc_id", "text")
    return text.standardize_text(fixed)


def bpe_encode(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair pieces of every distinct token of the causal transformer's text."""
    toks = text.token_table(gpt_text(spark, root))
    return vocab.bpe_encode_words(toks, merges(spark, root))


def wordpiece_encode(spark: SparkSession, root: str) -> DataFrame:
    """Uncased word pieces and ids of every cleaned document."""
    return vocab.wordpiece_encode(common.cleaned(spark, root), wordpiece_vocab(spark, root))


def _with_folds(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    docs = common.document_keys(spark, root).select("split", "doc_id", "label")
    f = common.folds(spark, root).select("doc_id", "fold").withColumn("split", F.lit("train"))
    return df.join(docs, ["split", "doc_id"]).join(f, ["split", "doc_id"], "left")


def bert_classifier_features(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-length word-piece inputs of every document, with fold and label."""
    # Framed inputs are long, so rows are joined before they are framed.
    pieces = _with_folds(spark, root, wordpiece_encode(spark, root).select("split", "doc_id", F.slice("piece_ids", 1, SEQ_LEN).alias("piece_ids")))
    rows = features.sequence_features(pieces, "piece_ids", SEQ_LEN)
    return rows.select("split", "doc_id", F.col("fold").cast("int"), "input_ids", "input_mask", "segment_ids",
                       F.coalesce(F.col("label").cast("double"), F.lit(-1.0)).alias("label"))


def gpt_encoded(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair ids of every document's standardized, lower-cased tokens."""
    return encodings.encode_texts(common.documents(spark, root), merges(spark, root), bpe_vocab(spark, root))


def write_encodings(spark: SparkSession, root: str, path: str, earlier: str | None = None,
                    docs: DataFrame | None = None) -> DataFrame:
    """Store the byte-pair encodings of ``docs`` (by default the corpus below ``root``) in the new folder ``path``.

    Those that the store ``earlier`` has are taken over; only new and changed documents are encoded.
    """
    stored = spark.read.parquet(earlier) if earlier else None
    docs = common.documents(spark, root) if docs is None else docs
    encodings.refresh_encodings(docs, merges(spark, root), bpe_vocab(spark, root), stored).write.parquet(path)
    return spark.read.parquet(path)


def gpt_classifier_features(spark: SparkSession, root: str, encoded: DataFrame | None = None) -> DataFrame:
    """Fixed-length byte-pair inputs with start and classify tokens, fold and label.

    ``encoded`` are stored encodings of the corpus; without them it is encoded here.
    """
    n_vocab = bpe_vocab(spark, root).count()
    encoded = gpt_encoded(spark, root) if encoded is None else encoded.select("split", "doc_id", "ids")
    # Framed inputs are long, so rows are joined before they are framed.
    joined = _with_folds(spark, root, encoded.withColumn("ids", F.slice("ids", 1, SEQ_LEN)))
    rows = features.causal_features(joined, n_vocab, "ids", SEQ_LEN)
    return rows.select("split", "doc_id", F.col("fold").cast("int"), "input_ids", "input_mask", "position_ids",
                       F.coalesce(F.col("label"), F.lit(-1)).cast("int").alias("label"))


def sequence_length_report(spark: SparkSession, root: str, lengths=(128, 256, 512)) -> DataFrame:
    """Per tokenizer and maximum length: documents cut, pieces kept, and its scorer's accuracy on both kinds.

    Two places of a sequence go to special tokens. Each text is encoded once per tokenizer.
    """
    pieces = {"wordpiece": wordpiece_encode(spark, root).select("split", "doc_id", F.size("piece_ids").alias("n")),
              "bpe": gpt_encoded(spark, root).select("split", "doc_id", F.size("ids").alias("n"))}
    sizes = [df.withColumn("tokenizer", F.lit(name)) for name, df in pieces.items()]
    tokenizer = F.when(F.col("model") == "bert", "wordpiece").when(F.col("model") == "gpt", "bpe").alias("tokenizer")
    right = ((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double").alias("right")
    told = common.out_of_fold(spark, root).select(F.lit("train").alias("split"), "doc_id", tokenizer, right)
    rows = sizes[0].unionByName(sizes[1]).join(told.filter("tokenizer IS NOT NULL"), ["split", "doc_id", "tokenizer"], "left")
    each = rows.withColumn("max_len", F.explode(F.array(*map(F.lit, lengths)))).withColumn("room", F.col("max_len") - 2)
    cut = F.col("n") > F.col("room")
    return each.groupBy("tokenizer", "max_len").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count(F.when(cut, 1)).alias("n_cut"),
        F.try_divide(F.sum(F.least("n", "room")), F.sum("n")).alias("kept_share"),
        F.avg(F.when(cut, F.col("right"))).alias("accuracy_cut"), F.avg(F.when(~cut, F.col("right"))).alias("accuracy_whole"))


def next_token_targets(spark: SparkSession, root: str) -> DataFrame:
    """Next-token targets and mask of the causal transformer's inputs."""
    return features.next_token_targets(gpt_classifier_features(spark, root), SEQ_LEN).select(
        "split", "doc_id", "target_ids", "target_mask")


def mask_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Masked word-piece inputs and prediction targets with keyed per-position draws."""
    n_vocab = wordpiece_vocab(spark, root).count()
    pieces = wordpiece_encode(spark, root)
    return features.mask_tokens(pieces, n_vocab, "piece_ids").select("split", "doc_id", "input_ids", "target_ids")


def ulmfit_lm_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Per fold: token ids in that fold's vocabulary, cut into 70-id blocks with targets.

    Tokens meet the vocabularies of all folds in one join. Each document then gets its places in all streams.
    """
    folds = materialize(common.folds(spark, root))
    lists = store(token_arrays(spark, root).filter(F.col("split") == "train").select("doc_id", "tokens"))
    toks = lists.select("doc_id", F.posexplode("tokens").alias("pos", "token"))
    by_fold = vocab.build_vocabulary(toks, folds, min_count=LM_MIN_COUNT).groupBy("token").agg(
        F.max("count").alias("count"), F.map_from_entries(F.collect_list(F.struct("fold", "token_id"))).alias("_ids"))
    ids = materialize(by_fold.select("token", "count", F.array(*[F.coalesce(F.col("_ids")[f], F.lit(-1)) for f in range(5)]).alias("ids")))
    part = F.when(F.col("own") == F.col("fold"), "valid").otherwise("train").alias("part")
    lengths = lists.select("doc_id", F.size("tokens").alias("n")).filter("n > 0").join(
        folds.select("doc_id", F.col("fold").alias("own"), F.col("pos").alias("dpos")), "doc_id")
    lengths = lengths.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(4)))).select("fold", part, "doc_id", "dpos", "n")
    places = features.stream_offsets(lengths, "dpos", ["fold", "part"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("fold", "part", "start")).alias("_places"))
    # Few and short columns are moved: the token's place with the first id, then two ids in each number.
    room, id_of = 1 << 32, lambda f: F.coalesce(F.col("ids")[f], F.lit(-1)).cast("long") + 1
    packed = F.struct((F.col("pos") * F.lit(room) + id_of(0)).alias("a"), (id_of(1) * room + id_of(2)).alias("b"), (id_of(3) * room + id_of(4)).alias("c"))
    docs = vocab.with_token_ids(toks, ids, "ids").groupBy("doc_id").agg(F.sort_array(F.collect_list(packed)).alias("_tokens"))
    ids_of = lambda unpack: F.transform("_tokens", lambda t: (unpack(t) - 1).cast("int"))
    in_fold = F.array(ids_of(lambda t: t["a"] % room), ids_of(lambda t: F.shiftright(t["b"], 32)), ids_of(lambda t: t["b"] % room),
                      ids_of(lambda t: F.shiftright(t["c"], 32)), ids_of(lambda t: t["c"] % room))
    per_fold = docs.join(places, "doc_id").select(in_fold.alias("_ids"), F.explode("_places").alias("_place")).select(
        "_place.*", F.col("_ids")[F.col("_place.fold")].alias("ids"))
    return features.language_model_blocks(per_fold, group=["fold", "part"], block=LM_BLOCK)


def token_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned documents' token arrays (helper for model jobs)."""
    return common.cleaned(spark, root).select("split", "doc_id", tx.tokens(F.col("text")).alias("tokens"))


# SQL (DuckDB dialect) stating what these jobs return, used to check them.
ADD_SPECIAL_TOKENS_SQL = """
WITH b AS (SELECT DISTINCT token, token_id FROM token_vocab WHERE vocab = 'bpe')
SELECT token, CAST(token_id AS INTEGER) AS token_id FROM b
UNION ALL SELECT '_start_', CAST((SELECT count(*) FROM b) AS INTEGER)
UNION ALL SELECT '_classify_', CAST((SELECT count(*) FROM b) + 1 AS INTEGER)
"""

LOAD_TOKENIZER_TABLES_SQL = """
WITH body AS (
  SELECT * FROM bpe_merges WHERE line_no > 0 AND line_no < (SELECT max(line_no) FROM bpe_merges)
), parts AS (SELECT line_no, string_split(line, ' ') AS p FROM body)
SELECT CAST(line_no - 1 AS INTEGER) AS rank, p[1] AS "left", p[2] AS "right"
FROM parts WHERE len(p) = 2 AND length(p[1]) > 0 AND length(p[2]) > 0
"""
