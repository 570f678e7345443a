"""Encode texts with a SentencePiece model and decode them again.

Pieces of the supported models never join a character with a white-space marker that follows
it, so a text falls into chunks of markers and one word that are segmented independently. Each
distinct chunk that a worker meets goes through the model once; the ids of a text are the chunks' ids
joined by position. A model with a piece that crosses a marker is refused.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.batches import slices

MARKER = "▁"
# One or more spaces, each of which the model reads as a marker, and the word they introduce.
CHUNK = re.compile(" +[^ ]*")
# Distinct chunks a worker keeps between batches; past this the table starts afresh.
TABLE_SIZE = 200_000
# Characters of the longest chunk it keeps. Texts without spaces are chunks of their own and rarely come again.
KEPT_CHARS = 64
# Characters of the texts that are segmented and returned together.
SLICE_CHARS = 1_000_000


class ChunkTable:
    """Distinct chunk -> its ids joined by spaces, filled as texts need it.

    ``altered`` holds the decoded text of the few chunks that don't decode to themselves.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=model_file)
        self.entries: dict[str, str] = {}
        self.altered: dict[str, str] = {}
        self.decimal = [str(i) for i in range(self.model.get_piece_size())]
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = next((p for p in pieces if re.search(f"[^{MARKER}]{MARKER}", p)), None)
        if crossing:
            raise ValueError(f"piece {crossing!r} crosses a white-space marker")

    def segment(self, chunks: list[str]) -> None:
        """Add chunks to the table, all in one call of the model."""
        # The model puts one marker before each input and drops it again when it decodes. It does
        # not do so for an empty input, so a lone marker is looked up as a piece.
        ids = self.model.encode([c[1:] for c in chunks], num_threads=1)
        ids = [i or [self.model.piece_to_id(MARKER)] for i in ids]
        self.entries.update(zip(chunks, [" ".join(map(self.decimal.__getitem__, i)) for i in ids]))
        decoded = self.model.decode(ids, num_threads=1)
        self.altered.update((c, d) for c, d in zip(chunks, decoded) if c[1:] != d)

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids with the end id, joined by spaces, and the decoded text."""
        texts = [t.replace(MARKER, " ") for t in texts]
        chunked = [CHUNK.findall(" " + t) if t else [] for t in texts]
        if len(self.entries) > TABLE_SIZE:
            self.entries.clear()
            self.altered.clear()
        new = list(set(chain.from_iterable(chunked)).difference(self.entries))
        self.segment(new)
        end, look_up = str(self.model.eos_id()), self.entries.__getitem__
        for text, chunks in zip(texts, chunked):
            ids = " ".join([*map(look_up, chunks), end])
            if not self.altered.keys().isdisjoint(chunks):
                text = " ".join([self.altered.get(c, c[1:]) for c in chunks])
            yield ids, text
        for chunk in new:
            if len(chunk) > KEPT_CHARS:
                del self.entries[chunk]
                self.altered.pop(chunk, None)


@lru_cache(maxsize=1)
def _table(model_file: str) -> ChunkTable:
    """The table of a worker process, which later tasks go on with."""
    return ChunkTable(model_file if os.path.exists(model_file)
                      else SparkFiles.get(os.path.basename(model_file)))


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                 digests: bool = False) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``ids`` (array, end id last) and ``decoded``.

    With ``digests``, ``ids_sha256`` and ``decoded_sha256`` (SHA-256 of the ids in decimal joined
    by spaces, and of the decoded text) replace the two long columns. A null text counts as empty:
    it has the end id alone. Repeated rows are encoded alike; other columns are ignored.
    ``model_file`` is a path that executors can open, or one added with ``SparkContext.addFile``.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = ("ids_sha256 string, decoded_sha256 string" if digests
               else "ids array<int>, decoded string")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _table(model_file)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            texts = [t or "" for t in batch["_text"]]
            for start, end in slices(texts, SLICE_CHARS):
                rows = [(ids.count(" ") + 1, sha(ids), sha(decoded)) if digests else
                        (ids.count(" ") + 1, np.fromstring(ids, np.int32, sep=" "), decoded)
                        for ids, decoded in table.encode(texts[start:end])]
                out = pd.DataFrame(rows, columns=["n_tokens", *[c.split()[0] for c in columns.split(", ")]])
                out.insert(0, key, batch["_key"].array[start:end])
                yield out

    narrow = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return narrow.mapInPandas(encode, f"`{key}` {kind}, n_tokens long, {columns}")


def encoded_documents(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return encode_texts(docs, model_file, digests=True)
