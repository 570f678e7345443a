"""Chunk-wise encoding against the library's own on whole texts."""

import os
import random

import pytest

from foldwise.llm.sentence_pieces import encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_equals_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    model, rng = SentencePieceProcessor(model_file=MODEL), random.Random(3)
    texts = [None, "", " ", "   ", "a ", "  a  b", "\n \n", "x▁y", "▁▁ q", "</s> <0x0A>", "tab\t\x00", " " * 40 + "b", "é漢🙂" * 500]
    texts += ["".join(rng.choice("ab ▁\né🙂\t.") for _ in range(rng.randrange(40))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = encode_texts(df, MODEL).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = model.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), model.decode(ids))
    assert encode_texts(df.limit(0), MODEL).count() == 0
