"""The whole pipeline: its stages one after another, and sequences rebuilt from its result."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from retentio.llm.tables import documents, written


def test_sequences_hold_the_mixed_documents_whole(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    docs = first = documents(spark, location)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, location), f"test-{name}")
        assert docs.columns == first.columns
    mixed = [(row.doc_id, row.text or "") for row in docs.collect()]
    assert 0 < len({doc_id for doc_id, _ in mixed}) < first.count()
    _, last = corpus_pipeline.STAGES[-1]
    rows = last(spark, docs, location).toPandas().sort_values(["sequence_id", "offset"])

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want: Counter = Counter()
    for doc_id, text in mixed:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        want.update((doc_id, at, tuple(ids[at:at + 2048])) for at in range(0, len(ids), 2048))
    got: Counter = Counter()
    for _, pieces in rows.groupby("sequence_id"):
        sequence = np.frombuffer(b"".join(pieces.ids), dtype="<u4").tolist()
        assert len(sequence) <= 2048
        got.update((piece.doc_id, piece.start, tuple(sequence[piece.offset:piece.offset + piece.length]))
                   for piece in pieces.itertuples())
    assert got == want
