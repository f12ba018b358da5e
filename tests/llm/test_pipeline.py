"""All stages in a row over the odd documents."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")
def test_stages_keep_whole_documents_once(spark, odd):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, odd).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append((piece.piece, piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert by_document and set(by_document) <= set(docs)
    texts = [docs[i].text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for i in by_document]
    assert len(set(texts)) == len(texts)
    for parts in by_document.values():
        end = 0
        for number, (piece, start, length) in enumerate(sorted(parts)):
            assert (piece, start) == (number, end)
            end += length
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
