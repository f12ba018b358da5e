"""Every operator on documents with extra columns of clashing names, and on tables without rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import digest_index, languages, line_quality, mixing, packing, personal_data, toxicity, url_rules

CLASHING = (
    "key", "hash", "rows", "label", "keep_id", "kept", "text_sha256", "n_words", "lang_pred", "score", "group_size", "host",
    "path", "rule", "spans", "features", "terms", "length", "sequence_id", "p", "n_tokens", "domain", "held_out", "rest",
)
OPERATORS = [
    digest_index.exact_duplicates, toxicity.document_toxicity, languages.document_languages, line_quality.quality_verdicts,
    mixing.mixed_documents, packing.packed_documents, personal_data.personal_data, url_rules.page_verdicts,
]


@pytest.fixture(scope="module")
def folders(spark, odd):
    """Copies of the odd tables: with more columns, and without rows."""
    clashing, empty = (tempfile.mkdtemp(prefix=f"{name}-") for name in ("clashing", "empty"))
    for name in ("documents", "pages", "labels"):
        table = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        more = {c: F.lit("made up") for c in CLASHING if name != "labels"}
        table.withColumns(more).write.parquet(f"{clashing}/{name}.parquet") if more else table.write.parquet(f"{clashing}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return clashing, empty


def summary(rows) -> list:
    """Rows without the free numbers of sequences, in a fixed order."""
    free = {"sequence_id", "offset"}
    return sorted(repr([round(v, 4) if isinstance(v, float) else v for k, v in r.asDict().items() if k not in free]) for r in rows)


@pytest.mark.parametrize("operator", OPERATORS, ids=[o.__name__ for o in OPERATORS])
def test_extra_columns_and_no_rows(spark, odd, folders, operator):
    if operator is packing.packed_documents and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    clashing, empty = folders
    plain = operator(spark, odd)
    more, none = operator(spark, clashing), operator(spark, empty)
    assert more.columns == plain.columns == none.columns
    assert none.count() == 0
    if operator is not mixing.mixed_documents:
        assert summary(more.collect()) == summary(plain.collect())
    else:  # its sample and sums depend on how the rows are dealt
        assert more.count() == plain.count()
