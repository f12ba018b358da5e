"""Domain probabilities and rates on small tables made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import mixing

DOMAINS = ["good", "poor", "toxic"]


def domain_totals(posteriors):
    """Each domain's share of all tokens."""
    sums = posteriors.agg(*(F.sum(F.col("n_tokens") * F.col("p")[k]) for k in range(3)), F.sum("n_tokens")).first()
    return [x / sums[3] for x in sums[:3]]


def test_totals_do_not_depend_on_how_many_labels_there_are(spark, make_docs):
    # Half of the texts say nothing about their domain.
    domain = [DOMAINS[(i % 20 >= 17) + (i % 20 == 19)] for i in range(4000)]
    docs = make_docs([(i, f"some plain text {d if i // 20 % 2 else 'here'}") for i, d in enumerate(domain)])
    labels = spark.createDataFrame(list(enumerate(domain)), "doc_id bigint, domain string")
    few = mixing.domain_posteriors(docs, labels.where("doc_id < 400"), DOMAINS, 350)
    many = mixing.domain_posteriors(docs, labels, DOMAINS, 350)
    assert domain_totals(few) == pytest.approx([0.85, 0.10, 0.05], abs=0.02)
    assert domain_totals(many) == pytest.approx(domain_totals(few), abs=0.02)


@pytest.mark.parametrize(("poor", "toxic"), [(40, 4), (0, 300), (400, 200)])
def test_only_surplus_of_unwanted_text_is_dropped(spark, make_docs, poor, toxic):
    domain = ["good"] * 1400 + ["poor"] * poor + ["toxic"] * toxic
    docs = make_docs([(i, f"{d}word in a plain text") for i, d in enumerate(domain)])
    rows = [(i, int(d == "good"), int(d == "toxic")) for i, d in enumerate(domain)]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    kept = mixing.keep_mix(docs, labels)
    assert kept.columns == docs.columns
    left = [domain[r.doc_id] for r in kept.select("doc_id").collect()]
    assert left.count("good") >= 0.99 * 1400
    for name, size, limit in (("poor", poor, 0.07), ("toxic", toxic, 0.03)):
        assert left.count(name) <= (limit + 0.015) * len(left)
        assert left.count(name) >= min(0.9 * size, (limit - 0.015) * len(left))


def test_text_of_one_unwanted_domain_is_kept(spark):
    table = spark.createDataFrame([(i, 7 + i, [0.0, 1.0]) for i in range(50)], "doc_id bigint, n_tokens bigint, p array<double>")
    assert mixing.fit_limits(table, [None, 0.07]).where("rate = 1").count() == 50
    assert mixing.fit_limits(table.limit(0), [None, 0.07]).count() == 0


def test_tokens_are_words_not_blanks(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "a    b\n\n  c"), (4, " \n ")])
    counts = {r.doc_id: r.n_tokens for r in mixing._featured(docs, "doc_id").collect()}
    assert counts == {1: 0, 2: 0, 3: 3, 4: 0}
