"""Mixing documents so that the expected tokens of each domain match target shares.

A document belongs to every domain a little: a classifier learned from a table
of labelled documents gives its domain probabilities.  Keeping document i at
rate r_i then yields r_i * tokens_i * p_ik expected tokens of domain k.  The
rates, between 0 and a limit, are fitted by projected-gradient least squares.
Each round is one aggregation: the table gives one sum per domain, and those
few numbers are all that the next round needs to recompute every rate.

Shares can also be upper limits.  Then all documents are kept but those with
more than its share of a domain that the mix has too much of.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import class_sample
from cohortlens.llm.storage import remove_stored, stored

#: Share of all tokens that each domain should have in the mix.
TARGET_SHARES = {"good": 0.90, "poor": 0.07, "toxic": 0.03}

#: Domains of which a corpus may also hold less than their share.
UNWANTED = ("poor", "toxic")


def label_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain: toxic where so labelled, else good or poor by quality; else null."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def text_terms(text: Column) -> Column:
    """Lower-case words between blanks or line ends, with the symbols attached to them."""
    words = F.split(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"), F.lit(" ")), " ")
    return F.array_remove(words, "")


def _featured(docs: DataFrame, *keep: str) -> DataFrame:
    """Token counts and hashed terms, with one more term for how varied the words are."""
    terms = docs.select(*keep, text_terms(F.col("text")).alias("terms"))
    distinct = F.array_distinct("terms")
    variety = F.concat(F.lit("variety "), F.round(4 * F.size(distinct) / F.greatest(F.size("terms"), F.lit(1))).cast("string"))
    terms = terms.select(
        *keep, F.size("terms").cast("bigint").alias("n_tokens"), F.concat(distinct, F.array(variety)).alias("terms")
    )
    hashed = HashingTF(numFeatures=1 << 14, binary=True, inputCol="terms", outputCol="features")
    return hashed.transform(terms).drop("terms")


def domain_posteriors(docs: DataFrame, domains_of: DataFrame, domains: list[str], per_domain: int = 1500) -> DataFrame:
    """doc_id, n_tokens and p, the probability of each of ``domains`` in their order.

    The classifier learns from about ``per_domain`` labelled documents of each
    domain.  Its probabilities are then scaled from the shares of the sample to
    those of all labels, so they do not depend on how many labels there are.

    With fewer than two domains among the labels nothing can be told apart, and
    every document counts as the one found, or else as the first.
    """
    known = domains_of.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    chosen = stored(class_sample(known, "domain", per_domain), "labelled")
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    drawn = {row[0]: row[1] for row in chosen.groupBy("domain").count().collect()}
    found = sorted(map(domains.index, drawn))
    if len(found) < 2:
        one = found[0] if found else 0
        p = F.array(*(F.lit(float(k == one)) for k in range(len(domains))))
        return _featured(docs, "doc_id").select("doc_id", "n_tokens", p.alias("p"))
    # At most a few thousand short rows, so they are sent to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = stored(_featured(labelled, "domain").withColumn("label", index.cast("double")), "labelled-features")
    model = LogisticRegression(regParam=0.003, elasticNetParam=1.0, maxIter=40, family="multinomial").fit(rows.select("label", "features"))
    remove_stored(rows, chosen)
    # Only the probability is asked for, so each text is taken apart once.
    model = model.setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(_featured(docs, "doc_id")).select(
        "doc_id", "n_tokens", vector_to_array("probability").alias("p")
    )
    padded = F.slice(F.concat("p", F.array_repeat(F.lit(0.0), len(domains))), 1, len(domains))
    sizes = {row[0]: row[1] for row in known.groupBy("domain").count().collect()}
    scale = F.array(*(F.lit(sizes[d] / drawn[d] if d in drawn else 0.0) for d in domains))
    scaled = scored.select("doc_id", "n_tokens", F.zip_with(padded, scale, lambda x, by: x * by).alias("p"))
    whole = F.aggregate("p", F.lit(0.0), lambda total, x: total + x)
    return scaled.select("doc_id", "n_tokens", F.transform("p", lambda x: x / whole).alias("p"))


def rate_of(p: Column, steps: list[list[float]], max_rate: float) -> Column:
    """A document's rate: 1, then one projected gradient step after the other."""
    if not steps:
        return F.lit(min(1.0, max_rate))
    rounds = F.array(*(F.array(*map(F.lit, step)) for step in steps))

    def walk(rate: Column, step: Column) -> Column:
        slope = sum((p[k] * step[k] for k in range(len(steps[0]))), F.lit(0.0))
        return F.least(F.lit(max_rate), F.greatest(F.lit(0.0), rate - slope))

    return F.aggregate(rounds, F.lit(1.0), walk)


def fit_rates(
    posteriors: DataFrame, shares: list[float], max_rate: float = 1.0, rounds: int = 25, tolerance: float = 0.005
) -> DataFrame:
    """Add ``rate`` to a table of n_tokens and p, for domain token totals in the given shares.

    The totals aimed at are the largest that the documents can supply within the
    limit on rates.  Rounds end once every total is within ``tolerance`` of the whole,
    or when the best reachable mix stops improving.
    """
    domains = range(len(shares))
    tokens = F.col("n_tokens").cast("double")

    def totals(steps: list[list[float]]) -> list[float]:
        rate = rate_of(F.col("p"), steps, max_rate)
        sums = (F.sum(tokens * rate * F.col("p")[k]) for k in domains)
        return [float(x or 0) for x in posteriors.agg(*(s.alias(f"s{k}") for k, s in enumerate(sums))).first()]

    have = totals([]) if max_rate >= 1 else [x / max_rate for x in totals([])]
    whole = min((n / share for n, share in zip(have, shares) if share > 0 and n > 0), default=0.0)
    steps, now, last_gap = [], have, float("inf")
    for _ in range(rounds if whole else 0):
        # Rates have a limit, so a domain may fall short; the aims then follow the mix down.
        whole = min(whole, sum(now)) or whole
        aims = [share * whole for share in shares]
        gap = max(abs(s - aim) for s, aim in zip(now, aims)) / whole
        if gap <= tolerance or last_gap - gap < tolerance / 20:
            break
        last_gap = gap
        # Scaled by what each domain has, no curvature exceeds 1, so full steps converge.
        steps.append([(s - aim) / n if n else 0.0 for s, aim, n in zip(now, aims, have)])
        now = totals(steps)
    return posteriors.withColumn("rate", rate_of(F.col("p"), steps, max_rate))


def fit_limits(posteriors: DataFrame, limits: list[float | None], rounds: int = 25, tolerance: float = 0.002) -> DataFrame:
    """Add ``rate``, at most 1, so that no domain has more than its limit of the mix's tokens.

    None is no limit.  Only documents whose probability of a domain over its
    limit is itself above that limit are thinned.  Rounds end once no domain is
    over by more than ``tolerance`` of the mix.  Without any text of the other
    domains no mix can meet the limits, and all is kept.
    """
    limited = {k: float(limit) for k, limit in enumerate(limits) if limit is not None}
    tokens = F.col("n_tokens").cast("double")
    above = F.array(*(F.col("p")[k] - limit for k, limit in limited.items()))

    def totals(steps: list[list[float]]) -> list[float]:
        kept = tokens * rate_of(above, steps, 1.0)
        sums = (F.sum(kept * above[i]).alias(f"s{i}") for i in range(len(limited)))
        return [float(x or 0) for x in posteriors.agg(F.sum(kept).alias("whole"), *sums).first()]

    steps: list[list[float]] = []
    whole, *over = totals(steps)
    have = [x + limit * whole for x, limit in zip(over, limited.values())]
    others = sum(have) < (1 - 1e-9) * whole
    while others and len(steps) < rounds and max(over, default=0.0) > tolerance * whole:
        steps.append([max(x, 0.0) / n if n else 0.0 for x, n in zip(over, have)])
        whole, *over = totals(steps)
    return posteriors.withColumn("rate", rate_of(above, steps, 1.0))


def mix(
    docs: DataFrame,
    labels: DataFrame,
    shares: Mapping[str, float] = TARGET_SHARES,
    max_rate: float = 1.0,
    at_most: Collection[str] = (),
) -> DataFrame:
    """One row per document: doc_id, n_tokens, p by domain, rate and copies.

    ``copies`` is the rate rounded up or down by a hash of doc_id, so that its
    expectation is the rate.  A null text has no tokens and takes the rate that
    its probabilities give.  Repeated rows are treated alike.

    The shares of domains in ``at_most`` are upper limits.  If there are any,
    the other domains are kept as far as they go and ``max_rate`` is not used.
    """
    domains = list(shares)
    posteriors = stored(domain_posteriors(docs, label_domains(labels), domains), "posteriors")
    if at_most:
        rated = fit_limits(posteriors, [float(shares[d]) if d in at_most else None for d in domains])
    else:
        rated = fit_rates(posteriors, [float(shares[d]) for d in domains], max_rate)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_003)) / 1_000_003
    by_domain = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("p"))
    return rated.select(
        "doc_id", "n_tokens", by_domain.alias("p"), "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates and copies for every row of ``documents``, with domains learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the mix draws, each once, with all their columns.

    Poor and toxic text is thinned to its share; a corpus with less of it loses nothing.
    """
    drawn = mix(docs, labels, at_most=UNWANTED).where("copies > 0").select(F.col("doc_id").alias("__drawn_id"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("__drawn_id")), "left_semi")
