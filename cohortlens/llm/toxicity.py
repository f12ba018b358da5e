"""Toxicity scores of whole texts from a small convolutional classifier.

Words and their stems are hashed into a table of embeddings.  Filters of one, two and three
words slide over the text, each keeps its strongest response anywhere in it,
and a linear layer turns those into a score.  For scoring, each filter's response
to a distinct word is computed once, so a text costs a few look-ups a word.

The model is trained on all labelled documents it may learn from.  A few
thousand of them are fitted in one go.  If there are more, that fit on an equal
number of both labels is only the start: then every task trains on its own
share of the rows, and the weights that the tasks reach are averaged.

A fifth of the labelled rows is kept from training to set thresholds: the score
is scaled so that the best common threshold reads 0.3, and each language gets
the threshold that suits it best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import class_sample, held_out
from cohortlens.llm.storage import remove_stored, stored
from cohortlens.llm.text_blocks import WordTable, blocks, map_texts, starts_of

THRESHOLD = 0.3
ROWS, DIMENSIONS, FILTERS, WIDTHS = 1 << 14, 12, 8, (1, 2, 3)
GAP = ROWS - 1
STEMS = (4, 5, 7)
MIN_TEXTS = 5
#: A word must occur in one of this many texts to be learned.
USED_ONCE_IN = 400
#: How often all labelled rows are gone through after the start, and the step size then.
PASSES, PASS_RATE = 1, 0.01
#: How often the rows of the start are gone through before that.
START_EPOCHS = 5
#: Rows of the embeddings that are averaged together.
AVERAGED_ROWS = 1024
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass
class ToxicityModel:
    """Responses (table row, filter step, filter), biases, the last layer and thresholds by language."""

    responses: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)


def word_rows(words: list[str]) -> tuple[np.ndarray]:
    """Table rows of each word and of its stems, without the marks around it; unused places get the gap row."""
    rows = np.full((len(words), 1 + len(STEMS)), GAP)
    for i, word in enumerate(words):
        if bare := word.strip(PUNCTUATION):
            rows[i, 0] = zlib.crc32(bare.encode()) % GAP
            for k, size in enumerate(STEMS, 1):
                if len(bare) >= size:
                    rows[i, k] = zlib.crc32(f"{bare[:size]}*".encode()) % GAP
    return (rows,)


def laid_out(texts: list[str | None], table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts with gaps after each text, and where filters on each text start first and no more.

    The last start is just after a text: the gap is as wide as the widest
    filter, so no filter sees two texts and an empty text has a place too.
    """
    rows, counts = table.look_up([[""], *((text or "").lower().split() for text in texts)])
    blank, rows, counts = rows[0], rows[1:], counts[1:]
    gap = max(WIDTHS)
    starts = starts_of(counts + gap)
    laid = np.full(int(counts.sum()) + gap * len(counts) + gap, blank)
    laid[np.arange(len(rows)) + np.repeat(starts - starts_of(counts), counts)] = rows
    return laid, starts, starts + counts + 1


def pooled(responses: np.ndarray, laid: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The strongest response of each filter in each text; responses are by filter step and word."""
    out, step, n = [], 0, len(laid) - max(WIDTHS) + 1
    edges = np.stack([starts, ends], 1).ravel()
    for width in WIDTHS:
        total = responses[:, step][laid[:n]]
        for k in range(1, width):
            total += responses[:, step + k][laid[k : k + n]]
        out.append(np.maximum.reduceat(total, edges)[::2])
        step += width
    return np.concatenate(out, 1)


def response_table(model: ToxicityModel) -> WordTable:
    """Every filter step's response to each distinct word, computed once per word."""

    def compute(words: list[str]) -> tuple[np.ndarray]:
        return (model.responses[word_rows(words)[0]].sum(1),)

    return WordTable(compute, limit=150_000)


def raw_scores(model: ToxicityModel, texts: list[str | None], table: WordTable) -> np.ndarray:
    laid, starts, ends = laid_out(texts, table)
    strongest = np.maximum(pooled(table.columns[0], laid, starts, ends) + model.bias, 0)
    return strongest @ model.weights + model.offset


def text_use(texts: list[str | None], table: WordTable) -> np.ndarray:
    """In how many of the texts each table row occurs."""
    rows, counts = table.look_up([[""], *((text or "").lower().split() for text in texts)])
    text = np.repeat(np.arange(len(counts)), counts)
    pairs = np.unique(text[:, None] * ROWS + table.columns[0][rows])
    return np.bincount(pairs % ROWS, minlength=ROWS)


def first_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    return {
        "embed": rng.normal(0, 0.1, (ROWS, DIMENSIONS)),
        "filters": rng.normal(0, 0.3, (sum(WIDTHS), DIMENSIONS, FILTERS)),
        "bias": np.zeros(FILTERS * len(WIDTHS)),
        "weights": rng.normal(0, 0.3, FILTERS * len(WIDTHS)),
        "offset": np.array([-1.0]),
    }


def train(texts: list[str], toxic: np.ndarray, epochs: int = 12) -> dict[str, np.ndarray]:
    """Weights fitted to these texts from random ones.

    Table rows that few texts use stay 0, so that no text is learned by heart.
    """
    rng = np.random.default_rng(11)
    table = WordTable(word_rows)
    rare = text_use(texts, table) < max(MIN_TEXTS, len(texts) // USED_ONCE_IN)
    rare[GAP] = True
    p = first_weights(rng)
    p["embed"][rare] = 0
    return improve(p, rare, texts, toxic, table, rng, epochs)


def improve(
    p: dict[str, np.ndarray],
    rare: np.ndarray,
    texts: list[str],
    toxic: np.ndarray,
    table: WordTable,
    rng: np.random.Generator,
    epochs: int = 1,
    batch: int = 24,
    rate: float = 0.01,
) -> dict[str, np.ndarray]:
    """Fit embeddings, filters and the last layer by Adam on the logistic loss, changing ``p`` in place."""
    table.look_up([(text or "").lower().split() for text in texts])  # all new words at once
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    turn = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            laid, starts, ends = laid_out([texts[i] for i in chosen], table)
            n = len(laid) - max(WIDTHS) + 1
            laid = table.columns[0][laid]
            words = p["embed"][laid].sum(1)
            best, place, step = [], [], 0
            for width in WIDTHS:
                total = sum(words[k : k + n] @ p["filters"][step + k] for k in range(width))
                where = np.stack([a + total[a:b].argmax(0) for a, b in zip(starts, ends)])
                place.append(where)
                best.append(np.take_along_axis(total, where, 0))
                step += width
            pool = np.concatenate(best, 1) + p["bias"]
            shown = np.maximum(pool, 0)
            miss = 1 / (1 + np.exp(-(shown @ p["weights"] + p["offset"]))) - toxic[chosen]
            miss /= len(chosen)
            back = np.outer(miss, p["weights"]) * (pool > 0)
            slope = {k: np.zeros_like(v) for k, v in p.items()}
            slope["weights"], slope["offset"], slope["bias"] = shown.T @ miss, miss.sum(keepdims=True), back.sum(0)
            step = 0
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(width):
                    row = laid[place[i] + k]
                    slope["filters"][step + k] = np.einsum("nfsd,nf->df", p["embed"][row], part)
                    to_word = part[:, :, None] * p["filters"][step + k].T
                    np.add.at(slope["embed"], row, to_word[:, :, None, :])
                step += width
            slope["embed"][rare] = 0
            turn += 1
            for k in p:
                first[k] += 0.1 * (slope[k] - first[k])
                second[k] += 0.001 * (slope[k] ** 2 - second[k])
                p[k] -= rate * first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
    return p


def as_model(p: dict[str, np.ndarray]) -> ToxicityModel:
    responses = np.stack([p["embed"] @ f for f in p["filters"]], 1).astype(np.float32)
    return ToxicityModel(responses, p["bias"].astype(np.float32), p["weights"].astype(np.float32), float(p["offset"][0]))


def best_threshold(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The cut with the best F1, halfway to the next lower score."""
    order = np.argsort(-scores)
    hits = np.cumsum((toxic * weight)[order])
    f1 = 2 * hits / (np.cumsum(weight[order]) + hits[-1])
    k = int(f1.argmax())
    below = scores[order][min(k + 1, len(order) - 1)]
    return float((scores[order][k] + below) / 2)


def set_thresholds(model: ToxicityModel, scores: np.ndarray, toxic: np.ndarray, language: np.ndarray, weight: np.ndarray, texts: np.ndarray) -> None:
    """Scale the score and set thresholds by language, from raw scores and the share of toxic ones among the texts with each."""
    common = best_threshold(scores, toxic, weight)
    model.offset += float(np.log(THRESHOLD / (1 - THRESHOLD))) - common
    for name in set(language):
        own = language == name
        if (toxic * texts)[own].sum() >= 20 and ((1 - toxic) * texts)[own].sum() >= 20:
            cut = best_threshold(scores[own], toxic[own], weight[own]) - common
            model.thresholds[name] = float(1 / (1 + (1 - THRESHOLD) / THRESHOLD * np.exp(-cut)))


def fit(texts: list[str], toxic: list[int], languages: list[str | None], toxic_share: float) -> ToxicityModel:
    """Train on four fifths of the rows and set thresholds on the rest.

    ``toxic_share`` is the share of toxic documents among all labelled ones,
    which the rows need not keep.  With one label only, every score is 0 or 1.
    """
    labels, language = np.array(toxic, float), np.array([x or "" for x in languages], object)
    if len(set(toxic)) < 2:
        sure = 50.0 if len(toxic) and toxic[0] else -50.0
        steps, pooled_size = sum(WIDTHS), FILTERS * len(WIDTHS)
        return ToxicityModel(np.zeros((ROWS, steps, FILTERS), np.float32), np.zeros(pooled_size), np.zeros(pooled_size), sure)
    check = np.random.default_rng(3).random(len(texts)) < 0.2
    check[[int(labels.argmax()), int(labels.argmin())]] = False
    model = as_model(train([t for t, c in zip(texts, check) if not c], labels[~check]))
    if len(set(labels[check])) < 2:
        check[:] = True
    scores = raw_scores(model, [t for t, c in zip(texts, check) if c], response_table(model))
    labels, language = labels[check], language[check]
    weight = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    set_thresholds(model, scores, labels, language, weight, np.ones(len(labels)))
    return model


def seldom_used(rows: DataFrame, sizes: dict[int, int]) -> np.ndarray:
    """Table rows that too few of all texts use, where both labels count alike however many texts have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, used_by = WordTable(word_rows), np.zeros((2, ROWS), int)
        for batch in batches:
            for block in blocks(batch, 0):
                texts, toxic = block.column(0).to_pylist(), block.column(1).to_numpy()
                for label in (0, 1):
                    used_by[label] += text_use([t for t, own in zip(texts, toxic == label) if own], table)
        label, row = np.nonzero(used_by)
        yield pa.RecordBatch.from_pydict({"toxic": label, "row": row, "texts": used_by[label, row]})

    counts = rows.select("text", "toxic").mapInArrow(run, "toxic bigint, row bigint, texts bigint")
    used_by = np.zeros((2, ROWS))
    for r in counts.groupBy("toxic", "row").agg(F.sum("texts").alias("texts")).collect():
        used_by[r.toxic, r.row] = r.texts
    rare = (used_by.sum(0) < MIN_TEXTS) | (used_by[0] / sizes[0] + used_by[1] / sizes[1] < 2 / USED_ONCE_IN)
    rare[GAP] = True
    return rare


def improve_on_all(rows: DataFrame, p: dict[str, np.ndarray], rare: np.ndarray) -> dict[str, np.ndarray]:
    """Weights after every task has trained on all its rows, averaged over the tasks by their numbers of rows."""
    flat = {k: v.shape for k, v in p.items() if k != "embed"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, texts = {k: v.copy() for k, v in p.items()}, 0
        table, rng = WordTable(word_rows), np.random.default_rng(5)
        for batch in batches:
            for block in blocks(batch, 0):
                labels = block.column(1).to_numpy().astype(float)
                improve(own, rare, block.column(0).to_pylist(), labels, table, rng, rate=PASS_RATE)
                texts += len(labels)
        if texts:
            parts = [own["embed"][at : at + AVERAGED_ROWS] for at in range(0, ROWS, AVERAGED_ROWS)]
            parts.append(np.concatenate([own[k].ravel() for k in flat]))
            values = [part.astype(np.float32).tobytes() for part in parts]
            yield pa.RecordBatch.from_pydict({"part": range(len(parts)), "texts": [texts] * len(parts), "values": values})

    def average(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["texts", "values"])  # the same sum each time, whichever task ends first
        total = sum(np.frombuffer(v, np.float32) * float(n) for v, n in zip(group["values"], group["texts"]))
        mean = (total / group["texts"].sum()).astype(np.float32).tobytes()
        return pd.DataFrame({"part": group["part"].iloc[:1], "values": [mean]})

    trained = rows.select("text", "toxic").mapInArrow(run, "part bigint, texts bigint, values binary")
    means = trained.groupBy("part").applyInPandas(average, "part bigint, values binary").collect()
    *embed, rest = (np.frombuffer(r["values"], np.float32).astype(float) for r in sorted(means, key=lambda r: r["part"]))
    ends = np.cumsum([int(np.prod(shape)) for shape in flat.values()])[:-1]
    others = {k: part.reshape(shape) for (k, shape), part in zip(flat.items(), np.split(rest, ends))}
    return {"embed": np.concatenate(embed).reshape(ROWS, DIMENSIONS), **others}


def fit_on_all(labelled: DataFrame, per_class: int) -> ToxicityModel:
    """Train on four fifths of all rows (doc_id, text, lang, toxic), which have both labels, and set thresholds on the rest.

    Training starts from a fit on about ``per_class`` rows of each label.
    """
    rows = stored(labelled.withColumn("check", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(5)) == 0), "labelled-texts")
    sizes = {(r["check"], r["toxic"]): r["count"] for r in rows.groupBy("check", "toxic").count().collect()}
    trained_on, checked = rows.where("NOT check"), rows.where("check")
    if len(sizes) < 4:  # a label is too rare to be split
        trained_on = checked = rows
        sizes = {(False, label): sum(n for (_, own), n in sizes.items() if own == label) for label in (0, 1)}
    start = class_sample(trained_on, "toxic", per_class).select("text", "toxic", "doc_id").orderBy("doc_id").collect()
    p = train([r["text"] or "" for r in start], np.array([r["toxic"] for r in start], float), START_EPOCHS)
    rare = seldom_used(trained_on, {label: sizes[False, label] for label in (0, 1)})
    for _ in range(PASSES):
        p = improve_on_all(trained_on, p, rare)
    model = as_model(p)
    table = response_table(model)

    def run(block: pa.RecordBatch) -> dict:
        return {"raw": raw_scores(model, block.column(2).to_pylist(), table).astype(float)}

    # Equal to three digits is equal enough for a threshold, and leaves few different scores however many rows there are.
    scores = map_texts(checked, run, "raw double", keep=("lang", "toxic")).groupBy(
        F.coalesce("lang", F.lit("")).alias("lang"), F.round("raw", 3).alias("raw")
    ).agg(F.avg("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).orderBy("lang", "raw").toPandas()
    texts = scores["texts"].to_numpy(float)
    set_thresholds(model, scores["raw"].to_numpy(), scores["toxic"].to_numpy(), scores["lang"].to_numpy(object), texts, texts)
    remove_stored(rows)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score, predicted (1 from the common threshold on) and flagged.

    ``flagged`` is true from the threshold of the document's own language on.
    A null text counts as empty and gets the score of a text without words.
    """

    def run(block: pa.RecordBatch) -> dict:
        raw = raw_scores(model, block.column(2).to_pylist(), table).astype(float)
        return {"score": 1 / (1 + np.exp(-np.clip(raw, -50, 50)))}

    table = response_table(model)
    own = [F.when(F.coalesce("lang", F.lit("")) == name, cut) for name, cut in sorted(model.thresholds.items())]
    return map_texts(docs, run, "score double", keep=("doc_id", "lang")).select(
        "doc_id",
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce(*own, F.lit(THRESHOLD))).alias("flagged"),
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Fit on all labelled documents that are not held out; up to ``per_class`` of each label are fitted in one go."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    rows = docs.select("doc_id", "text", "lang").join(known, "doc_id")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) == 2 and max(sizes.values()) > per_class:
        return fit_on_all(rows, per_class)
    # Rows of one label all say the same, so a bounded number of them is enough.
    few = class_sample(rows, "toxic", per_class).orderBy("doc_id").collect()
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return fit([r["text"] or "" for r in few], [r["toxic"] for r in few], [r["lang"] for r in few], share)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for every row of ``documents``, learned from the labelled rows not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "flagged")
