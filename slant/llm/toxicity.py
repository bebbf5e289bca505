"""Find toxic texts with a classifier learned from confirmed toxic examples and
unlabelled text.

Texts that nobody marked are not all clean, so they can't serve as negatives.
The linear classifier minimises the non-negative positive-unlabelled risk:
the loss on unlabelled text counts as the loss on clean text plus that on
toxic text in the proportion of the class prior, and the part left for clean
text may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.llm.sampling import bounded_sample
from slant.llm.textbytes import LOWER, WORD, mix, plain_text, runs, span_hashes, text_parts, text_slices
from slant.session import new_path, write_table

#: Texts that the classifier is fitted on at most, of either kind.
MAX_CONFIRMED, MAX_UNLABELLED = 3_000, 9_000
#: Words and word beginnings that get a weight.
FEATURES = 1_000
#: A feature must occur in so many confirmed examples, and in this share of them.
LEAST_EXAMPLES, LEAST_SHARE = 3, 0.04
#: It must be so many times as frequent in them as in unlabelled text; what only
#: toxic texts hold is as many times as frequent as one over the prior.
ENRICHED = 3
#: Lengths in bytes of the word beginnings, which inflected forms share.
BEGINNINGS = (4, 5, 6)
#: A feature met so often in a text counts as a second one; its hash is the
#: first one's, changed by this mark.
OFTEN, OFTEN_MARK = 3, np.int64(0x5BD1E995)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, in the order of the features' hashes."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text of each."""
    data = LOWER[data]
    starts, ends = runs(WORD[data], at)
    text = np.searchsorted(at, starts, side="right") - 1
    hashes, texts = [span_hashes(data, starts, ends)], [text]
    for n in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > n)
        begin = starts[longer]
        hashes.append(mix(span_hashes(data, begin, begin + n)))
        texts.append(text[longer])
    return np.concatenate(hashes).view(np.int64), np.concatenate(texts)


def _distinct(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features once, with those met often."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.append(True, (np.diff(hashes) != 0) | (np.diff(texts) != 0))[: hashes.size]
    first = np.flatnonzero(new)
    often = first[np.diff(np.append(first, hashes.size)) >= OFTEN]
    return (
        np.append(hashes[first], hashes[often] ^ OFTEN_MARK),
        np.append(texts[first], texts[often]),
    )


def _sample_features(texts: DataFrame) -> DataFrame:
    """(confirmed, features): the distinct features of each sampled text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text"):
            hashes, text = _distinct(*_features(data, at))
            order = np.argsort(text, kind="stable")
            begin = np.searchsorted(text[order], np.arange(rows.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(begin), pa.array(hashes[order]))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists], names=["confirmed", "features"])

    return texts.mapInArrow(each, "confirmed boolean, features array<long>")


def fit(confirmed: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> ToxicityModel:
    """Learn from texts known to be toxic and from texts of unknown kind.

    ``prior`` is the share of toxic texts among all.  Both inputs are used
    whole; :func:`bounded_sample` draws them.  Without a confirmed example
    the model scores every text 0.
    """
    spark = confirmed.sparkSession
    both = confirmed.select(F.lit(True).alias("confirmed"), plain_text(F.col(text)).alias("text")).unionAll(
        unlabelled.select(F.lit(False), plain_text(F.col(text)))
    )
    stored = write_table(_sample_features(both), new_path(spark, "toxicity"))
    size = {r[0]: r[1] for r in stored.groupBy("confirmed").count().collect()}
    known, other = size.get(True, 0), size.get(False, 0)
    if not known or not other:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), -np.inf)
    share = F.sum(F.when(F.col("confirmed"), 1 / known).otherwise(-ENRICHED / other))
    chosen = (
        stored.select("confirmed", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(share.alias("lead"), F.count_if("confirmed").alias("examples"))
        .where((F.col("examples") >= max(min(LEAST_EXAMPLES, known), LEAST_SHARE * known)) & (F.col("lead") > 0))
        .orderBy(F.desc("lead"), "feature")
        .limit(FEATURES)
    )
    features = np.sort(np.array([r[0] for r in chosen.select("feature").collect()], dtype=np.int64))
    wanted = F.array(*(F.lit(int(x)) for x in features)).cast("array<long>")
    rows = stored.select("confirmed", F.array_intersect("features", wanted)).collect()
    x = np.zeros((len(rows), features.size), dtype=np.float32)
    for i, (_, held) in enumerate(rows):
        x[i, np.searchsorted(features, held)] = 1
    toxic = np.array([r[0] for r in rows])
    weights, bias = _descend(x[toxic], x[~toxic], prior)
    return ToxicityModel(features, weights, bias)


def _descend(
    known: np.ndarray, other: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled logistic risk (Adam)."""
    decay = min(0.5 / len(known), 3e-3)  # the fewer examples, the smaller the weights
    theta = np.zeros(known.shape[1] + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    probability = lambda x: 1 / (1 + np.exp(-np.clip(x @ theta[:-1] + theta[-1], -30, 30)))
    slope = lambda x, d: np.append(d @ x, d.sum()) / len(x)
    for step in range(1, steps + 1):
        p, q = probability(known), probability(other)
        clean = -np.log1p(-q).mean() + prior * np.log1p(-p).mean()
        away = slope(other, q) - prior * slope(known, p)
        # Below zero the clean part is overfitted: step back on it alone.
        gradient = prior * slope(known, p - 1) + away if clean >= 0 else -away
        gradient[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _weights_of(hashes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``features`` of the hashes that are there, and which they are."""
    place = np.minimum(np.searchsorted(features, hashes), features.size - 1)
    hit = np.flatnonzero(features[place] == hashes)
    return place[hit], hit


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely each whole text is toxic, from 0 to 1; null counts as empty."""

    plain = np.union1d(model.features, model.features ^ OFTEN_MARK)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for data, at in text_parts(texts):
            total = np.full(at.size - 1, model.bias)
            if model.features.size:
                hashes, of = _features(data, at)
                _, hit = _weights_of(hashes, plain)
                hashes, of = _distinct(hashes[hit], of[hit])
                place, hit = _weights_of(hashes, model.features)
                np.add.at(total, of[hit], model.weights[place])
            with np.errstate(over="ignore"):
                out.append(1 / (1 + np.exp(-total)))
        return pa.array(np.concatenate(out))

    return score(plain_text(text))


def fit_on_labels(docs: DataFrame, labels: DataFrame, learn_from: Column) -> ToxicityModel:
    """Learn from a ``labels`` table (doc_id, toxic) over ``docs``.

    Only documents for which ``learn_from`` (over doc_id) holds are used.
    Confirmed examples are those marked toxic; the prior is their share among
    the marked ones; unlabelled text is drawn from all documents alike.
    """
    marked = labels.where(learn_from & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = marked.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    confirmed = docs.select("doc_id").join(marked.where("toxic = 1"), "doc_id", "left_semi")
    return fit(
        bounded_sample(docs, confirmed, MAX_CONFIRMED),
        bounded_sample(docs, docs.where(learn_from), MAX_UNLABELLED),
        min(max(prior, 1e-3), 0.5),
    )
