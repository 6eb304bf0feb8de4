"""Score texts for toxicity with a classifier that ignores which group a text mentions.

Features are the words of a text and their first four and five letters, so that inflected
forms of an insult count together. A logistic regression is fitted to labelled texts. For
each labelled text that names a group of people, copies are made in which that term is
swapped for another group's or for a neutral word, and any change of the score is penalised.
Neutral mentions of a group that often stands in toxic texts are thus not held against it.

Fitting takes a bounded number of labelled texts to the driver, as feature hashes. Scoring
is a map over all rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortlens.llm.near_duplicates import band_keys, super_minhash
from cohortlens.llm.words import Remembered, split_words

#: Labelled texts of each label that a model is fitted to.
TRAINING_TEXTS = 4000
#: Features of a model: the most telling ones that occur in enough differing texts.
FEATURES, LEAST_TEXTS = 4000, 3
#: Terms for groups of people, and neutral words that may stand in their place.
GROUPS = ("muslim", "muslims", "christian", "christians", "jewish", "jews", "hindu", "buddhist",
          "black", "white", "asian", "african", "arab", "latino", "immigrant", "immigrants",
          "refugees", "gay", "lesbian", "transgender", "straight", "women", "woman", "men", "man",
          "disabled", "deaf", "blind", "elderly", "frauen", "männer", "juden", "muslime",
          "femmes", "hommes", "juifs", "musulmans", "mujeres", "hombres", "judíos", "musulmanes")
NEUTRAL = ("people", "person")
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-"


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings, without case and outer punctuation."""
    text = word.decode("utf-8", "surrogatepass").lower().strip(PUNCTUATION)
    parts = {text, *(text[:n] + "*" for n in (4, 5) if len(text) >= n)} if text else ()
    return [xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) >> 1 for p in parts]


def text_features(text: str | None, known: Remembered) -> set[int]:
    """Features of all words; ``known`` remembers those of frequent words."""
    return set(chain.from_iterable(map(known.__getitem__, split_words(text))))


@dataclass
class ToxicityModel:
    """Weights by feature hash; a text's score is the logistic function of their sum."""

    intercept: float
    weights: dict[int, float]

    def scorer(self) -> Remembered:
        weights = self.weights
        return Remembered(lambda w: [f for f in word_features(w) if f in weights], 400_000)


def _distinct(rows: list[tuple[np.ndarray, int]]) -> list[tuple[np.ndarray, int]]:
    """Leave out copies and near copies, whose shared rare words would look telling.

    Two texts count as near copies if a band of the signatures agrees that their rare
    features have, those that at most every fiftieth text has.
    """
    rows = list({f.tobytes(): (f, y) for f, y in rows}.values())
    if not rows:
        return rows
    items = np.concatenate([f for f, _ in rows])
    _, which, count = np.unique(items, return_inverse=True, return_counts=True)
    rare = (count <= max(2, len(rows) // 50))[which]
    own = np.split(items, np.cumsum([len(f) for f, _ in rows])[:-1])
    own = [f[r].astype(np.uint64) for f, r in zip(
        own, np.split(rare, np.cumsum([len(f) for f, _ in rows])[:-1]))]
    seen: set[int] = set()
    kept = []
    for row, features in zip(rows, own):
        keys = set(band_keys(super_minhash([features]))[0].tolist()) if len(features) else set()
        if not keys & seen:
            kept.append(row)
        seen |= keys
    return kept


def fit_rows(rows: list[tuple[np.ndarray, int]], share: float, penalty: float = 1.0,
             steps: int = 400) -> ToxicityModel:
    """Fit the classifier to feature hashes and labels.

    ``share`` is the share of toxic texts to expect; ``penalty`` weighs the changes of the
    score (as log odds) under swapped group terms.
    """
    rows = _distinct(rows)
    label = np.array([y for _, y in rows], np.float64)
    toxic = label.sum()
    if not 0 < toxic < len(label):
        share = min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(float(np.log(share / (1 - share))), {})
    items = np.concatenate([f for f, _ in rows])
    owner = np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])
    known, column = np.unique(items, return_inverse=True)
    with_toxic = np.bincount(column, label[owner])
    with_any = np.bincount(column)
    # How far each feature's share of toxic texts is from the overall one, in standard errors.
    base = toxic / len(label)
    surprise = np.abs(with_toxic - base * with_any) / np.sqrt(with_any * base * (1 - base))
    surprise[with_any < LEAST_TEXTS] = 0
    terms = {w: set(word_features(w.encode())) for w in (*GROUPS, *NEUTRAL)}
    named = np.isin(known, list(set().union(*terms.values())))
    chosen = np.argsort(-surprise, kind="stable")[:FEATURES]
    chosen = chosen[surprise[chosen] > 2.5]
    chosen = np.union1d(chosen, np.flatnonzero(named))
    index = np.full(len(known), -1)
    index[chosen] = np.arange(len(chosen))
    held = index[column] >= 0
    row, col = owner[held], index[column][held]

    # Swapping a term takes its features away and brings the other's: one row per swap.
    place = {int(h): i for i, h in enumerate(known[chosen])}
    swap_row, swap_col, swap_by, swaps = [], [], [], 0
    for features, _ in rows:
        present = set(features[np.isin(features, known[named])].tolist()) if named.any() else ()
        for term in (w for w in GROUPS if present and terms[w] <= present):
            for other in (*GROUPS, *NEUTRAL):
                change = {f: -1 for f in terms[term] - terms[other]}
                change |= {f: 1 for f in terms[other] - present}
                for f, by in change.items():
                    if f in place:
                        swap_row.append(swaps), swap_col.append(place[f]), swap_by.append(by)
                swaps += 1
    swap_row, swap_col = np.array(swap_row, int), np.array(swap_col, int)
    swap_by = np.array(swap_by, np.float64)

    # Texts are weighted so that the labels have the expected shares.
    weight = np.where(label == 1, share / toxic, (1 - share) / (len(label) - toxic))
    weights, intercept = np.zeros(len(chosen)), float(np.log(share / (1 - share)))
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        margin = intercept + np.bincount(row, weights[col], len(rows))
        error = weight * (1 / (1 + np.exp(-margin)) - label)
        slope = np.bincount(col, error[row], len(chosen)) + 2e-4 * weights
        if swaps:
            change = np.bincount(swap_row, swap_by * weights[swap_col], swaps)
            slope += penalty / swaps * np.bincount(
                swap_col, swap_by * change[swap_row], len(chosen))
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        move = 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return ToxicityModel(float(intercept), dict(zip(known[chosen].tolist(), weights.tolist())))


def fit_toxicity(docs: DataFrame, labels: DataFrame, penalty: float = 1.0) -> ToxicityModel:
    """Fit a model to the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``)
    marks with 0 or 1.

    Of each label at most ``TRAINING_TEXTS`` are used, those with the smallest hash of their
    id. With labels of one kind only, every text gets the same score.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    sample = labels.where("toxic = 1").orderBy(order).limit(TRAINING_TEXTS).unionByName(
        labels.where("toxic = 0").orderBy(order).limit(TRAINING_TEXTS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(word_features, 300_000)  # goes with the task, workers live on
        for batch in batches:
            found = [sorted(text_features(t.as_py(), known)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic").cast(pa.int32()),
                 pa.array(found, pa.list_(pa.int64()))], ["doc_id", "toxic", "features"])

    rows = (
        docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
        .mapInArrow(features, "doc_id long, toxic int, features array<long>").toArrow()
    ).sort_by("doc_id")
    pairs = [(f.values.to_numpy(), t) for f, t in
             zip(rows["features"], rows["toxic"].to_pylist())]
    total = sum(counts.values())
    share = counts.get(1, 0) / total if total else 0.0
    return fit_rows(pairs, share, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   name: str = "toxicity") -> DataFrame:
    """Add column ``name``: the probability, from 0 to 1, that a text is toxic.

    Whole texts are scored; null and empty ones by the intercept alone. All other columns
    stay; one already called like ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: dict[int, Remembered] = {}

    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        table = scorers.setdefault(0, model.scorer()) if not scorers else scorers[0]
        sums = [sum(model.weights[f] for f in set(chain.from_iterable(
            map(table.__getitem__, split_words(t.as_py()))))) for t in texts]
        return pa.array(1 / (1 + np.exp(-(model.intercept + np.array(sums, np.float64)))))

    return docs.withColumn(name, F.arrow_udf(score, "double")(F.col(text)))

