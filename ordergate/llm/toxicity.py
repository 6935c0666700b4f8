"""Toxicity scores by multiple-instance learning over sentences.

Only documents carry labels, but a toxic document usually has a few toxic sentences.
Each sentence gets a probability from a logistic model over the telling words and word
parts it holds; a document is toxic if any of its sentences is (noisy-or):
``p(document) = 1 - product(1 - p(sentence))``.  Training fits the sentence model
through that formula, so it also tells which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+|[.!?\n]")
SENTENCE = re.compile(r"[^.!?\n]+")
PART_SIZES = (4, 5)
MEMO_WORDS = 300_000


def word_features(word: str) -> set[str]:
    """A word between spaces, and its parts of 4 and 5 characters (a space marks an end)."""
    padded = f" {word} "
    parts = {padded[i : i + size] for size in PART_SIZES for i in range(len(padded) - size + 1)}
    return parts | {padded}


@dataclass
class ToxicityModel:
    """Weight per feature, and the score of a sentence without any of them."""

    weights: dict[str, float]
    bias: float


class _WordHits(dict):
    """Memo from a word to the weighted features in it; sentence ends map to None."""

    def __init__(self, weights: dict[str, float]):
        super().__init__({end: None for end in ".!?\n"})
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        self[word] = hits = tuple(sorted(f for f in word_features(word) if f in self.weights))
        return hits


def sentence_hits(text: str | None, memo: _WordHits) -> tuple[list[set[str]], int]:
    """The feature sets of the sentences that have any, and the number of the others."""
    found, current, words, plain = [], set(), False, 0
    for hits in map(memo.__getitem__, TOKEN.findall(text.lower()) if text else []):
        if hits:
            current.update(hits)
        if hits is not None:
            words = True
        elif words:
            if current:
                found.append(current)
            else:
                plain += 1
            current, words = set(), False
    if current:
        found.append(current)
    elif words:
        plain += 1
    return found, plain


class Scorer:
    """Scores whole texts, remembering the words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.memo = _WordHits(model.weights)

    def _sentence_logit(self, hits: set[str]) -> float:
        return self.model.bias + sum(self.model.weights[f] for f in sorted(hits))

    def score(self, text: str | None) -> float:
        """Noisy-or over the sentences; a text without words scores 0."""
        if len(self.memo) > MEMO_WORDS:
            self.memo = _WordHits(self.model.weights)
        found, plain = sentence_hits(text, self.memo)
        clean = plain * np.logaddexp(0, self.model.bias) + sum(np.logaddexp(0, self._sentence_logit(h)) for h in found)
        return float(-np.expm1(-clean))

    def offending(self, text: str | None, least: float = 0.5) -> list[tuple[int, int, float]]:
        """(start, end, probability) of each sentence whose own probability reaches ``least``."""
        spans = []
        for m in SENTENCE.finditer(text or ""):
            found, _ = sentence_hits(m[0], self.memo)
            p = float(1 / (1 + np.exp(-self._sentence_logit(found[0])))) if found else 0.0
            if p >= least:
                spans.append((m.start(), m.end(), p))
        return spans


def _document_frequencies(batches):
    """Per batch of (text, toxic) rows: in how many clean and toxic documents features occur."""
    for batch in batches:
        seen = (Counter(), Counter())
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = set(TOKEN.findall(text.lower())) - set(".!?\n")
            seen[toxic].update(set().union(*map(word_features, words)))
        both = seen[0].keys() | seen[1].keys()
        yield pd.DataFrame([(f, seen[0][f], seen[1][f]) for f in both], columns=["feature", "clean", "toxic"])


def fit_noisy_or(
    features: list[str], documents: list[tuple[int, list[set[str]], int]], steps: int = 400, rate: float = 0.1, decay: float = 1e-4
) -> ToxicityModel:
    """Fit weights to (label, feature sets of sentences, plain sentences) by Adam on the log loss.

    Weights stay at 0 or above: the features were chosen because they speak for toxicity.
    """
    place = {f: i for i, f in enumerate(features)}
    labels = np.array([d[0] for d in documents], float)
    plain = np.array([d[2] for d in documents], float)
    owner = np.array([i for i, d in enumerate(documents) for _ in d[1]], int)
    pairs = [(s, place[f]) for s, hits in enumerate(h for d in documents for h in d[1]) for f in sorted(hits)]
    rows, columns = np.array(pairs, int).reshape(-1, 2).T
    weights = np.append(np.full(len(features), 0.5), -5.0)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = weights[-1] + np.bincount(rows, weights[columns], len(owner))
        clean = np.bincount(owner, np.logaddexp(0, logits), len(labels)) + plain * np.logaddexp(0, weights[-1])
        clean = np.maximum(clean, 1e-9)
        pull = np.where(labels > 0, -1 / np.expm1(clean), 1.0) / max(1, len(labels))
        by_sentence = pull[owner] / (1 + np.exp(-logits))
        slope = np.append(
            np.bincount(columns, by_sentence[rows], len(features)),
            by_sentence.sum() + (pull * plain).sum() / (1 + np.exp(-weights[-1])),
        )
        slope[:-1] += decay * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return ToxicityModel({f: float(w) for f, w in zip(features, weights, strict=False) if w > 0}, float(weights[-1]))


def train(
    documents: DataFrame, labels: DataFrame, max_docs: int = 12_000, max_features: int = 5_000, least_docs: int = 4
) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic 0/1).

    Uses at most ``max_docs`` labelled documents, chosen by a hash of the id, and the
    ``max_features`` features that speak most for toxicity and occur in at least
    ``least_docs`` toxic documents.  Null ids, texts and labels are left out.  An id counts
    once: it is toxic if any of its labels says so, and has the first of its texts in order.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    # The labels number max_docs at most, so they can go to every task; the texts stay in place.
    labelled = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    sample = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 20.0 if sizes.get(1) else -20.0)
    lift = (F.col("toxic") / sizes[1] + 1e-9) / ((F.col("clean") + 0.5) / sizes[0])
    features = (
        sample.mapInPandas(_document_frequencies, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= least_docs) & (lift > 4))
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), "feature")
        .limit(max_features)
        .toPandas()["feature"]
        .tolist()
    )
    known = dict.fromkeys(features, 1.0)

    def collect_hits(batches):
        memo = _WordHits(known)
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                found, plain = sentence_hits(text, memo)
                rows.append((toxic, [sorted(h) for h in found], plain))
            yield pd.DataFrame(rows, columns=["toxic", "found", "plain"])

    hits = sample.mapInPandas(collect_hits, "toxic int, found array<array<string>>, plain long").toPandas()
    return fit_noisy_or(features, [(y, [set(h) for h in found], plain) for y, found, plain in hits.itertuples(index=False)])


def toxicity_of(df: DataFrame, text: str, model: ToxicityModel) -> Column:
    """A struct column (score, sentences): the document's score and its offending sentences.

    Sentences are (start, end, score) in code points.  A null or wordless text scores 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(Scorer(shared.value))
        scores = [scorers[0].score(t) for t in texts]
        spans = [scorers[0].offending(t) if s >= 0.5 else [] for t, s in zip(texts, scores, strict=True)]
        return pd.DataFrame({"score": scores, "sentences": [[{"start": a, "end": b, "score": p} for a, b, p in x] for x in spans]})

    return score(F.col(text))
