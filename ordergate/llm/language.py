"""Language identification by known words, backing off to character n-grams.

Training counts, per language, the words of labelled documents and the character
n-grams of those words.  A text is scored word by word: a known word adds its log
frequency in every language; an unseen word adds the mean log frequency of its
longest n-grams that training saw, trying 4, 3, 2 and 1 characters in turn.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
MEMO_WORDS = 300_000
WORDS_AT_ONCE = 10_000


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word; all but single characters see its two ends as spaces."""
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def unit_codes(units: list[str]) -> np.ndarray:
    """The signed 64-bit hashes that Spark's ``xxhash64`` gives for the same texts."""
    codes = (xxhash.xxh64_intdigest(unit.encode("utf-8", "surrogatepass"), seed=42) for unit in units)
    return np.fromiter(codes, np.uint64, len(units)).view(np.int64)


@dataclass
class UnitTable:
    """Log frequencies of all words, or of all n-grams of one size.

    codes are the sorted hashes of the units.  Most units occur in few languages, so only those
    are held: unit i has the values from starts[i] to starts[i + 1].  In every other
    language it has the log frequency of an unseen unit there.
    """

    codes: np.ndarray
    starts: np.ndarray
    langs: np.ndarray
    logs: np.ndarray
    unseen: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, langs: np.ndarray, counts: np.ndarray, languages: int) -> UnitTable:
        """From one count per unit and language in which it occurs."""
        order = np.lexsort((langs, codes))
        codes, langs, counts = codes[order], langs[order].astype(np.int32), counts[order].astype(float)
        units, starts = np.unique(codes, return_index=True)
        totals = np.log(np.bincount(langs, counts, languages) + 0.5 * len(units))
        logs = (np.log(counts + 0.5) - totals[langs]).astype(np.float32)
        return cls(units, np.append(starts, len(codes)), langs, logs, np.log(0.5) - totals)

    def find(self, unit: str) -> np.ndarray | None:
        """Log frequency of a unit per language, or None if training never saw it."""
        rows = self.find_all([unit])[1]
        return rows[0] if len(rows) else None

    def find_all(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the units training saw, and a row of log frequencies per language for each of those."""
        codes = unit_codes(units)
        places = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        seen = self.codes[places] == codes
        first = self.starts[places[seen]]
        held = self.starts[places[seen] + 1] - first
        rows = np.tile(self.unseen, (len(first), 1))
        row = np.repeat(np.arange(len(first)), held)
        values = np.arange(len(row)) + np.repeat(first - (np.cumsum(held) - held), held)
        rows[row, self.langs[values]] = self.logs[values]
        return seen, rows


@dataclass
class LanguageModel:
    """languages, and a table per unit kind (0: words, n: n-grams of n characters)."""

    languages: list[str]
    units: dict[int, UnitTable]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of log frequencies per language for each word; zeros for one that says nothing."""
        scores = np.zeros((len(words), len(self.languages)))
        left = np.arange(len(words))
        for size in (0, *range(LONGEST_GRAM, 0, -1)):
            if size not in self.units or not len(left):
                continue
            parts = [grams(words[i], size) if size else [words[i]] for i in left]
            seen, rows = self.units[size].find_all([part for of_word in parts for part in of_word])
            owners = np.repeat(np.arange(len(left)), [len(of_word) for of_word in parts])[seen]
            found = np.bincount(owners, minlength=len(left))
            sums = np.stack([np.bincount(owners, column, len(left)) for column in rows.T], axis=1)
            scores[left[found > 0]] = sums[found > 0] / found[found > 0, None]
            left = left[found == 0]
        return scores


class _WordRows:
    """Memo from a word to its row in a growing score matrix."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places: dict[str, int] = {}
        self.rows = np.zeros((1024, len(model.languages)))

    def of(self, words: list[str]) -> np.ndarray:
        """The score rows of the words, in their order.  New words are looked up together."""
        new = list(set(words).difference(self.places))
        for start in range(0, len(new), WORDS_AT_ONCE):
            self._add(new[start : start + WORDS_AT_ONCE])
        return self.rows[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def _add(self, words: list[str]) -> None:
        used = len(self.places)
        while used + len(words) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[used : used + len(words)] = self.model.word_scores(words)
        self.places.update(zip(words, range(used, used + len(words)), strict=True))


class Detector:
    """Scores whole texts with a model, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.memo = _WordRows(model)

    def detect(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability (ties: first in order).

        A text that is null or has no letter is undetermined, with score 0.
        """
        words = WORD.findall(text.lower()) if text else []
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if len(self.memo.places) > MEMO_WORDS:
            self.memo = _WordRows(self.model)
        total = self.memo.of(words).sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _count_units(batches):
    """Per batch of (lang, text) rows: how often each language uses each word and n-gram."""
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            counts.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
        rows = []
        for lang, words in counts.items():
            units: Counter = Counter()
            for word, n in words.items():
                units[0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, size):
                        units[size, gram] += n
            rows += [(lang, kind, unit, n) for (kind, unit), n in units.items()]
        yield pd.DataFrame(rows, columns=["lang", "kind", "unit", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_docs_per_language: int = 3000) -> LanguageModel:
    """Learn a model from labelled documents; rows with a null text or label are left out.

    Each language contributes about ``max_docs_per_language`` different texts at most (chosen
    by a hash of the text, so the choice is repeatable), each once.  All their words and n-grams
    are kept, so this bound also limits the size of the model.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # Hashes tell texts apart here, so the texts themselves stay in place.
    different = rows.select("lang", F.xxhash64("text").alias("text_hash")).distinct()
    totals = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([], {})
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, max_docs_per_language / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).distinct()
    counts = (
        sample.select("lang", "text")
        .mapInPandas(_count_units, "lang string, kind int, unit string, n long")
        .groupBy("lang", "kind", "unit")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(totals)
    number = F.create_map(*[F.lit(x) for place, name in enumerate(languages) for x in (name, place)])
    # As Arrow columns: the driver would need many times the memory for a Python object per row.
    found = counts.select("kind", F.xxhash64("unit").alias("code"), number[F.col("lang")].alias("lang"), "n").toArrow().to_pandas()
    return LanguageModel(
        languages,
        {int(kind): UnitTable.of(*(part[c].to_numpy() for c in ("code", "lang", "n")), len(languages)) for kind, part in found.groupby("kind")},
    )


def language_of(df: DataFrame, text: str, model: LanguageModel) -> Column:
    """A struct column (lang_pred, score) predicted from a text column alone.

    It counts as non-deterministic, or Spark would run the model again for a filter on it.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    detectors: list[Detector] = []

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        if not detectors:
            detectors.append(Detector(shared.value))
        return pd.DataFrame([detectors[0].detect(t) for t in texts], columns=["lang_pred", "score"])

    return detect.asNondeterministic()(F.col(text))
