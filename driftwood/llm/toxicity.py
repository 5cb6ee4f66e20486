"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, digits
and signs inside words to the letters they stand for. The lexicon holds whole words, word
beginnings and their weights, learned from labelled documents; phrases in which an entry is
harmless are exceptions. The weights found are divided by the text's length, and two numbers,
total and density, give the score.

Texts without any entry, null and empty ones included, get the same low score. Labels that are
null, or belong to no document, are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import doc_texts, map_slices, release_memory, stored, text_bytes
from driftwood.session import ship_package

# Letters of other scripts that look like Latin ones, and the digits written for letters.
LOOK_ALIKES = dict(zip("авеѕіјӏкмнорстухԁɡαβεικνορτυχ", "abesijlkmhopctyxdgabeiknoptux"))
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}

_SIGN_IN_WORD = re.compile(r"[@$!|](?=\w)")
_WORD = re.compile(r"[^\W_]+")
_FOLD = str.maketrans(LOOK_ALIKES | DIGITS | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})

SAMPLE_DOCUMENTS = 12_000
LEAST_DOCUMENTS = 3
STEM_LENGTHS = range(4, 9)


def fold(text: str) -> str:
    """The text's words as an automaton sees them, each between single spaces."""
    text = _SIGN_IN_WORD.sub(lambda found: SIGNS[found[0]], text.lower()).translate(_FOLD)
    return f" {' '.join(_WORD.findall(text))} "


@dataclass
class Lexicon:
    """Weights by entry (` word ` or ` stem`), harmless phrases, and the score's coefficients."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    coefficients: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def hits(self, folded: str) -> list[tuple[int, str]]:
        """The longest entry at each word's start, but none inside an exception phrase."""
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for entry in {*self.weights, *self.exceptions}:
                self._automaton.add_word(entry, entry)
            self._automaton.make_automaton()
        if not len(self._automaton):
            return []
        found: dict[int, str] = {}
        harmless: list[tuple[int, int]] = []
        for end, entry in self._automaton.iter(folded):
            start = end - len(entry) + 1
            if entry in self.exceptions:
                harmless.append((start, end))
            elif len(entry) > len(found.get(start, "")):
                found[start] = entry
        # Both go by place: an entry is harmless if a phrase that starts at or before it ends after it.
        harmless.sort()
        kept, following, until = [], 0, -1
        for at in sorted(found):
            while following < len(harmless) and harmless[following][0] <= at:
                until = max(until, harmless[following][1])
                following += 1
            if at >= until:
                kept.append((at, found[at]))
        return kept

    def features(self, text: str) -> tuple[float, float]:
        """Total weight, and weight by length, both on a logarithmic scale."""
        folded = fold(text)
        total = sum(self.weights[entry] for _, entry in self.hits(folded))
        return math.log1p(total), math.log1p(1000 * total / (folded.count(" ") + 50))

    def score(self, text: str) -> float:
        """Between 0 and 1; higher is likelier toxic."""
        total, density = self.features(text)
        bias, a, b = self.coefficients
        return 1 / (1 + math.exp(-(bias + a * total + b * density)))


def _entries(folded: str) -> set[str]:
    words = set(folded.split())
    stems = {f" {word[:n]}" for word in words for n in STEM_LENGTHS if len(word) > n}
    return stems | {f" {word} " for word in words if len(word) > 2}


def learn(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE_DOCUMENTS, exceptions: tuple = ()
) -> Lexicon:
    """Learn weights, exceptions and coefficients from documents labelled 0 or 1.

    At most `sample` labelled documents are used, chosen by a hash of their id. Entries are
    counted and tested where the documents are; the driver gets those that pass.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), (F.col(label) == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    labelled = doc_texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count():
        def step(batch):
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic].update(_entries(fold(text.decode("utf-8", "replace"))) | {""})
            entries = list(counts[0].keys() | counts[1].keys())
            clean, toxic = ([found.get(entry, 0) for entry in entries] for found in counts)
            return pa.RecordBatch.from_pydict({"entry": entries, "clean": clean, "toxic": toxic})

        return step

    counts = _totals(map_slices(labelled, "text", "entry string, clean long, toxic long", count), "entry")
    lexicon = Lexicon(weigh(counts), {f" {' '.join(fold(e).split())} " for e in exceptions})
    if lexicon.weights:
        lexicon = calibrated(labelled, lexicon)
    return lexicon


def _totals(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def weigh(counts: DataFrame) -> dict[str, float]:
    """Log-odds of the entries of toxic documents; of nearly equal ones, the shortest.

    `counts` has the clean and toxic documents of every entry, and of all under the empty one.
    An entry counts if chance alone would make less than one such entry among all of them.
    """
    counts = stored(counts.where((F.col("toxic") >= LEAST_DOCUMENTS) | (F.col("entry") == "")), "toxic-entries")
    clean_all, toxic_all = counts.where("entry = ''").select("clean", "toxic").first() or (0, 0)
    entries = counts.where("entry <> ''")
    share = math.log((toxic_all + 1) / (clean_all + toxic_all + 2))
    tested = math.log(max(1, entries.count()))

    @F.pandas_udf("double")
    def chance(clean: pd.Series, toxic: pd.Series) -> pd.Series:
        ways = (clean + toxic + 1).map(math.lgamma) - (clean + 1).map(math.lgamma) - (toxic + 1).map(math.lgamma)
        return (ways + toxic * share + tested).astype(float)

    odds = F.log((F.col("toxic") + 0.5) / (toxic_all + 1)) - F.log((F.col("clean") + 0.5) / (clean_all + 1))
    passed = entries.withColumn("odds", odds).where("odds > 1").where(chance("clean", "toxic") < 0)
    weights = {row.entry: row.odds for row in passed.select("entry", "odds").collect()}
    kept: dict[str, float] = {}
    for entry in sorted(weights, key=len):
        stems = (entry[:n] for n in range(2, len(entry)))
        if not any(kept.get(stem, -1) >= weights[entry] - 0.7 for stem in stems):
            kept[entry] = weights[entry]
    return kept


def calibrated(labelled: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Find harmless phrases, then fit the coefficients by logistic regression.

    A phrase of an entry and the word after it is harmless if it stands in clean documents
    only, and in three or more of them.
    """

    def measure():
        def step(batch):
            rows: dict[str, list] = {"toxic": batch["toxic"].to_pylist(), "total": [], "density": [], "phrases": []}
            for text, toxic in zip(batch["text"].to_pylist(), rows["toxic"]):
                text = text.decode("utf-8", "replace")
                folded = fold(text)
                phrases = {" " + " ".join(folded[at + 1 : at + 200].split()[:2]) + " " for at, _ in lexicon.hits(folded)}
                total, density = lexicon.features(text)
                rows["total"].append(total)
                rows["density"].append(density)
                rows["phrases"].append(list(phrases))
            return pa.RecordBatch.from_pydict(rows, schema=pa.schema({"toxic": pa.bool_(), "total": pa.float64(), "density": pa.float64(), "phrases": pa.list_(pa.string())}))

        return step

    measured = map_slices(labelled, "text", "toxic boolean, total double, density double, phrases array<string>", measure)
    measured = stored(measured, "toxic-phrases")
    phrases = measured.select(F.explode("phrases").alias("phrase"), F.when(F.col("toxic"), 0).otherwise(1).alias("clean"), F.col("toxic").cast("int"))
    harmless = {row.phrase for row in _totals(phrases, "phrase").where("clean >= 3 AND toxic = 0").collect()}
    rows = measured.select("toxic", "total", "density").collect()
    x = np.array([(1.0, row.total, row.density) for row in rows])
    y = np.array([row.toxic for row in rows], dtype=float)
    return Lexicon(lexicon.weights, lexicon.exceptions | harmless, tuple(logistic(x, y)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Coefficients of a lightly penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def score(lexicon: Lexicon, text: str = "text") -> Column:
    """A column of scores, usable in any projection or filter of a frame with that text column."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        found = texts.map(lambda data: lexicon.score(data.decode("utf-8", "replace"))).astype(float)
        release_memory()
        return found

    return scores(text_bytes(text))


def scored(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """`doc_id` and `score` of every document."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), score(lexicon).alias("score"))


def reject(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """The documents that score below `threshold`, with all their columns."""
    ship_package(docs.sparkSession)
    return docs.where(score(lexicon) < threshold)
