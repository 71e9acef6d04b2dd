"""Toxicity scores from a weighted lexicon that survives disguised spellings.

Lexicon entries are whole words or beginnings of words, learned from labelled
documents. Texts are folded first: lower case, letters of other alphabets that
look Latin, and digits standing for letters. One Aho-Corasick automaton finds all
entries and exception phrases in a single pass; the summed weights are divided
by a measure of length and mapped to a probability.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import labelled_sample, saved, whole_text

#: Letters of the Cyrillic and Greek alphabets and the Latin letters they look like.
LOOKALIKES = str.maketrans("абвеикмнорстухѕіјԁαβεικνορτυχ", "abbeukmhopctyxsijdabeikvoptux")
#: Digits and signs used in place of letters.
STAND_INS = str.maketrans("013457@$", "oieastas")
#: Harmless phrases that hold an entry of the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "circus clown", "clown fish", "scum line")

#: Parts of the training documents that take turns in choosing the bar.
_FOLDS = 3

_FOREIGN = re.compile("[Ͱ-ϿЀ-ԯ]")
_SIGNS = re.compile(r"[0-9@$]+")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """``text`` in lower case with look-alike letters and, next to letters, stand-in digits replaced."""
    text = text.lower()
    if _FOREIGN.search(text):
        text = text.translate(LOOKALIKES)

    def letters(found: re.Match) -> str:
        start, end = found.span()
        beside = text[start - 1:start].isalpha() or text[end:end + 1].isalpha()
        return found[0].translate(STAND_INS) if beside else found[0]

    return _SIGNS.sub(letters, text)


def _entries(word: str, shortest: int = 4, longest: int = 7) -> list[str]:
    """What a word may match: itself, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:n] for n in range(shortest, min(longest, len(word)) + 1))]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of lexicon entries, exception phrases, and the slope and offset of the final score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (phrase, None))
        for entry, weight in self.weights.items():
            found.add_word(entry.rstrip(" "), (entry, weight))
        if len(found):
            found.make_automaton()
        return found

    def severity(self, text: str, automaton: ahocorasick.Automaton) -> float:
        """Summed weights of the words that match, each by its heaviest entry, over the log of the length."""
        if not text or not len(automaton):
            return 0.0
        text, words, excused = fold(text), {}, []
        for last, (entry, weight) in automaton.iter(text):
            start = last + 1 - len(entry.rstrip(" "))
            whole = weight is None or entry.endswith(" ")
            if text[start - 1:start].isalpha() and start or whole and text[last + 1:last + 2].isalpha():
                continue
            if weight is None:
                excused.append((start, last))
            else:
                words[start] = max(weight, words.get(start, 0.0))
        total = sum(w for at, w in words.items() if not any(a <= at <= b for a, b in excused))
        return total / np.log(len(text) + 20.0) if total else 0.0


def _without_repeats(found: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Weights of the entries in ``found`` (weight, toxic texts), without those that only repeat another.

    A beginning goes where a longer one occurs in as many toxic texts, so that
    "pathetic" does not condemn "path". Of a word and the beginning with the
    same letters, the one that explains more stays.
    """
    reach, chosen = Counter(), {}
    for entry, (_, toxic) in found.items():
        if not entry.endswith(" "):
            for n in range(1, len(entry)):
                reach[entry[:n]] = max(reach[entry[:n]], toxic)
    for entry in sorted(found):  # a beginning comes before the word with its letters
        weight, toxic = found[entry]
        letters = entry.rstrip(" ")
        if entry != letters or toxic > reach[entry]:
            if letters not in chosen or weight * toxic > np.prod(found[chosen[letters]]):
                chosen[letters] = entry
    return {entry: found[entry][0] for entry in chosen.values()}


def _lexicon(counts: pd.DataFrame, sizes: np.ndarray, without: int | None, least: int, bar: float) -> dict[str, float]:
    """Entries above ``bar`` and their weights, from the counts of all folds but ``without``."""
    used = [f for f in range(_FOLDS) if f != without]
    clean, toxic = (np.stack(counts[name].to_list())[:, used].sum(1) for name in ("clean", "toxic"))
    n_clean, n_toxic = sizes[used].sum(0)
    weights = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    strong = (toxic >= least) & (weights > bar)
    return _without_repeats(dict(zip(counts["entry"][strong], zip(weights[strong], toxic[strong]), strict=True)))


def _excused(sample: DataFrame, model: ToxicityModel, least: int) -> list[str]:
    """Pairs of words, one of them an entry, that stand in at least ``least`` harmless texts and in no toxic one."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, known = model.automaton(), {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = fold(text).split(" ")
                hit = [known.setdefault(w, model.severity(w, automaton) > 0) if w.isalpha() else False for w in words]
                found = {f"{a} {b}" for a, b, x, y in zip(words, words[1:], hit, hit[1:], strict=False)
                         if x != y and a.isalpha() and b.isalpha()}
                yield pd.DataFrame({"phrase": pd.Series(list(found), dtype=object), "label": label})

    phrases = sample.select("text", "label").mapInPandas(pairs, "phrase string, label int").groupBy("phrase")
    harmless = phrases.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).where((F.col("toxic") == 0) & (F.col("n") >= least))
    return sorted(r["phrase"] for r in harmless.collect())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", per_class: int = 10_000, least: int = 3, bars: Sequence[float] = (2.0, 3.0, 4.0),
    exceptions: Sequence[str] = EXCEPTIONS,
) -> ToxicityModel:
    """Learn the lexicon from the labelled documents, or from those for which ``train`` holds.

    At most ``per_class`` documents of each class are read; rows that repeat a
    text count once. Entries are weighed by the log ratio of their shares of toxic
    and other documents. Every entry above a bar that occurs in at least ``least``
    toxic documents counts. The bar is the one of ``bars`` whose lexicon, learned
    from two thirds of these same documents, tells the last third apart best.
    Phrases that hold an entry but are written in harmless documents only are added
    to ``exceptions``. Without toxic documents the lexicon is empty.
    """
    train = F.lit(True) if train is None else train
    sample = saved(labelled_sample(docs, labels, label_col, train, id_col, text_col, per_class).dropDuplicates(["text"]).withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).cast("int")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = defaultdict(Counter)
            for text, label, part in zip(batch["text"], batch["label"], batch["fold"], strict=True):
                seen[label, part].update({e for w in set(_WORD.findall(fold(text))) for e in _entries(w)})
            for (label, part), entries in seen.items():
                yield pd.DataFrame({"entry": pd.Series(list(entries), dtype=object), "label": label, "fold": part,
                                    "n": pd.Series(list(entries.values()), dtype="int64")})

    sizes = np.zeros((_FOLDS, 2))
    for part, label, n in sample.groupBy("fold", "label").count().collect():
        sizes[part, label] = n
    by_fold = [F.array(*[F.sum(F.when((F.col("fold") == f) & (F.col("label") == label), F.col("n")).otherwise(0))
                         for f in range(_FOLDS)]).alias(name) for label, name in enumerate(("clean", "toxic"))]
    total = [F.aggregate(name, F.lit(0).cast("long"), lambda a, n: a + n) for name in ("toxic", "clean")]
    ratio = F.log((total[0] + 0.5) / (sizes[:, 1].sum() + 1)) - F.log((total[1] + 0.5) / (sizes[:, 0].sum() + 1))
    # Entries a little below the lowest bar may pass it without a fold.
    counts = sample.mapInPandas(count, "entry string, label int, fold int, n long").groupBy("entry").agg(*by_fold).where(
        (total[0] >= least) & (ratio > min(bars) - 1)).toPandas()
    if counts.empty:
        return ToxicityModel({}, tuple(exceptions), *_calibrate(np.zeros(int(sizes.sum())), np.repeat([0.0, 1.0], sizes.sum(0).astype(int))))

    tried = [[ToxicityModel(_lexicon(counts, sizes, part, least, bar), tuple(exceptions)) for bar in bars] for part in range(_FOLDS)]
    losses = np.zeros(len(bars))
    for at in range(len(bars)):
        of_fold = F.coalesce(*[F.when(F.col("fold") == f, _severity(tried[f][at], "text")) for f in range(_FOLDS)])
        rows = sample.select("label", of_fold.alias("severity")).toPandas()
        x, y = rows["severity"].to_numpy(float), rows["label"].to_numpy(float)
        slope, offset = _calibrate(x, y)
        losses[at] = np.logaddexp(0, (1 - 2 * y) * (slope * x + offset)).sum()
    model = ToxicityModel(_lexicon(counts, sizes, None, least, bars[int(losses.argmin())]), tuple(exceptions))
    model = replace(model, exceptions=(*exceptions, *_excused(sample, model, least)))
    rows = sample.select("label", _severity(model, "text").alias("severity")).toPandas()
    slope, offset = _calibrate(rows["severity"].to_numpy(float), rows["label"].to_numpy(float))
    return replace(model, slope=slope, offset=offset)


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), by Newton steps with a small penalty."""
    features, beta = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (y - p) - ridge * beta
        step = np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + ridge * np.eye(2), slope)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def _severity(model: ToxicityModel, text_col: str) -> Column:
    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in batches:
            yield pd.Series([model.severity(t, automaton) for t in texts], dtype=float)

    return severity(whole_text(text_col))


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """The toxicity of a row's whole text, from 0 to 1; a missing text is scored as an empty one."""
    severity = _severity(model, text_col)
    return 1 / (1 + F.exp(-(F.lit(model.slope) * severity + F.lit(model.offset))))
