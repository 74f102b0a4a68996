"""Score texts for toxicity with a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation and reported speech. Insult stems
and their weights are learned from labelled texts; the other classes are short word lists.
Three weighted transducers read the symbols around each insult or threat, one the other's
output: negation weakens what follows it, reported speech weakens what it quotes, and a
target strengthens an insult and makes a threat one. They are composed into a single
machine, which reads a clause once. A logistic model turns a text's clause scores into a
probability. A word alone never decides; its clause and the rest of the text do.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Word classes of the grammar in English, French, German and Spanish.
THREATS = (
    "kill kills killing hurt hurts hurting destroy destroys destroying beat beats beating shoot shoots shooting stab stabs stabbing "
    "tuer tue tuerai frapper frappe frapperai töten töte tötet schlagen schlage schlägt umbringen "
    "matar mato mataré golpear golpeo golpearé destruir destruyo destruiré").split()
TARGETS = "you your yours u they them tu toi vous ton votre du dich dir euch ihr tú usted ustedes vosotros te".split()
NEGATIONS = "not no never isn aren don doesn nobody pas jamais aucun nicht nie kein keine nunca jamás ningún".split()
REPORTS = "said says wrote writes called quoted claimed dit écrit appelé sagte schrieb nannte dijo escribió llamó".split()
_SYMBOLS = {word: symbol for symbol, words in (("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) for word in words}

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
#: Characters outside of words become blanks, so that a blank stands before every word.
_NO_LETTER = re.compile(r"[\W\d_]")

#: Symbols: I insult, H threat, i and h weakened ones, T target, N negation, R reported speech, and any other word.
_ALPHABET = "IHihTNR."
_WEAKENED, _TARGET_GAIN, _THREAT_WEIGHT = 0.5, 1.25, 4.0
_REACH = 60

FEATURES = 5


class Transducer(NamedTuple):
    """A deterministic weighted transducer; its first state is ``start``.

    ``arcs`` gives for a state and a symbol the next state, the symbol written and a factor;
    ``final`` the factor for ending in a state, 1 if it is not listed.
    """

    start: object
    arcs: dict[tuple[object, str], tuple[object, str, float]]
    final: dict[object, float]

    def weigh(self, symbols: str) -> float:
        """The product of all factors on the way through the symbols."""
        state, weight = self.start, 1.0
        for symbol in symbols:
            state, _, factor = self.arcs[state, symbol]
            weight *= factor
        return weight * self.final.get(state, 1.0)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    start = (first.start, second.start)
    arcs, final, states = {}, {}, [start]
    for a, b in states:  # grows while new states are reached
        final[a, b] = first.final.get(a, 1.0) * second.final.get(b, 1.0)
        for symbol in _ALPHABET:
            next_a, middle, factor = first.arcs[a, symbol]
            next_b, written, more = second.arcs[b, middle]
            arcs[(a, b), symbol] = ((next_a, next_b), written, factor * more)
            if (next_a, next_b) not in final and (next_a, next_b) not in states:
                states.append((next_a, next_b))
    return Transducer(start, arcs, final)


def weakener(trigger: str, reach: int, across: str) -> Transducer:
    """Weaken an insult or threat up to ``reach`` words after ``trigger``, with only symbols of ``across`` between.

    A state is the number of words that the trigger still reaches.
    """
    arcs = {}
    for left in range(reach + 1):
        for symbol in _ALPHABET:
            if symbol in "IH" and left:
                arcs[left, symbol] = (0, symbol.lower(), _WEAKENED)
            else:
                arcs[left, symbol] = (
                    reach if symbol == trigger else max(0, left - 1) if symbol in across else 0, symbol, 1.0)
    return Transducer(0, arcs, {})


def targeter(insult_reach: int, threat_reach: int) -> Transducer:
    """Strengthen an insult with a target near it; drop a threat that is weakened or has none.

    States are ("target", words that the last target still reaches), ("I" or "H", words in which
    a target may still follow), "done" and "dropped".
    """
    arcs, final = {}, {"dropped": 0.0}
    for symbol in _ALPHABET:
        arcs["done", symbol], arcs["dropped", symbol] = ("done", symbol, 1.0), ("dropped", symbol, 1.0)
    for left in range(insult_reach + 1):
        after = {"T": insult_reach, ".": max(0, left - 1)}
        for symbol in _ALPHABET:
            arcs[("target", left), symbol] = (("target", after.get(symbol, 0)), symbol, 1.0)
            arcs[("I", left), symbol] = (("I", left - 1) if symbol == "." and left > 1 else "done", symbol,
                                         _TARGET_GAIN if symbol == "T" else 1.0)
            arcs[("H", left), symbol] = (("H", left - 1) if symbol == "." and left > 1
                                         else "done" if symbol == "T" else "dropped", symbol, 1.0)
        for insult in "Ii":
            arcs[("target", left), insult] = ("done", insult, _TARGET_GAIN) if left else (("I", insult_reach), insult, 1.0)
        near = left > insult_reach - threat_reach
        arcs[("target", left), "H"] = ("done" if near else ("H", threat_reach), "H", 1.0)
        arcs[("target", left), "h"] = ("dropped", "h", 1.0)
        final["H", left] = 0.0
    return Transducer(("target", 0), arcs, final)


GRAMMAR = compose(compose(weakener("N", 3, "."), weakener("R", 5, "ihTNR.")), targeter(5, 4))


def learn_stems(texts: list[str], toxic: list[int], min_texts: int = 4, least: float = 1.0) -> dict[str, float]:
    """Weigh word beginnings by how much more often toxic texts have them.

    The weight is the lower bound of the log ratio of the two shares. Stems are taken
    from the heaviest down, and a word that one explains no longer counts for others.
    """
    totals = Counter(toxic)
    texts_of: dict[str, set[int]] = defaultdict(set)
    for number, text in enumerate(texts):
        for word in set(_WORD.findall(text.lower())):
            if len(word) >= 3:
                texts_of[word].add(number)

    def weight(numbers: set[int]) -> float:
        bad = sum(toxic[n] for n in numbers)
        good = len(numbers) - bad
        if bad < min_texts:
            return 0.0
        ratio = math.log((bad + 0.5) / (totals[1] + 1)) - math.log((good + 0.5) / (totals[0] + 1))
        return ratio - 1.5 * math.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))

    counts: Counter = Counter()
    for word, numbers in texts_of.items():
        bad = sum(toxic[n] for n in numbers)
        for end in range(3, min(len(word), 12) + 1):
            counts[word[:end]] += bad
    words_of: dict[str, list[str]] = defaultdict(list)
    for word in texts_of:
        for end in range(3, min(len(word), 12) + 1):
            if counts[word[:end]] >= min_texts:
                words_of[word[:end]].append(word)

    def of_stem(stem: str, explained: set[str]) -> float:
        return weight(set().union(*(texts_of[w] for w in words_of[stem] if w not in explained)))

    first = {stem: value for stem in words_of if (value := of_stem(stem, set())) > least}
    stems: dict[str, float] = {}
    explained: set[str] = set()
    for stem in sorted(first, key=lambda s: (-round(first[s], 1), -len(s), s)):
        if (value := of_stem(stem, explained)) > least:
            stems[stem] = value
            explained.update(words_of[stem])
    return stems


def _automaton(stems: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in THREATS:
        found.add_word(f" {word}", (len(word), "H", _THREAT_WEIGHT))
    for stem, weight in stems.items():
        found.add_word(f" {stem}", (len(stem), "I", weight))
    found.make_automaton()
    return found


def _clause_score(text: str, start: int, symbol: str, weight: float) -> float:
    """Run the grammar over the words around one match, within its clause."""
    before = _CLAUSE_END.split(text[max(0, start - _REACH):start])[-1]
    after = _CLAUSE_END.split(text[start:start + _REACH])[0]
    symbols = "".join(_SYMBOLS.get(w, ".") for w in _WORD.findall(before)) + symbol
    symbols += "".join(_SYMBOLS.get(w, ".") for w in _WORD.findall(after)[1:])
    return weight * GRAMMAR.weigh(symbols)


def clause_features(text: str, automaton: ahocorasick.Automaton) -> list[float]:
    """What the clause scores of a text come to: best, second best word, sum, density, none."""
    text = text.lower()
    flat = " " + _NO_LETTER.sub(" ", text)
    best: dict[str, float] = {}
    total = 0.0
    last = (-1, 0.0)
    for end, (length, symbol, weight) in automaton.iter(flat):
        if symbol == "H" and flat[end + 1:end + 2].strip():
            continue  # threats are whole words, insults may be stems
        start = end - length  # in the text; the blank before the word is not part of it
        score = _clause_score(text, start, symbol, weight)
        if start == last[0]:  # a longer stem of the same word
            score, total = max(score, last[1]), total - last[1]
        last = (start, score)
        total += score
        word = text[start:start + length]
        best[word] = max(best.get(word, 0.0), score)
    top = sorted(best.values(), reverse=True)[:2] + [0.0, 0.0]
    return [top[0], top[1], math.log1p(total), math.sqrt(total * 100 / (len(text) + 200)), float(not total)]


def fit_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.01, steps: int = 50) -> list[float]:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) / len(x) + penalty * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x / len(x) + penalty * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights.tolist()


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 2500,
    max_chars: int = 100_000,
) -> dict:
    """Learn stems and weights from labelled documents; returns a plain dictionary.

    At most ``max_rows`` documents of each label are used, picked by hash, none longer
    than ``max_chars`` and none with the text of another; of equal texts with different labels
    the toxic one counts. Stems come from two thirds of
    them and the logistic weights from the rest. Without both labels every score is 0.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    picked = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(max_rows) for y in (0, 1)]
    shares = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    sample = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(picked[0].union(picked[1])), "id")  # at most twice max_rows ids
        .where(F.char_length("text") <= max_chars)
        .select("text", "toxic").collect()
    )
    rows = sorted(dict(sorted((row["text"], row["toxic"]) for row in sample)).items())
    for_stems = [row for i, row in enumerate(rows) if i % 3]
    for_weights = [row for i, row in enumerate(rows) if i % 3 == 0]
    if len({y for _, y in for_stems}) < 2 or len({y for _, y in for_weights}) < 2:
        return {"stems": {}, "weights": [0.0] * FEATURES + [-30.0]}
    stems = learn_stems([text for text, _ in for_stems], [y for _, y in for_stems])
    automaton = _automaton(stems)
    features = np.array([clause_features(text, automaton) for text, _ in for_weights])
    weights = fit_weights(features, np.array([y for _, y in for_weights], float))
    # The sample holds more toxic texts than the labels do.
    taken = Counter(y for _, y in for_weights)
    weights[-1] += math.log(shares[1] / shares[0]) - math.log(taken[1] / taken[0])
    return {"stems": stems, "weights": weights}


def score_toxicity(documents: DataFrame, model: dict, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add each text's probability of being toxic, from 0 to 1; NULL reads as an empty text.

    Nothing but the text is looked at. All rows and columns stay; a column named
    ``score_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton, weights = _automaton(shared.value["stems"]), shared.value["weights"]
        for column in columns:
            sums = [sum(w * f for w, f in zip(weights, [*clause_features(x.as_py() or "", automaton), 1.0])) for x in column]
            yield pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in sums], pa.float64())

    return documents.withColumn(score_col, F.arrow_udf(score, "double")(F.col(text_col).cast("string")))
