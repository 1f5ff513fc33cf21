"""Score texts for toxicity with weighted finite-state patterns over clauses."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from orderlake.llm.storage import Scratch, with_small_batches

# Words, contracted negations (won't) in one piece, and ends of clauses.
_TOKENS = re.compile(r"[^\W\d_]+(?:['’]t\b)?|[.!?;\n]")
_ENDS = frozenset(".!?;\n")
# Word classes of the grammar besides insults, which are learned: English, German, French, Spanish.
TARGETS = frozenset("you your yourself he she they him her them du dich dir ihr er sie euch tu toi vous il elle ils eux "
                    "usted ustedes tú ti él ella ellos".split())
NEGATIONS = frozenset("not no never nobody nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says called calls wrote claimed quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())
THREATS = frozenset("kill hurt destroy punch shoot töten umbringen schlagen tuer frapper détruire matar golpear destruir".split())
# Factors that a clause's patterns put on what follows: seen words change the state, states weigh insults.
AIMED, NEGATED, REPORTED, THREAT = 1.25, 0.25, 0.5, 2.0
# Words that a negation or report reaches.
REACH = 4
# Letters of the stems that are learned beside whole words.
STEMS = range(3, 9)


@dataclass(frozen=True)
class Model:
    """Learned insults (words, and stems with any ending) with their weights, and the calibration."""

    words: dict[str, float]
    stems: dict[str, float]
    scale: np.ndarray

    @cached_property
    def heads(self) -> frozenset[str]:
        """How insults begin: most words need no further look-up."""
        return frozenset(x[:STEMS[0]] for x in [*self.words, *self.stems])

    def weight(self, token: str) -> float:
        """How much an insult weighs: the word's own weight, or that of its strongest stem; 0 for other words."""
        if token[:STEMS[0]] not in self.heads:
            return 0.0
        return self.words.get(token) or max(self.stems.get(token[:k], 0.0) for k in STEMS)

    def features(self, text: str) -> tuple[float, float, float]:
        """The highest clause score, the sum of all and that sum for 100 words: 0 where no pattern matches."""
        tokens = _TOKENS.findall(text.lower())
        distinct = set(tokens)
        weights = {t: w for t in distinct if (w := self.weight(t))}
        scoring = weights.keys() | (THREATS & distinct)
        if not scoring:
            return 0.0, 0.0, 0.0
        best = total = 0.0
        start = 0
        for end in [*(k for k, t in enumerate(tokens) if t in _ENDS), len(tokens)]:
            clause, start = tokens[start:end], end + 1
            if not scoring.isdisjoint(clause):
                score = self._clause(clause, weights)
                best, total = max(best, score), total + score
        return best, total, 100 * total / len(tokens)

    @staticmethod
    def _clause(tokens: list[str], weights: dict[str, float]) -> float:
        """Run the composed transducers once over a clause and add up the weights they put out."""
        score, negated, reported, threat, aimed = 0.0, 0, 0, False, False
        for token in tokens:
            weight = weights.get(token)
            if token in NEGATIONS or token.endswith(("'t", "’t")):
                negated = REACH + 1
            elif token in REPORTS:
                reported = REACH + 1
            elif token in THREATS:
                threat = not negated
            elif token in TARGETS and not weight:
                score += THREAT * (REPORTED if reported else 1.0) if threat else 0.0
                aimed, threat = True, False
            if weight:
                score += weight * (AIMED if aimed else 1.0) * (NEGATED if negated else 1.0) * (REPORTED if reported else 1.0)
            negated, reported = max(0, negated - 1), max(0, reported - 1)
        return score

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1; null counts as empty."""
        return float(1 / (1 + np.exp(-_inputs(np.array([self.features(text or "")])) @ self.scale))[0])


def _inputs(features: np.ndarray) -> np.ndarray:
    best, total, density = np.log1p(features.T)
    # An insult or two in a long text, or one in a short text, is weak evidence: the lesser of both counts apart.
    return np.stack([np.ones(len(best)), best, total, density, np.minimum(total, density)], axis=1)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20000) -> Model:
    """Learn insults and the calibration from labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). At most ``max_rows`` labelled
    texts are used, in the order of a hash of their ids. Equal texts count once, as toxic if any label says so. A word counts as an insult when far more of the
    toxic texts have it, beyond chance, and a stem when far more of them have it with several endings.
    The weight is the lower bound of that log ratio.
    Without labels of both kinds, every text scores the share of toxic labels (0.5 without any).
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # Bounded by max_rows: two short columns.
    texts = scratch.write(with_small_batches(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                          .groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = set(re.findall(r"[^\W\d_]+", (text or "").lower()))
                stems = Counter(word[:k] for word in found for k in STEMS if k <= len(word))
                counts[toxic].update(found)
                counts[toxic].update(stem + "*" for stem, n in stems.items() if n > 1)
        terms = list(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
                                          pa.array([0] * len(terms), pa.int64())], ["term", "toxic", "clean"])
        terms = list(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([0] * len(terms), pa.int64()),
                                          pa.array([counts[0][t] for t in terms], pa.int64())], ["term", "toxic", "clean"])

    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        toxic = sizes.get(1, 0) / max(1, sum(sizes.values())) if sizes else 0.5
        odds = min(max(toxic, 0.001), 0.999)
        return Model({}, {}, np.array([np.log(odds / (1 - odds)), 0, 0, 0, 0]))
    terms = texts.mapInArrow(counted, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    surely = F.expr(f"ln((a + 0.5) / {sizes[1]}) - ln((b + 0.5) / {sizes[0]}) - 2.5 * sqrt(1 / (a + 0.5) + 1 / (b + 0.5))")
    found = {r[0]: r[1] for r in terms.where("a >= 4").select("term", surely.alias("w")).where("w > 0.7").collect()}
    model = Model({t: w for t, w in found.items() if t[-1] != "*"}, {t[:-1]: w for t, w in found.items() if t[-1] == "*"}, np.zeros(5))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([model.features(x or "") for x in batch.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows.T.copy()), batch.column("toxic").cast(pa.int32())],
                                             ["best", "total", "density", "toxic"])

    rows = texts.mapInArrow(featured, "best double, total double, density double, toxic int").toPandas()
    scratch.drop(texts)
    return Model(model.words, model.stems, _logistic(_inputs(rows[["best", "total", "density"]].to_numpy()), rows["toxic"].to_numpy(float)))


def _logistic(inputs: np.ndarray, wanted: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method with a slight pull to zero."""
    scale = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(inputs @ scale, -30, 30)))
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(scale))
        scale += np.linalg.solve(bend, inputs.T @ (wanted - p) - 0.1 * scale)
    return scale


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, how likely each whole text is toxic (0 to 1; null counts as empty)."""
    names = docs.columns
    if "score" in names:
        raise ValueError("docs has a column named score")
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(x) for x in batch.column("text").to_pylist()], pa.float64())
            yield batch.append_column("score", scores)

    return with_small_batches(docs).mapInArrow(scored, schema)
