"""Toxicity of documents by a weighted grammar over clauses.

Single words mislead: "he said you are no fool" insults nobody.  Five small
transducers read a text's hostile words and what stands around them: one each
for insults, threats, someone they aim at, negation and reported speech.
Composed into one machine, they give every clause that they match a weight.
Which words insult, and how much, is learned from labelled documents, by the
beginnings of words so that inflected forms count together; so is how much
each of the parts changes a clause's weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Hashable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import groups
from lexispark.llm.quality_classifier import bounded_labels
from lexispark.session import bound_text_batches, materialize

TOKEN = re.compile(r"\w+(?:['’]\w+)?|[.,;:!?\n\"“”„«»]")
# What ends a clause: a pause inside a sentence, the sentence's end, or the line's.
ENDS = {",": "pause", ":": "pause", ";": "stop", ".": "stop", "!": "stop", "?": "stop", "\n": "line"}
QUOTES = frozenset("\"“”„«»")
# English, German, Spanish and French words, by what they do in a clause.
TARGETS = frozenset(
    "you your you're he she they them him her these those people du dich dir ihr euch sie er diese tú te usted ustedes él ella ellos"
    " esos tu toi vous il elle ils elles ces".split()
)
NEGATIONS = frozenset("not no never isn't aren't wasn't don't without nicht kein keine nie ohne nunca sin ni pas jamais sans aucun".split())
REPORTS = frozenset(
    "said says wrote reported quoted claimed alleged called sagte schrieb berichtete nannte dijo escribió informó llamó dit écrit rapporté".split()
)
THREATS = frozenset(
    "kill hurt murder shoot stab strangle destroy töten umbringen erschießen verprügeln matar golpear disparar tuer frapper égorger".split()
)

SYMBOLS = ("target", "negation", "report", "quote", "insult", "threat", "pause", "stop", "line")

# What aim, negation and reported speech make of a clause's weight, before labels correct it.
FACTORS = {"aimed": 1.5, "negated": 0.3, "reported": 0.5}
STEPS = (0.25, 0.5, 2.0, 4.0)
THREAT_WEIGHT = 3.0
STEM_LENGTHS = range(4, 9)


def stems(word: str) -> list[str]:
    """Beginnings of a word of 4 to 8 letters, and the whole word, marked by a full stop."""
    return [word[:k] for k in STEM_LENGTHS if len(word) >= k] + [word + "."]


class WordWeights(dict):
    """The weight of a word as an insult or threat: that of its heaviest known beginning, else 0."""

    def __init__(self, known: dict[str, float]) -> None:
        super().__init__()
        self.known = known

    def __reduce__(self) -> tuple:
        return WordWeights, (self.known,)

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        weight = max((self.known.get(s, 0.0) for s in stems(word)), default=0.0)
        self[word] = weight = max(weight, THREAT_WEIGHT if word in THREATS else 0.0)
        return weight


class Transducer:
    """A weighted machine: ``arcs[state, symbol]`` is the next state, the symbol written and the arc's weight.

    A symbol without an arc is written as it is, with weight 1, and leaves the
    state alone.
    """

    def __init__(self, start: Hashable, arcs: dict[tuple[Hashable, str], tuple[Hashable, str, float]]) -> None:
        self.start, self.arcs = start, arcs

    def step(self, state: Hashable, symbol: str) -> tuple[Hashable, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))


def compose(*parts: Transducer) -> Transducer:
    """One machine that does the work of all parts: each reads what the one before writes, and weights multiply."""
    start = tuple(part.start for part in parts)
    arcs, known, open_ = {}, {start}, [start]
    while open_:
        states = open_.pop()
        for symbol in SYMBOLS:
            written, weight, after = symbol, 1.0, []
            for part, state in zip(parts, states):
                state, written, own = part.step(state, written)
                after.append(state)
                weight *= own
            arcs[states, symbol] = tuple(after), written, weight
            if tuple(after) not in known:
                known.add(tuple(after))
                open_.append(tuple(after))
    return Transducer(start, arcs)


def negation(factor: float) -> Transducer:
    """Hostile words after a negation in the same clause weigh ``factor``."""
    arcs = {("plain", "negation"): ("negated", "negation", 1.0)}
    arcs |= {("negated", word): ("negated", word, factor) for word in ("insult", "threat")}
    return Transducer("plain", arcs | {("negated", end): ("plain", end, 1.0) for end in ("pause", "stop", "line")})


def reported_speech(factor: float) -> Transducer:
    """Clauses weigh ``factor`` from a verb of saying to the end of the sentence, and within quotation marks."""
    arcs = {("direct", "report"): ("told", "report", 1.0), ("direct", "quote"): ("quoted", "quote", 1.0), ("told", "quote"): ("quoted", "quote", 1.0)}
    arcs |= {("quoted", "quote"): ("told", "quote", 1.0), ("told", "pause"): ("told", "pause", factor)}
    arcs |= {("told", end): ("direct", end, factor) for end in ("stop", "line")}
    return Transducer("direct", arcs | {("quoted", end): ("direct" if end == "line" else "quoted", end, factor) for end in ("pause", "stop", "line")})


def target(factor: float) -> Transducer:
    """Clauses that name someone weigh ``factor``, and end in ``aimed``."""
    arcs = {("nobody", "target"): ("someone", "target", 1.0)}
    return Transducer("nobody", arcs | {("someone", end): ("nobody", "aimed", factor) for end in ("pause", "stop", "line")})


def threat() -> Transducer:
    """Clauses with a threat that aims at someone end in ``threatened``."""
    arcs = {("calm", "threat"): ("open", "threat", 1.0), ("open", "aimed"): ("calm", "threatened", 1.0)}
    return Transducer("calm", arcs | {("open", end): ("calm", end, 1.0) for end in ("pause", "stop", "line")})


def insult() -> Transducer:
    """Other clauses with an insult end in ``insulted``."""
    arcs = {("civil", "insult"): ("rude", "insult", 1.0), ("rude", "threatened"): ("civil", "threatened", 1.0)}
    return Transducer("civil", arcs | {("rude", end): ("civil", "insulted", 1.0) for end in ("pause", "stop", "line", "aimed")})


def clause_grammar(aimed: float, negated: float, reported: float) -> Transducer:
    """The composed machine with the given factors."""
    return compose(negation(negated), reported_speech(reported), target(aimed), threat(), insult())


GRAMMAR = clause_grammar(**FACTORS)


def read_symbols(text: str, weights: WordWeights) -> list[tuple[str, float]]:
    """What the grammar reads of a text: symbols, and the weights of hostile words."""
    found = []
    for token in [*TOKEN.findall(text), "\n"]:
        if token in ENDS:
            found.append((ENDS[token], 0.0))
        elif token in QUOTES:
            found.append(("quote", 0.0))
        else:
            found += [(symbol, 0.0) for symbol, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) if token in words]
            if weight := weights[token]:
                found.append(("threat" if token in THREATS else "insult", weight))
    return found


def matched_clauses(symbols: list[tuple[str, float]], grammar: Transducer) -> list[float]:
    """The weights of the clauses that end in a match; a threat counts only where it aims at someone."""
    found, state, insults, threats, arcs = [], grammar.start, 0.0, 0.0, grammar.arcs
    for symbol, weight in symbols:
        state, written, factor = arcs[state, symbol]
        if symbol == "insult":
            insults += factor * weight
        elif symbol == "threat":
            threats += factor * weight
        elif symbol in ("pause", "stop", "line"):
            if written in ("insulted", "threatened"):
                found.append(factor * (insults + (threats if written == "threatened" else 0.0)))
            insults = threats = 0.0
    return found


def clause_weights(text: str, weights: WordWeights, grammar: Transducer = GRAMMAR) -> list[float]:
    """The weights of the clauses of a text that the grammar matches."""
    return matched_clauses(read_symbols(text, weights), grammar)


def findings(text: str | None, weights: WordWeights, *grammars: Transducer) -> list[float]:
    """What the score is made of, by each grammar: the heaviest clause, the sum of all, and their number, on log scales."""
    text = (text or "").lower()
    if not any(map(weights.__getitem__, set(re.findall(r"\w+", text)))):
        return [0.0, 0.0, 0.0] * len(grammars)
    symbols, found = read_symbols(text, weights), []
    for grammar in grammars:
        clauses = matched_clauses(symbols, grammar)
        found += [math.log1p(max(clauses, default=0.0)), math.log1p(sum(clauses)), math.log1p(len(clauses))]
    return found


def read_examples(examples: DataFrame, weights: WordWeights, grammars: list[Transducer]) -> tuple[np.ndarray, np.ndarray]:
    """The findings of each grammar in the labelled texts, and the labels."""

    def read(texts: pa.Array) -> pa.Array:
        return pa.array([findings(t, weights, *grammars) for t in texts.to_pylist()], pa.list_(pa.float64()))

    seen = examples.select(F.arrow_udf(read, "array<double>")("text").alias("x"), "label").toPandas()
    return np.array(seen["x"].tolist()).reshape(len(seen), len(grammars), 3), seen["label"].to_numpy(float)


def learn_factors(examples: DataFrame, weights: WordWeights) -> dict[str, float]:
    """For aim, negation and reported speech, the factor under which the labels are likeliest.

    Each factor is tried at ``STEPS`` times its first value, with the others
    at theirs; the further from it, the more the labels must speak for it.
    """
    tried = [(name, step) for name in FACTORS for step in STEPS]
    grammars = [GRAMMAR, *(clause_grammar(**FACTORS | {name: FACTORS[name] * step}) for name, step in tried)]
    found, labels = read_examples(examples, weights, grammars)

    def loss(x: np.ndarray) -> float:
        chance = x @ (coefficients := fit_logistic(x, labels))[:-1] + coefficients[-1]
        return float(np.logaddexp(0, np.where(labels > 0, -chance, chance)).sum())

    best = dict.fromkeys(FACTORS, (loss(found[:, 0]), 1.0))
    for k, (name, step) in enumerate(tried, 1):
        best[name] = min(best[name], (loss(found[:, k]) + math.log(step) ** 2, step))
    return {name: FACTORS[name] * step for name, (_, step) in best.items()}


def learn_weights(examples: DataFrame, certainty: float = 3.5, max_stems: int = 20_000) -> dict[str, float]:
    """Log odds of word beginnings in toxic against other documents, from ``(text, label)``.

    Only beginnings whose log odds are ``certainty`` standard errors above zero
    count, the ``max_stems`` surest of them: rare words prove nothing.
    """

    def stems_of(texts: list[str | None]) -> pa.Array:
        words = (set(re.findall(r"\w+", (t or "").lower())) for t in texts)
        return pa.array([list({s for w in ws for s in stems(w)}) for ws in words], pa.list_(pa.string()))

    def own(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([stems_of([]), *map(stems_of, groups(texts.to_pylist()))])

    sizes = {int(r["label"]): r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return {}
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / clean) - math.log((sizes[1] + 1) / (sizes[0] + 1))
    surest = (
        examples.select("label", F.explode(F.arrow_udf(own, "array<string>")("text")).alias("stem"))
        .groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .select("stem", odds.alias("odds"), (odds / F.sqrt(1 / toxic + 1 / clean)).alias("sure"))
        .filter(F.col("sure") >= certainty).orderBy(F.desc("sure"), "stem").limit(max_stems)
    )
    return {r["stem"]: r["odds"] for r in surest.collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 40) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last, by damped Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, shrink = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + shrink + 1e-9 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (y - p) - shrink @ weights)
        weights += step / max(1.0, np.abs(step).max())
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_labelled: int = 20_000, out: str = "toxicity") -> DataFrame:
    """Add ``out``, from 0 to 1, to every row, learned from ``labels(doc_id, label)``.

    Whole texts are scored where they are read.  Words and coefficients are
    learned from about ``max_labelled`` labelled documents at most, chosen by
    a hash of their id.  Null and empty texts have no clauses and get the score of
    harmless text; repeated rows get equal scores.  Without labels of both kinds
    the score is 0.5.  A column named ``out`` is replaced.
    """
    bound_text_batches(docs.sparkSession)
    examples = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .join(bounded_labels(labels, max_labelled), "doc_id").select("text", F.col("label").cast("int").alias("label"))
    )
    weights, grammar, coefficients = WordWeights(learn_weights(examples)), GRAMMAR, np.zeros(4)
    if weights.known:
        grammar = clause_grammar(**learn_factors(examples, weights))
    found, seen = read_examples(examples, weights, [grammar])
    if len(set(seen)) == 2:
        coefficients = fit_logistic(found[:, 0], seen)

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([[*findings(t, weights, grammar), 1.0] for t in texts.to_pylist()]).reshape(-1, 4)
        return pa.array(1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30))))

    return docs.withColumn(out, F.arrow_udf(score, "double")(F.col(text)))
