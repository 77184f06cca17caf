"""The parts of the toxicity grammar alone, and composed against a plain reading of clauses."""

from __future__ import annotations

import itertools
import random

import pytest

from lexispark.llm.toxicity import (
    ENDS, FACTORS, GRAMMAR, Transducer, WordWeights, clause_grammar, clause_weights, compose, insult, learn_factors, negation, reported_speech, target, threat,
)

# A made-up lexicon of hostile words.
WEIGHTS = WordWeights({"fool": 2.0, "dunce.": 3.0})


def run(machine: Transducer, symbols: str) -> list[tuple[str, float]]:
    state, found = machine.start, []
    for symbol in symbols.split():
        state, written, weight = machine.step(state, symbol)
        found.append((written, weight))
    return found


@pytest.mark.parametrize(
    "machine, symbols, written, weights",
    [
        (negation(0.3), "insult negation target insult threat pause insult", "insult negation target insult threat pause insult", [1, 1, 1, 0.3, 0.3, 1, 1]),
        (reported_speech(0.5), "pause report pause stop stop", "pause report pause stop stop", [1, 1, 0.5, 0.5, 1]),
        (reported_speech(0.5), "quote stop stop quote stop stop", "quote stop stop quote stop stop", [1, 0.5, 0.5, 1, 0.5, 1]),
        (reported_speech(0.5), "quote line stop", "quote line stop", [1, 0.5, 1]),
        (target(1.5), "insult target stop line", "insult target aimed line", [1, 1, 1.5, 1]),
        (threat(), "threat aimed threat stop aimed", "threat threatened threat stop aimed", [1] * 5),
        (insult(), "insult aimed insult threatened stop", "insult insulted insult threatened stop", [1] * 5),
    ],
)
def test_each_part_alone(machine, symbols, written, weights):
    assert run(machine, symbols) == list(zip(written.split(), weights))


def test_composing_is_feeding_one_part_with_the_other():
    first, second = target(1.5), threat()
    both, draw = compose(first, second), random.Random(1)
    for _ in range(50):
        symbols = draw.choices(["target", "threat", "stop", "pause"], k=12)
        one = run(first, " ".join(symbols))
        two = run(second, " ".join(w for w, _ in one))
        assert run(both, " ".join(symbols)) == [(w, a * b) for (_, a), (w, b) in zip(one, two)]


def plain(tokens: list[str]) -> list[float]:
    """Clause weights by the rules as they are told, with no machine."""
    found, told, quoted = [], False, False
    for ended, clause in itertools.groupby([*tokens, "\n"], lambda t: t in ENDS):
        if ended:
            for mark in clause:
                told, quoted = told and mark in ",:", quoted and mark != "\n"
            continue
        sums, denied, aimed = {"insult": 0.0, "threat": 0.0}, False, False
        for word in clause:
            denied, aimed = denied or word == "not", aimed or word == "you"
            told, quoted = told or word == "said" or (word == '"' and quoted), (word == '"') != quoted
            if weight := WEIGHTS[word]:
                sums["threat" if word == "kill" else "insult"] += weight * (FACTORS["negated"] if denied else 1)
        total = sums["insult"] + (sums["threat"] if aimed else 0)
        if total:
            found.append(total * (FACTORS["aimed"] if aimed else 1) * (FACTORS["reported"] if told or quoted else 1))
    return found


def test_the_grammar_matches_a_plain_reading():
    draw = random.Random(2)
    for _ in range(400):
        tokens = draw.choices(["fool", "dunce", "kill", "you", "not", "said", '"', "tree", ",", ".", "\n"], k=25)
        assert clause_weights(" ".join(tokens), WEIGHTS) == pytest.approx(plain(tokens)), tokens


def test_factors_follow_the_labels(spark):
    # Made up: insults are toxic even when denied, but never when reported.
    forms = [("you are no fool", 1), ("you are a fool", 1), ("he said you are a fool", 0), ("the tree is tall", 0)]
    examples = spark.createDataFrame([(f"{t}. " * (1 + k % 3), label) for k in range(60) for t, label in forms], "text string, label int")
    learned = learn_factors(examples, WEIGHTS)
    assert learned["negated"] > FACTORS["negated"] and learned["reported"] < FACTORS["reported"]
    assert clause_weights("you fool", WEIGHTS, clause_grammar(**learned)) and GRAMMAR.start == clause_grammar(**learned).start
