"""A grammar for toxic clauses, composed from five small weighted finite-state transducers.

A clause is a sequence of word classes. The insult and threat transducers rewrite their matches to an *attack* symbol.
The target, negation and reported-speech transducers pass attacks through, weighting them by context. Weights multiply
along the cascade, and a clause's score is the sum of its attack weights times the weight of its final state.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

import numpy as np

from weekahead.llm.arrays import Ragged

(
    OTHER,
    INSULT,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATION,
    REPORT,
    SPEAKER,
    QUOTE,
    PAUSE,
    ATTACK,
) = range(11)
_WORD_CLASSES = range(ATTACK)


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``arc`` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output."""

        def arc(state: tuple, symbol: int) -> tuple[tuple, int, float]:
            next_state, intermediate, weight = self.arc(state[0], symbol)
            other_next_state, output, other_weight = other.arc(state[1], intermediate)
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer(
            (self.start, other.start),
            arc,
            lambda state: self.final(state[0]) * other.final(state[1]),
        )


def insults(consecutive_weight: float = 1.5) -> Transducer:
    """Build a transducer that marks each insult as an attack, weighted higher if it directly follows another."""

    def arc(after_insult: bool, symbol: int) -> tuple[bool, int, float]:
        if symbol == INSULT:
            return True, ATTACK, consecutive_weight if after_insult else 1.0
        return after_insult and symbol == PAUSE, symbol, 1.0

    return Transducer(False, arc)


def build_threat_transducer(intent_weight: float = 2.0, window: int = 2) -> Transducer:
    """Build a transducer that marks a target within ``window`` words after a violent verb as an attack.

    The attack is weighted higher after a word of intent. A pause ends the verb's scope.
    """

    def arc(
        state: tuple[bool, int], symbol: int
    ) -> tuple[tuple[bool, int], int, float]:
        has_intent, words_left = state
        if symbol == PAUSE:
            return (has_intent, 0), symbol, 1.0
        if symbol == TARGET and words_left:
            return (has_intent, 0), ATTACK, intent_weight if has_intent else 1.0
        return (
            (
                has_intent or symbol == INTENT,
                window if symbol == VIOLENCE else max(words_left - 1, 0),
            ),
            symbol,
            1.0,
        )

    return Transducer((False, 0), arc)


def target_transducer(target_weight: float = 2.5) -> Transducer:
    """Build a transducer that upweights a clause if it addresses someone, before or after its attacks."""
    return Transducer(
        False,
        lambda has_target, symbol: (has_target or symbol == TARGET, symbol, 1.0),
        lambda has_target: target_weight if has_target else 1.0,
    )


def negation_transducer(negated_weight: float = 0.1, window: int = 3) -> Transducer:
    """Build a transducer that downweights attacks within ``window`` words after a negation.

    A second negation or a pause ends the negation's scope.
    """

    def arc(words_left: int, symbol: int) -> tuple[int, int, float]:
        if symbol == NEGATION:
            return 0 if words_left else window, symbol, 1.0
        if symbol == ATTACK and words_left:
            return words_left, symbol, negated_weight
        return 0 if symbol == PAUSE else max(words_left - 1, 0), symbol, 1.0

    return Transducer(0, arc)


def reported_speech_transducer(reported_weight: float = 0.15) -> Transducer:
    """Build a transducer that downweights attacks attributed to others: after a reporting verb or inside quotes.

    First-person reports such as "I said" do not count as reported speech.
    """

    def arc(
        state: tuple[bool, bool, bool], symbol: int
    ) -> tuple[tuple[bool, bool, bool], int, float]:
        reported, in_quotes, after_speaker = state
        reported = not after_speaker if symbol == REPORT else reported
        in_quotes = in_quotes != (symbol == QUOTE)
        return (
            (reported, in_quotes, symbol == SPEAKER),
            symbol,
            reported_weight if reported or in_quotes else 1.0,
        )

    return Transducer((False, False, False), arc)


class ComposedTransducer:
    """A composition of transducers, compiled into transition and weight tables over its reachable states."""

    def __init__(self, *cascade: Transducer):
        composed = reduce(
            Transducer.then,
            cascade
            or (
                insults(),
                build_threat_transducer(),
                target_transducer(),
                negation_transducer(),
                reported_speech_transducer(),
            ),
        )
        states = [composed.start]
        state_ids = {composed.start: 0}
        successors = []
        weights = []
        for state in states:
            arcs = [composed.arc(state, symbol) for symbol in _WORD_CLASSES]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            successors.append([state_ids[next_state] for next_state, _, _ in arcs])
            weights.append(
                [weight if output == ATTACK else 0.0 for _, output, weight in arcs]
            )
        self._successors = np.array(successors)
        self._weights = np.array(weights)
        self._finals = np.array([composed.final(state) for state in states])

    def score(
        self, clauses: Ragged, word_weights: np.ndarray, starts_in_quotes: np.ndarray
    ) -> np.ndarray:
        """Score all clauses in one vectorized pass, scaling each attack by the weight of the word that triggers it.

        A clause that starts inside a quotation is treated as if it began with an opening quotation mark.
        """
        lengths = clauses.lengths
        states = np.where(starts_in_quotes, self._successors[0, QUOTE], 0)
        totals = np.zeros(len(clauses))
        active = np.arange(len(clauses))
        for step in range(lengths.max(initial=0)):
            active = active[lengths[active] > step]
            word_indices = clauses.offsets[active] + step
            arc = states[active], clauses.values[word_indices]
            totals[active] += self._weights[arc] * word_weights[word_indices]
            states[active] = self._successors[arc]
        return totals * self._finals[states]
