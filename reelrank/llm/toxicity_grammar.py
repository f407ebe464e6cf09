"""A weighted finite-state grammar of abusive clauses.

Words are first mapped to symbols. A clause then passes through five small transducers, each emitting one weighted
output symbol per input symbol. The first two mark insults and threats as hits; the others reweight hits based on
their target, negation and reported speech. The cascade is composed into a single transition table by multiplying
the weights of its stages. A clause's score is the sum of its hit weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

SYMBOLS = range(18)
(
    OTHER,
    INSULT,
    SLIGHT,
    INTENSIFIER,
    VIOLENCE,
    FORCE,
    INTENT,
    TARGET,
    POSSESSIVE,
    LINK,
) = SYMBOLS[:10]
NEGATOR, OPINION, SPEAKER, REPORTER, QUOTE, PAUSE, STOP, HIT = SYMBOLS[10:]
# A clause needs at least one of these symbols to produce a hit.
ABUSIVE = (INSULT, SLIGHT, VIOLENCE, FORCE)

# Maximum number of neutral words for which a cue stays active.
CUE_WINDOW = 4

# Words and punctuation for each symbol, lowercased and without apostrophes. Training can add more insults. SLIGHT
# and FORCE words also have harmless senses, and LINK words connect a person to a predicate.
VOCABULARY = {
    INSULT: """asshole bastard bitch cretin dumbass idiot idiots imbecile loser losers moron morons pathetic scumbag
        stupid""",
    SLIGHT: "clown disgusting dumb fool jerk scum trash vermin worthless",
    INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    VIOLENCE: "kill murder punch stab strangle",
    FORCE: "beat destroy hurt shoot",
    INTENT: "gonna going ill shall should will",
    TARGET: "u ur you youre yourself yourselves",
    POSSESSIVE: "your yours",
    LINK: "a all an are bunch just like little look of piece r really so sound were",
    NEGATOR: "aint arent cannot didnt doesnt dont isnt never nobody not wasnt werent wont wouldnt",
    OPINION: "believe call calling consider mean say saying think",
    SPEAKER: "i ive we weve",
    REPORTER: "according alleged called claimed claims quoted reported said says shouted told wrote",
    QUOTE: '"',
    PAUSE: ", : but",
    STOP: ". ! ? ;",
}

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer: ``step(state, symbol)`` returns the next state, output and weight."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second``."""

    def step(state: tuple, symbol: int) -> Arc:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _decay_cue(window: int, symbol: int) -> int:
    """Return a cue's remaining window after ``symbol``: neutral words decrement it and a pause resets it to zero."""
    return (
        0
        if symbol == PAUSE
        else max(0, window - (symbol in (OTHER, LINK, OPINION, SPEAKER)))
    )


def _insult_step(stressed: bool, symbol: int) -> Arc:
    """Emit a hit for an insult, upweighted if it directly follows an intensifier or another insult."""
    if symbol == INSULT:
        return True, HIT, 1.25 if stressed else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_step(state: tuple[int, float], symbol: int) -> Arc:
    """Emit a hit for a VIOLENCE verb with a person as its object, upweighted after INTENT. FORCE verbs need both."""
    intent_window, threat_weight = state
    if symbol in (VIOLENCE, FORCE):
        return (0, 2.0 if intent_window else float(symbol == VIOLENCE)), symbol, 1.0
    if symbol in (TARGET, POSSESSIVE) and threat_weight:
        return (0, 0.0), HIT, threat_weight
    return (
        (CUE_WINDOW if symbol == INTENT else _decay_cue(intent_window, symbol), 0.0),
        symbol,
        1.0,
    )


def _target_step(state: tuple[int, bool], symbol: int) -> Arc:
    """Upweight hits shortly after a person is addressed. A SLIGHT is a hit only if it describes that person."""
    window, in_predicate = state
    output = HIT if symbol == SLIGHT and in_predicate else symbol
    in_predicate = symbol == TARGET or (
        in_predicate and output in (LINK, INTENSIFIER, NEGATOR, HIT)
    )
    next_window = (
        CUE_WINDOW if symbol in (TARGET, POSSESSIVE) else _decay_cue(window, symbol)
    )
    return (
        (next_window, in_predicate),
        output,
        1.75 if output == HIT and window else 1.0,
    )


def _negation_step(state: tuple[int, bool], symbol: int) -> Arc:
    """Heavily downweight hits in a negated predicate, unless a second negator cancels the first.

    Addressing a person ends the negation scope, except after a negated opinion: "I don't think you are ...".
    """
    window, is_opinion = state
    if symbol == NEGATOR:
        return (0 if window else CUE_WINDOW, False), symbol, 1.0
    if symbol == OPINION and window:
        return (CUE_WINDOW, True), symbol, 1.0
    remaining = 0 if symbol == TARGET and not is_opinion else _decay_cue(window, symbol)
    return (
        (remaining, is_opinion and remaining > 0 and symbol != TARGET),
        symbol,
        0.1 if symbol == HIT and window else 1.0,
    )


def _reported_speech_step(state: tuple[int, bool, bool], symbol: int) -> Arc:
    """Downweight hits heavily after a third-party reporting verb, and moderately inside quotation marks."""
    speaker_window, reported, quoted = state
    reported = reported or (symbol == REPORTER and not speaker_window)
    quoted = quoted != (symbol == QUOTE)
    state = (
        2 if symbol == SPEAKER else _decay_cue(speaker_window, symbol),
        reported,
        quoted,
    )
    return (
        state,
        symbol,
        (0.15 if reported else 0.5 if quoted else 1.0) if symbol == HIT else 1.0,
    )


CASCADE = (
    Transducer(False, _insult_step),
    Transducer((0, 0.0), _threat_step),
    Transducer((0, False), _target_step),
    Transducer((0, False), _negation_step),
    Transducer((0, False, False), _reported_speech_step),
)


class Grammar:
    """The composed cascade, compiled to a transition table over its reachable states."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE):
        transducer = reduce(compose, cascade)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[list[tuple[int, float]]] = []
        for state in states:
            self._arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transducer.step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self._arcs[-1].append(
                    (state_ids[next_state], weight if output == HIT else 0.0)
                )

    def score(self, symbols: Iterable[int], word_weights: Iterable[float]) -> float:
        """Return the total weight of the hits in one clause."""
        state, total = 0, 0.0
        for symbol, word_weight in zip(symbols, word_weights):
            state, weight = self._arcs[state][symbol]
            total += weight * word_weight
        return total
