"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each handle one feature of a clause: negation, threats, targets, reported speech and insults.
Each maps an input symbol to a weighted output symbol. They are composed into one deterministic state machine whose
arcs carry the product of the five weights, and a clause's score is the sum of its arc weights. For example,
"you idiot" scores higher than "idiot", which scores higher than "he said idiot" and "not an idiot", while "kill"
scores only when it has a victim.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    TARGET = 3
    VICTIM = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    PAUSE = 8
    END = 9
    THREAT = 10


# Closed word classes and punctuation for English, German, French and Spanish. VICTIM is an object pronoun that
# precedes its verb.
CUE_WORDS = {
    Symbol.VIOLENCE: "kill murder strangle stab shoot hurt töte töten umbringen tuer étrangler matar mataré",
    Symbol.TARGET: "you you're your yourself du dir tu toi tú usted",
    Symbol.VICTIM: "dich euch te vous",
    Symbol.NEGATION: "not no never isn't aren't don't won't wouldn't nicht kein keine nie pas jamais nunca",
    Symbol.REPORT: "said says wrote called claimed quoted sagte nannte schrieb dit écrit dijo llamó escribió",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber mais pero",
    Symbol.END: ". ! ? ; ¶",
}

# Scope, in tokens, of a negation, a violent verb and a target.
NEGATION_SCOPE = 3
VIOLENCE_SCOPE = 3
TARGET_SCOPE = 4
# Context-dependent weight multipliers.
NEGATED = 0.2
REPORTED = 0.3
PILED_UP = 1.25
TARGETED = 2.0
THREATENING = 3.0

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A weighted transducer. ``step(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate_symbol, first_weight = first.step(state[0], symbol)
        second_state, output_symbol, second_weight = second.step(
            state[1], intermediate_symbol
        )
        return (first_state, second_state), output_symbol, first_weight * second_weight

    return Transducer((first.start, second.start), step)


class Machine:
    """A transducer compiled to a transition table of its reachable states. State 0 is the start state."""

    def __init__(self, transducer: Transducer):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self.arcs: list[list[tuple[int, float]]] = []
        for state in states:
            self.arcs.append([])
            for symbol in Symbol:
                next_state, _, weight = transducer.step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                self.arcs[-1].append((state_ids[next_state], weight))

    def weights(self, symbols: Iterable[int]) -> list[float]:
        """Return the weight of each arc traversed for ``symbols``. ``END`` resets to the start state."""
        state, weights = 0, []
        for symbol in symbols:
            state, weight = self.arcs[state][symbol]
            weights.append(weight)
        return weights


def _decay_scope(reach: int, symbol: Symbol) -> int:
    return 0 if symbol in (Symbol.PAUSE, Symbol.END) else max(reach - 1, 0)


def _negation_step(reach: int, symbol: Symbol) -> Arc:
    """Downweight negated insults and ignore negated violent verbs."""
    if symbol == Symbol.NEGATION:
        return NEGATION_SCOPE, symbol, 1.0
    output_symbol = Symbol.OTHER if reach and symbol == Symbol.VIOLENCE else symbol
    return (
        _decay_scope(reach, symbol),
        output_symbol,
        NEGATED if reach and symbol == Symbol.INSULT else 1.0,
    )


def _threat_step(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Emit THREAT when a violent verb has a target or victim in scope, or directly follows a victim."""
    reach, after_victim = state
    if (reach and symbol in (Symbol.TARGET, Symbol.VICTIM)) or (
        after_victim and symbol == Symbol.VIOLENCE
    ):
        return (0, False), Symbol.THREAT, THREATENING
    reach = VIOLENCE_SCOPE if symbol == Symbol.VIOLENCE else _decay_scope(reach, symbol)
    return (reach, symbol == Symbol.VICTIM), symbol, 1.0


def _target_step(reach: int, symbol: Symbol) -> Arc:
    """Upweight insults directed at a person."""
    if symbol in (Symbol.TARGET, Symbol.VICTIM):
        return TARGET_SCOPE, symbol, 1.0
    next_state = 0 if symbol == Symbol.NEGATION else _decay_scope(reach, symbol)
    return next_state, symbol, TARGETED if reach and symbol == Symbol.INSULT else 1.0


def _reported_speech_step(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight tokens inside quotes or after a reporting verb."""
    reported, quoted = state
    if symbol == Symbol.END:
        return (False, False), symbol, 1.0
    next_state = (
        reported or symbol == Symbol.REPORT,
        quoted != (symbol == Symbol.QUOTE),
    )
    return next_state, symbol, REPORTED if reported or quoted else 1.0


def _insult_step(follows_abuse: bool, symbol: Symbol) -> Arc:
    """Score only insults and threats, upweighting those after the first in a clause."""
    if symbol in (Symbol.INSULT, Symbol.THREAT):
        return True, symbol, PILED_UP if follows_abuse else 1.0
    return follows_abuse and symbol != Symbol.END, symbol, 0.0


def abuse_grammar() -> Machine:
    cascade = [
        Transducer(0, _negation_step),
        Transducer((0, False), _threat_step),
        Transducer(0, _target_step),
        Transducer((False, False), _reported_speech_step),
        Transducer(False, _insult_step),
    ]
    return Machine(reduce(compose, cascade))
