"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina 1994).

Transitions are keyed by character class, so a few hundred examples are enough to compare states. Each
state also tracks character frequencies within a class, which lets the automaton learn literal prefixes.
"""

import math
import string
from collections import Counter, deque
from collections.abc import Iterable
from dataclasses import dataclass, field

# Hexadecimal letters have separate classes from other letters. Each unlisted character is its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_END = ""


@dataclass(eq=False, slots=True)
class _State:
    """A state's counts per character class (or end of string) and per character, and its successor for each class."""

    outcomes: Counter[str] = field(default_factory=Counter)
    characters: Counter[str] = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with start state 0.

    For each state, ``moves`` maps a character or end of string to its log-probability and next state.
    """

    moves: tuple[dict[str, tuple[float, int]], ...]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.001) -> "Automaton":
        """Build the prefix tree and merge each state into the first compatible earlier state.

        :param significance: the probability that a single test wrongly rejects two equivalent states.
        """
        accepted_states = [_build_prefix_tree(examples)]
        frontier = deque(
            (accepted_states[0], symbol)
            for symbol in sorted(accepted_states[0].successors)
        )
        hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
        while frontier:
            parent, symbol = frontier.popleft()
            state = parent.successors[symbol]
            if target := next(
                (
                    other
                    for other in accepted_states
                    if _is_compatible(other, state, hoeffding_factor)
                ),
                None,
            ):
                parent.successors[symbol] = target
                frontier.extend(
                    transition
                    for transition in _merge_subtree(target, state)
                    if transition[0] in accepted_states
                )
            else:
                accepted_states.append(state)
                frontier.extend((state, symbol) for symbol in sorted(state.successors))
        state_ids = {state: state_id for state_id, state in enumerate(accepted_states)}
        return cls(
            tuple(_estimate_transitions(state, state_ids) for state in accepted_states)
        )

    def log_likelihood(self, text: str) -> float:
        """Return the natural log of the probability of generating exactly ``text``, or ``-inf`` if impossible."""
        log_prob, state = 0.0, 0
        for char in (*text, _END):
            if (transition := self.moves[state].get(char)) is None:
                return -math.inf
            log_prob = log_prob + transition[0]
            state = transition[1]
        return log_prob


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            symbol = _CHAR_TO_CLASS.get(char, char)
            state.outcomes[symbol] += 1
            state.characters[char] += 1
            state = state.successors.get(symbol) or state.successors.setdefault(
                symbol, _State()
            )
        state.outcomes[_END] += 1
    return root


def _is_compatible(state: _State, subtree: _State, hoeffding_factor: float) -> bool:
    """Check that the outcome frequencies of two states and their descendants agree within the Hoeffding bound."""
    pairs = deque([(state, subtree)])
    while pairs:
        a, b = pairs.popleft()
        visits_a = a.outcomes.total()
        visits_b = b.outcomes.total()
        bound = hoeffding_factor * (visits_a**-0.5 + visits_b**-0.5)
        if bound >= 1:
            continue
        for outcome in a.outcomes.keys() | b.outcomes.keys():
            if (
                abs(a.outcomes[outcome] / visits_a - b.outcomes[outcome] / visits_b)
                > bound
            ):
                return False
        pairs.extend(
            (a.successors[symbol], successor)
            for symbol, successor in b.successors.items()
            if symbol in a.successors
        )
    return True


def _merge_subtree(state: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Merge a subtree's counts into a state and its successors, and return the newly added transitions."""
    pairs = deque([(state, subtree)])
    new_transitions = []
    while pairs:
        target, source = pairs.popleft()
        target.outcomes.update(source.outcomes)
        target.characters.update(source.characters)
        for symbol, successor in sorted(source.successors.items()):
            if symbol in target.successors:
                pairs.append((target.successors[symbol], successor))
            else:
                target.successors[symbol] = successor
                new_transitions.append((target, symbol))
    return new_transitions


def _estimate_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    """Estimate a state's transition log-probabilities with additive smoothing.

    Each observed class splits one pseudocount across its characters, so none has zero probability.
    """
    visits = state.outcomes.total()
    transitions = (
        {_END: (math.log(state.outcomes[_END] / visits), 0)}
        if state.outcomes[_END]
        else {}
    )
    for char_class, successor in state.successors.items():
        class_count = state.outcomes[char_class]
        for char in char_class:
            prob_given_class = (state.characters[char] + 1 / len(char_class)) / (
                class_count + 1
            )
            transitions[char] = (
                math.log(class_count / visits * prob_given_class),
                state_ids[successor],
            )
    return transitions
