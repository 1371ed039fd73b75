"""Composable deterministic weighted transducers that consume and emit one symbol per step."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

Step = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``step(state, symbol)`` returns the next state, the output symbol and an additive weight."""

    step: Step
    start: Hashable

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_step(state: tuple, symbol: str) -> tuple[tuple, str, float]:
            first_state, intermediate, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(state[1], intermediate)
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer(composed_step, (self.start, other.start))

    def tabulate(self, symbols: Sequence[str]) -> list[list[tuple[int, str, float]]]:
        """Build the transition table ``table[state][symbol]`` for all reachable states. The start state is 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            table.append([])
            for symbol in symbols:
                next_state, output, weight = self.step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                table[-1].append((state_ids[next_state], output, weight))
        return table
