"""A simple reference Markov chain solver used to validate the distributed solver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Hashable, Sequence
from itertools import pairwise

import numpy as np

from tillhouse.operators.markov import START


def win_chances(
    paths: Sequence[tuple[Sequence[Hashable], bool]], blocked: Collection[Hashable] = ()
) -> dict[Hashable, float]:
    """Compute each state's conversion probability from `(states, converted)` paths.

    A transition into a blocked state counts as a non-conversion.
    """
    visits = Counter(state for states, _ in paths for state in (START, *states))
    transitions = Counter(
        edge for states, _ in paths for edge in pairwise((START, *states))
    )
    transitions = {
        edge: count for edge, count in transitions.items() if edge[1] not in blocked
    }
    conversions = Counter(states[-1] for states, converted in paths if converted)

    can_convert = set(conversions)
    while (
        frontier := {source for source, target in transitions if target in can_convert}
        - can_convert
    ):
        can_convert |= frontier
    index = {state: i for i, state in enumerate(can_convert)}
    coefficients = np.identity(len(index))
    for (source, target), count in transitions.items():
        if target in index:
            coefficients[index[source], index[target]] -= count / visits[source]
    solution = np.linalg.solve(
        coefficients, [conversions[state] / visits[state] for state in index]
    )
    return {
        state: solution[index[state]] if state in index else 0.0 for state in visits
    }
