"""Find the minimum-cost edits that make turns alternate, using dynamic programming on a grammar.

Each turn is encoded as a *symbol* for its role and fault. Re-Pair (Larsson and Moffat, 1999)
compresses many conversations into one grammar in which every rule expands to two earlier symbols.
Each symbol has a *transfer matrix*: the minimum-cost edits of its turns for each transition between
dialogue states. A rule's matrix is the min-plus product of its two children's matrices, so a run of
turns is solved once, however many conversations contain it.

Each matrix entry stores its edits as a *rope*: either a leaf or a pair of ropes shared with the
child entries. Entries in a row are ordered lexicographically by their edits. An insertion belongs
to the turn that follows it, so no entry's edits are a prefix of another's. Entry order is therefore
enough to break ties, and only the ropes of the final result need to be flattened.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

# A turn's symbol is ``len(ROLE_INITIALS) * fault + role``. The last initial covers all other roles.
ROLE_INITIALS = "suao"
FAULT_TYPES = ("none", "truncated", "blank", "duplicate")
# Marks the end of a conversation and transitions back to ``START``.
END_SYMBOL = len(ROLE_INITIALS) * len(FAULT_TYPES)

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Maps each state to the role that is always valid next and the resulting state.
_EXPECTED_TRANSITIONS = dict.fromkeys(STATES, ("user", AFTER_USER)) | {
    AFTER_USER: ("assistant", AFTER_ASSISTANT)
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but retaining a ``truncated`` one is penalized."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost something, and no cost may be negative"
            )


class Edit(NamedTuple):
    """An edit's ``letter`` (Delete, Insert, Keep or Reassign role) and its new ``role``, if any."""

    letter: str
    role: str | None = None


class Path(NamedTuple):
    """A transfer matrix entry. The leaves of its ``rope`` are lists."""

    cost: int
    rope: list | tuple


CostRow = dict[int, Path]
CostMatrix = list[CostRow]


class EditGrammar:
    """A grammar shared by a set of symbol sequences, with a transfer matrix for each symbol."""

    def __init__(self, sequences: Iterable[bytes], costs: EditCosts):
        unique_sequences = list(dict.fromkeys(sequences))
        self.rules, compressed = re_pair_compress(unique_sequences, END_SYMBOL + 1)
        self._compressed = dict(zip(unique_sequences, compressed))
        self._matrices = [
            [_build_turn_cost_row(symbol, state, costs) for state in STATES]
            for symbol in range(END_SYMBOL + 1)
        ]
        for left, right in self.rules:
            product = [
                _min_plus_product(row, self._matrices[right])
                for row in self._matrices[left]
            ]
            self._matrices.append(product)

    def paths(self, sequence: bytes, state: int) -> CostRow:
        """Return an input sequence's minimum-cost edits from ``state`` to each reachable state."""
        return compute_min_cost_paths(
            (self._matrices[s] for s in self._compressed[sequence]), state
        )


def compute_min_cost_paths(matrices: Iterable[CostMatrix], state: int) -> CostRow:
    """Return the row for ``state`` in the min-plus product of ``matrices``."""
    return reduce(_min_plus_product, matrices, {state: Path(0, [])})


def flatten_rope(rope: list | tuple) -> Iterator:
    """Yield the contents of a rope's leaves in order."""
    stack = [rope]
    while stack:
        if isinstance(node := stack.pop(), list):
            yield from node
        else:
            stack.extend(reversed(node))


def re_pair_compress(
    sequences: Sequence[Sequence[int]], first_rule_id: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the pair for each new symbol (numbered from ``first_rule_id``) and the compressed
    sequences.
    """
    separator = -1
    symbols = [symbol for sequence in sequences for symbol in (*sequence, separator)]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    pair_positions, rules = defaultdict(set), []
    for pos, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(pos)
    heap = sorted((-len(positions), pair) for pair, positions in pair_positions.items())
    while heap:
        neg_count, pair = heappop(heap)
        if separator in pair or len(positions := pair_positions[pair]) < 2:
            continue
        if len(positions) < -neg_count:
            heappush(heap, (-len(positions), pair))
            continue
        rule_id = first_rule_id + len(rules)
        new_pairs = set()
        rules.append(pair)
        for pos in sorted(positions):
            # In a run of equal symbols, the previous replacement consumed this overlapping pair.
            if pos not in positions:
                continue
            left = prev_pos[pos]
            second = next_pos[pos]
            right = next_pos[next_pos[pos]]
            pair_positions[symbols[left], pair[0]].discard(left)
            pair_positions[pair[1], symbols[right]].discard(second)
            symbols[pos], symbols[second], next_pos[pos], prev_pos[right] = (
                rule_id,
                None,
                right,
                pos,
            )
            for start, new_pair in (left, (symbols[left], rule_id)), (
                pos,
                (rule_id, symbols[right]),
            ):
                pair_positions[new_pair].add(start)
                new_pairs.add(new_pair)
        del pair_positions[pair]
        for new_pair in new_pairs:
            heappush(heap, (-len(pair_positions[new_pair]), new_pair))
    remaining = (symbol for symbol in symbols if symbol is not None)
    return rules, [list(iter(remaining.__next__, separator)) for _ in sequences]


def _min_plus_product(row: CostRow, matrix: CostMatrix) -> CostRow:
    """Return the min-plus product of a row and a matrix, trying paths in lexicographic order."""
    best_paths = {}
    for mid_state, prefix in row.items():
        for state, suffix in matrix[mid_state].items():
            if (
                state not in best_paths
                or prefix.cost + suffix.cost < best_paths[state].cost
            ):
                best_paths.pop(state, None)
                best_paths[state] = Path(
                    prefix.cost + suffix.cost, (prefix.rope, suffix.rope)
                )
    return best_paths


def _build_turn_cost_row(symbol: int, state: int, costs: EditCosts) -> CostRow:
    """Build the cost row for one turn: up to two insertions followed by one edit of the turn.

    A third insertion would only cycle back to an earlier state.
    """
    candidates, insertions = [], []
    for _ in range(3):
        for cost, edits, next_state in _candidate_edits(symbol, state, costs):
            candidates.append(
                (
                    cost + costs.insert * len(insertions),
                    [*insertions, *edits],
                    next_state,
                )
            )
        role, state = _EXPECTED_TRANSITIONS[state]
        insertions.append(Edit("I", role))
    best_paths = {
        next_state: Path(cost, edits)
        for cost, edits, next_state in sorted(candidates, reverse=True)
    }
    return dict(sorted(best_paths.items(), key=lambda entry: entry[1].rope))


def _candidate_edits(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[int, list[Edit], int]]:
    """Yield ``(cost, edits, next_state)`` for each valid edit of a turn in ``state``."""
    if symbol == END_SYMBOL:
        if state in (START, AFTER_ASSISTANT):
            yield 0, [], START
        return
    fault = FAULT_TYPES[symbol // len(ROLE_INITIALS)]
    initial = ROLE_INITIALS[symbol % len(ROLE_INITIALS)]
    yield costs.delete, [Edit("D")], state
    if fault in ("blank", "duplicate"):
        return
    (role, next_state), penalty = _EXPECTED_TRANSITIONS[state], costs.truncated * (
        fault == "truncated"
    )
    if initial == role[0]:
        yield penalty, [Edit("K")], next_state
    else:
        yield penalty + costs.rerole, [Edit("R", role)], next_state
    if initial == "s" and state == START:
        yield penalty, [Edit("K")], AFTER_SYSTEM
