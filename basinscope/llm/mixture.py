"""Deficit round-robin scheduling over token queues, with random access to any round.

In each round, every non-empty queue in turn adds its quantum to its deficit, emits as many whole tokens
as the deficit covers and carries over the remainder. The quanta of a round sum to `round_tokens`. They
change only when a queue is exhausted, which starts a new *phase*. The deficits carried into any round can
therefore be computed with one multiplication, so a task doesn't depend on the tasks that pack earlier rounds.
"""

from typing import NamedTuple

import numpy as np

# Fixed-point credit units per token. Keeps the arithmetic exact for queues of up to 10^14 tokens.
UNIT = 1 << 16


class Mixture(NamedTuple):
    """A schedule holding the queue sizes, plus the starting credit and the quantum for each phase and queue."""

    sizes: np.ndarray
    credit: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, weights: np.ndarray, round_tokens: int) -> "Mixture":
        """Schedule queues in proportion to `weights`. Zero-weight queues come last, in proportion to their sizes."""
        credit, quanta = [np.zeros_like(sizes)], []
        while (remaining := np.maximum(sizes * UNIT - credit[-1], 0)).any():
            phase_weights = (weights if weights[remaining > 0].any() else sizes) * (
                remaining > 0
            )
            quanta.append(
                np.ceil(
                    phase_weights / phase_weights.sum() * round_tokens * UNIT
                ).astype(np.int64)
            )
            is_active = quanta[-1] > 0
            n_rounds = ((remaining[is_active] - 1) // quanta[-1][is_active]).min() + 1
            credit.append(credit[-1] + n_rounds * quanta[-1])
        return cls(sizes, np.array(credit[:-1]), np.array(quanta))

    def turns(
        self, queues: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each queue and token offset, return the output position and the number of tokens left in that turn."""
        rows = np.arange(len(queues))
        required_credit = (token_offsets + 1) * UNIT
        phases = (self.credit[:, queues] < required_credit).sum(axis=0) - 1
        credit = self.credit[phases]
        quanta = self.quanta[phases]
        elapsed_rounds = (required_credit - 1 - credit[rows, queues]) // quanta[
            rows, queues
        ]
        accrued_credit = credit + elapsed_rounds[:, None] * quanta

        is_served = np.arange(len(self.sizes)) <= queues[:, None]
        emitted = np.minimum((accrued_credit + is_served * quanta) // UNIT, self.sizes)
        remaining = emitted[rows, queues] - token_offsets
        return emitted.sum(axis=1) - remaining, remaining
