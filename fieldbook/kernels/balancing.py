"""Balance territories by reassigning individual customers between reps within one block."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Beyond about this relative deviation from the mean, the revenue penalty grows only linearly, so
# that a rep with one outlier account does not lose all other customers.
REVENUE_TOLERANCE = 0.25
MIN_GAIN = 1e-9
# Initial number of customers evaluated per batch. Doubles whenever a batch has no improving move.
LOOK_AHEAD = 8


def imbalance_penalty(loads: np.ndarray) -> np.ndarray:
    """Compute the convex penalty for (workload, revenue) pairs normalized by the mean per rep."""
    work_deviation, revenue_deviation = (loads - 1).T
    return work_deviation**2 + 2 * REVENUE_TOLERANCE * np.hypot(
        revenue_deviation, REVENUE_TOLERANCE
    )


def propose_moves(customers: pa.Table, reps: pa.Table) -> pa.Table:
    """Propose customer reassignments from the current `owner` to a new `rep_id`.

    Each customer has sorted candidate `rep_ids` and their `fixed_costs`. Each rep has its loads and
    the `places` of its customers in this block. Moves with infinite `gain` are safe regardless of
    other blocks. Other moves achieve their `gain` if nothing else changes for the two reps.
    """
    customers = customers.sort_by("place")
    reps = reps.sort_by("rep_id")
    block = _AssignmentBlock(customers, reps)
    assignments = block.settle()
    safe_moves = assignments[assignments != block.owned]
    single_moves, gains = block.single_moves(
        block.rep[np.append(safe_moves, block.owned_instead(safe_moves))]
    )
    moves = np.append(safe_moves, single_moves)
    return pa.table(
        {
            "place": customers["place"].take(block.customer[moves]),
            "owner": reps["rep_id"].take(block.rep[block.owned_instead(moves)]),
            "rep_id": reps["rep_id"].take(block.rep[moves]),
            "gain": np.append(np.full(len(safe_moves), np.inf), gains),
        }
    )


class _AssignmentBlock:
    """Candidate (`customer`, `rep`) assignments for one block. `owned` indexes the current ones."""

    def __init__(self, customers: pa.Table, reps: pa.Table):
        counts = pc.list_value_length(customers["rep_ids"]).to_numpy()
        self.bounds = np.append(0, counts.cumsum())
        self.customer = np.repeat(np.arange(len(customers)), counts)
        self.rep = pc.index_in(
            pc.list_flatten(customers["rep_ids"]), reps["rep_id"]
        ).to_numpy()
        self.fixed = pc.list_flatten(customers["fixed_costs"]).to_numpy()
        self.sizes = np.column_stack([customers["work"], customers["revenue"]]).repeat(
            counts, 0
        )
        self.loads = np.column_stack([reps["work_load"], reps["revenue_load"]])
        self.sharing = reps["sharing"].to_numpy()[self.rep]
        # The block with most of a rep's customers ensures that the rep keeps at least one.
        self.keeps = pc.equal(reps["block"], reps["main_block"]).to_numpy().astype(int)
        self.can_spare = reps["owned"].to_numpy() > 1
        place_order = pc.sort_indices(pc.list_flatten(reps["places"]))
        owners = pc.list_parent_indices(reps["places"]).take(place_order).to_numpy()
        self.owned = np.flatnonzero(self.rep == owners[self.customer])

    def owned_instead(self, candidates: np.ndarray) -> np.ndarray:
        """Return the current assignments that `candidates` would replace."""
        return self.owned[self.customer[candidates]]

    def settle(self) -> np.ndarray:
        """Move customers one at a time until no move lowers the cost, and return the assignments.

        Load changes for a rep shared by several blocks are scaled as if every block made them. By
        convexity, the true penalty then drops at least as much as the blocks estimate, so they can
        run in parallel. A rep with `sharing` 0 is handled by another block and is frozen here.
        """
        rep = self.rep
        bounds = self.bounds
        loads = self.loads.copy()
        assignments = self.owned.copy()
        is_eligible = self.sharing > 0
        sharing = np.maximum(self.sharing, 1)
        load_deltas = self.sizes * sharing[:, None]
        fixed_costs = np.where(is_eligible, self.fixed, np.inf)
        customer_counts = np.bincount(rep[assignments], minlength=len(loads))
        costs = np.zeros(len(rep))
        # A candidate's cached cost is recomputed only after its rep's load has changed.
        changed_at = np.zeros(len(loads), int)
        computed_at = np.full(len(rep), -1)
        version = 0
        batch_start = 0
        batch_size = LOOK_AHEAD
        unmoved_count = 0
        while unmoved_count < len(assignments):
            batch_end = min(batch_start + batch_size, len(assignments))
            start = bounds[batch_start]
            end = bounds[batch_end]
            stale = start + np.flatnonzero(
                changed_at[rep[start:end]] > computed_at[start:end]
            )
            deltas = load_deltas[stale]
            is_current = stale == assignments[self.customer[stale]]
            penalties = (
                _marginal_penalty(loads[rep[stale]], deltas, is_current)
                / sharing[stale]
            )
            costs[stale], computed_at[stale] = penalties + fixed_costs[stale], version
            min_costs = np.minimum.reduceat(
                costs[start:end], bounds[batch_start:batch_end] - start
            )
            current = assignments[batch_start:batch_end]
            can_move = is_eligible[current] & (
                customer_counts[rep[current]] > self.keeps[rep[current]]
            )
            improving = np.flatnonzero(
                can_move & (min_costs < costs[current] - MIN_GAIN)
            )
            if not len(improving):
                batch_start, batch_size, unmoved_count = (
                    batch_end % len(assignments),
                    2 * batch_size,
                    unmoved_count + batch_end - batch_start,
                )
                continue
            customer = batch_start + improving[0]
            version = version + 1
            best = (
                bounds[customer]
                + costs[bounds[customer] : bounds[customer + 1]].argmin()
            )
            for candidate, sign in ((assignments[customer], -1), (best, 1)):
                loads[rep[candidate]] += sign * load_deltas[candidate]
                customer_counts[rep[candidate]] += sign
                changed_at[rep[candidate]] = version
            assignments[customer] = best
            batch_start = (customer + 1) % len(assignments)
            batch_size = LOOK_AHEAD
            unmoved_count = 0
        return assignments

    def single_moves(self, excluded_reps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best move and its gain for each pair of reps not in `excluded_reps`."""
        current = self.owned[self.customer]
        is_current = current == np.arange(len(current))
        owner = self.rep[current]
        costs = (
            _marginal_penalty(self.loads[self.rep], self.sizes, is_current) + self.fixed
        )
        gains = costs[current] - costs
        is_eligible = ~np.isin(np.arange(len(self.loads)), excluded_reps)
        improving = np.flatnonzero(
            (gains > MIN_GAIN)
            & (is_eligible & self.can_spare)[owner]
            & is_eligible[self.rep]
        )
        improving = improving[np.argsort(gains[improving], kind="stable")[::-1]]
        rep_pairs = np.column_stack([owner[improving], self.rep[improving]])
        best = improving[np.unique(rep_pairs, axis=0, return_index=True)[1]]
        return best, gains[best]


def _marginal_penalty(
    loads: np.ndarray, sizes: np.ndarray, is_included: np.ndarray
) -> np.ndarray:
    """Compute each customer's marginal penalty. `is_included` marks those already in `loads`."""
    base_loads = loads - sizes * is_included[:, None]
    return imbalance_penalty(base_loads + sizes) - imbalance_penalty(base_loads)
