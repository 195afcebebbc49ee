"""Skip-chain conditional random field (CRF), following Sutton and McCallum (2004).

Label 0 is the background label. Potentials are defined relative to it: any label pair that includes
label 0 has a log-potential of zero. A token that is confidently background therefore sends a zero
message, so belief propagation only does work where evidence is still propagating.

In cycles, weak evidence from many mentions would reinforce itself and produce overconfident
beliefs. To prevent this, a skip edge only propagates labels at least as likely as label 0 at its source.
"""

from collections.abc import Sequence
from itertools import cycle, islice, product
from typing import NamedTuple

import numpy as np

# Beliefs and messages are log-odds relative to label 0.
CERTAIN, TOLERANCE, MAX_WEIGHT = 80.0, 0.05, 20.0
ROUNDS, TRAINING_ROUNDS = 40, 8
STEPS, LEARNING_RATE, SPARSITY = 360, 1.5, 0.02


class SkipChainGraph(NamedTuple):
    """A graph of tokens and the edges between them.

    `features` holds feature indices, with one row per template and one column per token. `known`
    holds each token's observed label, or 0 if it must be inferred. `links` has one array per edge
    type, whose two rows are the earlier and later token indices; a token appears at most once per
    row. Edge types from `first_skip` onward are skip edges.
    """

    features: np.ndarray
    known: np.ndarray
    links: Sequence[np.ndarray]
    first_skip: int


class Field(NamedTuple):
    """CRF parameters: `weights` by feature and label, `potentials` by edge type and label pair."""

    weights: np.ndarray
    potentials: np.ndarray

    def decode(self, graph: SkipChainGraph) -> np.ndarray:
        """Return the most likely label for each token."""
        return self.propagate(graph)[0].argmax(axis=1)

    def evidence(self, graph: SkipChainGraph) -> np.ndarray:
        """Compute unary scores per token and label, clamping tokens with an observed label."""
        scores = self.weights.take(graph.features[0], axis=0)
        for feature_ids in graph.features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        observed = np.flatnonzero(graph.known)
        scores[observed] = 0
        scores[observed, graph.known[observed]] = CERTAIN
        return scores

    def propagate(
        self,
        graph: SkipChainGraph,
        max_iter: int = ROUNDS,
        tolerance: float = TOLERANCE,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run loopy sum-product and return beliefs and bidirectional messages per edge type.

        A token only resends messages after its belief is updated, so the result for one text is
        independent of the other texts in the graph.
        """
        beliefs = self.evidence(graph)
        n_labels = beliefs.shape[1]
        messages = [
            np.zeros((2, edges.shape[1], n_labels), np.float32) for edges in graph.links
        ]
        factors = np.exp([self.potentials, self.potentials.mT])
        # Tokens start inactive if their evidence is too weak to yield a message above the tolerance.
        max_factors = factors[:, : graph.first_skip].max(axis=(0, 1, 3)) * (
            np.arange(n_labels) > 0
        )
        active = np.exp(np.minimum(beliefs, 0)) @ max_factors > tolerance
        for _ in range(max_iter):
            updated = np.zeros_like(active)
            for edge_type, direction in product(range(len(messages)), (0, 1)):
                edges, edge_messages = graph.links[edge_type], messages[edge_type]
                pending = np.flatnonzero((active | updated).take(edges[direction]))
                cavity = (
                    beliefs[edges[direction, pending]]
                    - edge_messages[1 - direction, pending]
                )
                if edge_type >= graph.first_skip:
                    cavity[cavity < 0] = -CERTAIN
                delta = (
                    np.log(_softmax(cavity) @ factors[direction, edge_type])
                    - edge_messages[direction, pending]
                )
                delta[:, 0] = 0
                significant = np.flatnonzero((np.abs(delta) > tolerance).any(axis=1))
                pending = pending[significant]
                delta = delta[significant]
                edge_messages[direction, pending] += delta
                beliefs[edges[1 - direction, pending]] += delta
                updated[edges[1 - direction, pending]] = True
            if not (active := updated).any():
                break
        return beliefs, messages

    def slopes(
        self,
        graph: SkipChainGraph,
        labels: np.ndarray,
        max_iter: int = ROUNDS,
        tolerance: float = TOLERANCE,
    ) -> "Field":
        """Compute the negative log-likelihood gradient, using beliefs as approximate marginals."""
        beliefs, messages = self.propagate(graph, max_iter, tolerance)
        one_hot = np.eye(beliefs.shape[1], dtype=np.float32)
        active = (labels > 0) | (
            np.exp(np.minimum(beliefs, 0)) @ (1 - one_hot[0]) > tolerance**2
        )
        errors = _softmax(beliefs[active]) - one_hot[labels[active]]
        features = graph.features[:, active]
        tiled_errors = np.tile(errors.T, len(graph.features))
        weight_grads = [
            np.bincount(features.ravel(), row, len(self.weights))
            for row in tiled_errors
        ]
        potential_grads = []
        for edges, factors, edge_messages in zip(
            graph.links, np.exp(self.potentials), messages, strict=True
        ):
            active_edges = np.flatnonzero(active[edges[0]] & active[edges[1]])
            edges, edge_messages = (
                edges[:, active_edges],
                edge_messages[:, active_edges],
            )
            src_probs, dst_probs = (
                _softmax(beliefs[edges[side]] - edge_messages[1 - side])
                for side in (0, 1)
            )
            src_probs /= (src_probs @ factors * dst_probs).sum(axis=1, keepdims=True)
            observed_counts = one_hot[labels[edges[0]]].T @ one_hot[labels[edges[1]]]
            potential_grads.append(
                factors * (src_probs.T @ dst_probs) - observed_counts
            )
        return Field(np.transpose(weight_grads), np.array(potential_grads))


def train(
    initial: Field,
    batches: Sequence[tuple[SkipChainGraph, np.ndarray]],
    steps: int = STEPS,
) -> Field:
    """Train a CRF on labelled batches with AdaGrad, averaging parameters over the last half of the steps.

    An L1 penalty shrinks each weight towards its initial value, so that an ordinary word that
    co-occurs with a label a few times by chance does not become a predictive feature.
    """
    model = Field(*(params.astype(np.float32) for params in initial))
    grad_sq_sums = Field(*map(np.ones_like, model))
    avg_model = Field(*map(np.zeros_like, model))
    for step, batch in enumerate(islice(cycle(batches), steps), 1):
        grads = model.slopes(*batch, TRAINING_ROUNDS)
        grads.weights[:, 0] = grads.potentials[:, 0] = grads.potentials[:, :, 0] = 0
        for params, grad, grad_sq_sum in zip(model, grads, grad_sq_sums, strict=True):
            grad_sq_sum += grad**2
            params -= LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
            np.clip(params, -MAX_WEIGHT, MAX_WEIGHT, out=params)
        shrinkage = LEARNING_RATE * SPARSITY / np.sqrt(grad_sq_sums.weights)
        model.weights[:] -= np.clip(
            model.weights - initial.weights, -shrinkage, shrinkage
        )
        for params, avg_params in zip(model, avg_model, strict=True):
            avg_params += (params - avg_params) / max(step - steps // 2, 1)
    return avg_model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -CERTAIN / 2)
    )
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
