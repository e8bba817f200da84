"""A GRU language model with a class-factored softmax (Cho et al., 2014; Goodman, 2001).

Token streams are split into a batch of parallel sequences and processed one window of time steps at a time.
Training uses truncated backpropagation through time (BPTT): the hidden state carries over between windows,
but gradients do not. The EOS token resets the hidden state of its sequence.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillgauge.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

EOS_TOKEN = 0
PAD_TOKEN = -1

MAX_GRADIENT_NORM = 1.0
SCORING_BATCH_SIZE = 16_384

# Tokens per softmax batch, sized so that the class logits fit in the CPU cache.
SOFTMAX_BATCH_SIZE = 1024

# Logits up to this magnitude can be safely exponentiated and summed in float32.
MAX_SAFE_LOGIT = 60


def _softmax(
    weights: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    stabilize: bool,
    weights_grad: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability and, if ``weights_grad`` is given, the gradient of ``hidden``.

    The weight gradient is accumulated into ``weights_grad``. The logit matrix is by far the largest array, so
    passes over it are minimised: the maximum is subtracted only if ``stabilize`` signals a risk of overflow,
    and normalisation is applied to the smaller factors instead.
    """
    logits = weights @ hidden.T
    if stabilize:
        logits -= logits.max(axis=0)
    flat_logits = logits.ravel()
    target_indices = targets * len(targets) + np.arange(len(targets))
    target_logits = flat_logits[target_indices]
    sum_exp = np.ones(len(weights), logits.dtype) @ np.exp(logits, out=logits)
    if weights_grad is None:
        return target_logits - np.log(sum_exp), None
    flat_logits[target_indices] -= sum_exp
    inv_sum_exp = (1 / sum_exp)[:, None]
    weights_grad += logits @ (hidden * inv_sum_exp)
    return target_logits - np.log(sum_exp), logits.T @ weights * inv_sum_exp


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass activations saved for the backward pass, indexed by time step, hidden unit and sequence.

    ``gates`` holds the reciprocals of the update and reset gates, followed by the candidate state.
    """

    embedded: np.ndarray
    carries: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Network:
    """A GRU network whose weights are named views of the parameter vector ``flat``.

    Token ids are contiguous within each class, and ``class_offsets`` gives the start of each class.
    The last column of each output matrix is its bias.
    """

    def __init__(
        self, class_offsets: np.ndarray, dim: int, params: np.ndarray | None = None
    ) -> None:
        vocab_size = class_offsets[-1]
        n_classes = len(class_offsets) - 1
        gru_shapes = [(vocab_size, dim), (3 * dim, dim), (3 * dim, dim), (3 * dim, 1)]
        shapes = [*gru_shapes, (n_classes, dim + 1), (vocab_size, dim + 1)]
        offsets = lengths_to_offsets([rows * columns for rows, columns in shapes])
        self.class_offsets = class_offsets
        self.width = dim
        self.class_of = parent_indices(np.diff(class_offsets)).astype(np.int16)
        self.flat = np.zeros(offsets[-1], np.float32) if params is None else params
        views = [
            self.flat[start:stop].reshape(shape)
            for (start, stop), shape in zip(pairwise(offsets), shapes)
        ]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_token,
        ) = views

    def __reduce__(self) -> tuple:
        return Network, (self.class_offsets, self.width, self.flat)

    def with_weights(self, params: np.ndarray) -> "Network":
        """Return a network with the same architecture, backed by the given parameter vector."""
        return Network(self.class_offsets, self.width, params)

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, n_classes: int, dim: int, seed: int
    ) -> "Network":
        """Initialise an untrained network that predicts the unigram distribution regardless of context.

        Classes have equal shares of the square-root frequency mass, so frequent tokens fall in small classes.
        """
        mass = np.concatenate(([0], np.cumsum(np.sqrt(frequencies))))
        class_starts = np.searchsorted(
            mass, np.arange(n_classes) * mass[-1] / n_classes
        )
        network = cls(np.union1d(class_starts, [len(frequencies)]), dim)
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.from_input, network.from_state):
            weights[:] = rng.normal(0, dim**-0.5, weights.shape)
        # Vary the update gate bias so that hidden units start with different memory timescales.
        network.bias[:dim, 0] = np.linspace(-3, 1, dim)
        class_frequencies = np.bincount(network.class_of, frequencies)
        network.to_class[:, -1] = np.log(class_frequencies / class_frequencies.sum())
        network.to_token[:, -1] = np.log(
            frequencies / class_frequencies[network.class_of]
        )
        return network

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        dim = self.width
        embedded = self.embedding.take(inputs, axis=0)
        masks = (inputs != EOS_TOKEN).astype(state.dtype)
        # Sigmoid is 1 / (1 + exp(-x)). Fold the negation into the weights and divide by the denominator in the loop.
        signs = np.repeat(np.array([-1, -1, 1], state.dtype), dim)[:, None]
        gates = (signs * self.from_input) @ embedded.mT
        recurrent_weights = signs * self.from_state
        gates += signs * self.bias
        prev_states, reset_terms, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        recurrent = np.empty_like(gates[0])
        one = np.ones((), state.dtype)
        recurrent_gates = recurrent[: 2 * dim]
        recurrent_candidate = recurrent[2 * dim :]
        steps = zip(
            masks,
            prev_states,
            gates[:, : 2 * dim],
            *np.split(gates, 3, axis=1),
            reset_terms,
            states,
        )
        for (
            mask,
            prev_state,
            inv_gates,
            inv_update,
            inv_reset,
            candidate,
            reset_term,
            next_state,
        ) in steps:
            np.dot(recurrent_weights, np.multiply(state, mask, prev_state), recurrent)
            inv_gates += recurrent_gates
            np.exp(inv_gates, inv_gates)
            inv_gates += one
            candidate += np.divide(recurrent_candidate, inv_reset, reset_term)
            state = np.subtract(np.tanh(candidate, candidate), prev_state, next_state)
            state /= inv_update
            state += prev_state
        return _ForwardCache(embedded, masks, prev_states, reset_terms, gates, states)

    def _backward(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_outputs: np.ndarray,
        grads: "Network",
    ) -> None:
        """Backpropagate through the window. ``d_outputs`` is each state's gradient from its own step's loss."""
        d_gates = np.empty_like(cache.gates[0])
        d_next = 0
        d_embedded = np.empty_like(d_outputs)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        gates = cache.gates.reshape(len(inputs), 3, self.width, -1)
        batch_ones = np.ones((inputs.shape[1], 1), d_gates.dtype)
        for step in reversed(range(len(inputs))):
            (update, reset), candidate = 1 / gates[step, :2], gates[step, 2]
            d_state = d_outputs[step] + d_next
            d_tanh = d_state * update
            d_carry = d_state - d_tanh
            np.multiply(d_tanh, 1 - candidate * candidate, d_candidate)
            np.multiply(d_carry, cache.states[step] - cache.before[step], d_update)
            d_recurrent = d_candidate * reset
            np.multiply(d_candidate - d_recurrent, cache.recalled[step], d_reset)
            grads.from_input += d_gates @ cache.embedded[step]
            grads.bias += d_gates @ batch_ones
            np.dot(self.from_input.T, d_gates, d_embedded[step])
            d_candidate[:] = d_recurrent
            grads.from_state += d_gates @ cache.before[step].T
            d_next = (d_carry + self.from_state.T @ d_gates) * cache.carries[step]
        tokens = inputs.ravel().astype(np.intp)
        for unit in range(self.width):
            grads.embedding[:, unit] = np.bincount(
                tokens, d_embedded[:, unit].ravel(), len(self.embedding)
            )

    def _predict(
        self, hidden: np.ndarray, tokens: np.ndarray, grads: "Network | None"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log P(class) + log P(token | class) and the gradient of ``hidden``, for tokens sorted by class."""
        classes = self.class_of[tokens].astype(np.intp)
        row_offsets = np.searchsorted(
            classes, np.arange(len(self.class_offsets))
        ).tolist()
        # Hidden activations lie in [-1, 1], so each logit is bounded by the L1 norm of its weights.
        ones = np.ones(self.width + 1, hidden.dtype)
        stabilize = (
            max(
                (np.abs(weights) @ ones).max()
                for weights in (self.to_class, self.to_token)
            )
            > MAX_SAFE_LOGIT
        )
        log_probs = np.zeros(len(tokens), hidden.dtype)
        d_hidden = np.zeros_like(hidden)

        def apply_softmax(
            rows: slice,
            weights: np.ndarray,
            targets: np.ndarray,
            grad: np.ndarray | None,
        ) -> None:
            batch_log_probs, batch_d_hidden = _softmax(
                weights, hidden[rows], targets, stabilize, grad
            )
            log_probs[rows] += batch_log_probs
            if grads:
                d_hidden[rows] += batch_d_hidden

        for start in range(0, len(tokens), SOFTMAX_BATCH_SIZE):
            rows = slice(start, start + SOFTMAX_BATCH_SIZE)
            apply_softmax(rows, self.to_class, classes[rows], grads and grads.to_class)
        for (start, stop), (low, high) in zip(
            pairwise(row_offsets), pairwise(self.class_offsets.tolist())
        ):
            if stop > start and high - low > 1:
                rows = slice(start, stop)
                apply_softmax(
                    rows,
                    self.to_token[low:high],
                    tokens[rows] - low,
                    grads and grads.to_token[low:high],
                )
        return log_probs, d_hidden

    def read(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        grads: "Network | None" = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log probability of each target in a window, by step and sequence, and the final state.

        If given, ``grads`` must be zeroed and is filled with the gradient of the window's summed loss.
        """
        cache = self._forward(inputs, state)
        positions = np.flatnonzero(targets != PAD_TOKEN)
        positions = positions[
            np.argsort(self.class_of[targets.ravel()[positions]], kind="stable")
        ]
        hidden = np.ones((*targets.shape, self.width + 1), state.dtype)
        hidden[:, :, :-1] = cache.states.mT
        hidden = hidden.reshape(targets.size, -1).take(positions, axis=0)
        log_probs, d_hidden = self._predict(
            hidden, targets.ravel()[positions].astype(np.intp), grads
        )
        if grads:
            d_outputs = np.zeros((targets.size, self.width), state.dtype)
            d_outputs[positions] = d_hidden[:, :-1]
            self._backward(
                inputs, cache, d_outputs.reshape(*targets.shape, -1).mT.copy(), grads
            )
        result = np.zeros(targets.size)
        result[positions] = log_probs
        return result.reshape(targets.shape), cache.states[-1]

    def learn(
        self, streams: Iterable[np.ndarray], max_batch_size: int, window: int, lr: float
    ) -> int:
        """Train with Adam on every token in streams of whole documents, and return the token count."""
        grads = self.with_weights(np.zeros_like(self.flat))
        moment1, moment2 = np.zeros((2, len(self.flat)), np.float32)
        n_tokens = n_steps = 0
        for stream in streams:
            # Reduce the batch size for short streams so that they still yield several updates.
            batch_size = int(np.clip(len(stream) // (16 * window), 1, max_batch_size))
            inputs, targets = _batch_sequences(
                stream,
                np.arange(len(stream)),
                batch_size,
                -(-len(stream) // batch_size),
            )
            state = np.zeros((self.width, batch_size), np.float32)
            for start in range(0, len(inputs), window):
                grads.flat[:] = 0
                _, state = self.read(
                    inputs[start : start + window],
                    targets[start : start + window],
                    state,
                    grads,
                )
                clipped_grad = grads.flat / max(
                    batch_size * window, np.linalg.norm(grads.flat) / MAX_GRADIENT_NORM
                )
                n_steps += 1
                moment1 += 0.1 * (clipped_grad - moment1)
                moment2 += 0.01 * (clipped_grad * clipped_grad - moment2)
                self.flat -= (
                    lr
                    * (1 - 0.99**n_steps) ** 0.5
                    / (1 - 0.9**n_steps)
                    * moment1
                    / (np.sqrt(moment2) + 1e-6)
                )
            n_tokens += len(stream)
        return n_tokens

    def log_likelihoods(
        self, stream: np.ndarray, lengths: np.ndarray, target_batch_size: int
    ) -> np.ndarray:
        """Return the natural log probability of each document. Documents are never split across sequences."""
        seq_len = max(int(lengths.max()), -(-len(stream) // target_batch_size))
        starts, offset = [], 0
        for length in lengths.tolist():
            if offset % seq_len + length > seq_len:
                offset += -offset % seq_len
            starts.append(offset)
            offset += length
        positions = concat_ranges(np.array(starts), lengths)
        batch_size = -(-offset // seq_len)
        inputs, targets = _batch_sequences(stream, positions, batch_size, seq_len)
        log_probs = np.zeros(targets.shape, np.float32)
        state = np.zeros((self.width, batch_size), np.float32)
        window = max(SCORING_BATCH_SIZE // batch_size, 1)
        for start in range(0, seq_len, window):
            steps = slice(start, start + window)
            log_probs[steps], state = self.read(inputs[steps], targets[steps], state)
        return np.add.reduceat(
            log_probs.T.ravel()[positions],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.float64,
        )


def _batch_sequences(
    stream: np.ndarray, positions: np.ndarray, n_seqs: int, seq_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build inputs and targets of shape ``(seq_len, n_seqs)``. ``positions`` indexes the concatenated sequences."""
    inputs = np.full(n_seqs * seq_len, EOS_TOKEN, np.int32)
    targets = np.full(n_seqs * seq_len, PAD_TOKEN, np.int32)
    inputs[positions[1:]], targets[positions] = stream[:-1], stream
    return (
        inputs.reshape(n_seqs, seq_len).T.copy(),
        targets.reshape(n_seqs, seq_len).T.copy(),
    )
