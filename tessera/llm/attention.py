"""A small causal self-attention language model in numpy.

One attention layer reads windows of subword ids.  Each place weighs the places
before it and expects what followed them to follow again; what is left of its
weight goes to how often subwords follow one another in the corpus.  The next
subword is thus drawn from a mixture of distributions, and all its
probabilities add up to one.  (Merity et al., Pointer Sentinel Mixture Models.)
"""

from __future__ import annotations

import numpy as np

IDS = 1024
WINDOW = 64
#: Ids that a window shares with the one before it.
LOOK_BACK = 16
#: Width of queries and keys.
HEAD = 16
#: A place looks only at places before it.
FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32))
ONES = np.ones((WINDOW, 1), np.float32)


def pair_counts(ids: np.ndarray) -> np.ndarray:
    """How often each id follows each other one, as a flat table."""
    return np.bincount(ids[:-1].astype(np.int32) * IDS + ids[1:], minlength=IDS * IDS)


def new_model(counts: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """The weights before training.  ``follow`` holds the shares of pairs by
    ``counts`` and stays as it is; the other weights are trained.  At first,
    places attract each other where they hold equal subwords."""
    random = np.random.default_rng(seed)
    counts = counts.reshape(IDS, IDS).astype(np.float64)
    usual = (counts.sum(0) + 0.1) / (counts.sum() + 0.1 * IDS)
    follow = (counts + 5 * usual) / (counts.sum(1, keepdims=True) + 5)
    own, before = (random.standard_normal((2, IDS, HEAD)) * 0.4).astype(np.float32)
    return {"follow": follow.astype(np.float32), "own": np.hstack([own, own]),
            "before": np.hstack([before, before]), "rest": np.full((IDS, 1), 5, np.float32),
            "place": np.zeros((WINDOW, WINDOW), np.float32)}


def ids_before(inputs: np.ndarray) -> np.ndarray:
    return np.concatenate([inputs[:, :1], inputs[:, :-1]], 1)


def attend(model: dict, windows: np.ndarray, skip: int = 0) -> tuple:
    """Weights, not yet divided by their sum, of every place but the first
    ``skip`` for each place before it and for the corpus, with queries and keys.
    ``windows`` holds WINDOW + 1 ids a row; the last one is only predicted."""
    inputs = windows[:, :-1].astype(np.intp)
    seen = model["own"].take(inputs, 0)
    seen += model["before"].take(ids_before(inputs), 0)
    # Products of small matrices are fastest where each lies in one piece.
    q, k = np.ascontiguousarray(seen[:, skip:, :HEAD]), np.ascontiguousarray(seen[..., HEAD:])
    weights = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    weights += (model["place"] + FUTURE)[skip:]
    if weights.max(initial=0) > 60:
        np.minimum(weights, 60, out=weights)
    np.exp(weights, out=weights)
    return weights, np.exp(np.minimum(model["rest"].take(inputs[:, skip:]), 60)), q, k


def equal_places(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place and one before it in its window with equal targets,
    as flat positions.  Sorting puts equal targets side by side."""
    key = (targets + np.arange(len(targets), dtype=np.int32)[:, None] * IDS).ravel()
    order = np.argsort(key, kind="stable")
    key, nth = key[order], np.arange(len(key))
    first = np.maximum.accumulate(np.where(np.diff(key, prepend=-1), nth, 0))
    pairs = nth - first
    # Each place meets those from the first of its equals on.
    before = np.arange(pairs.sum()) + np.repeat(first + pairs - np.cumsum(pairs), pairs)
    return np.repeat(order, pairs), order[before]


def probabilities(model: dict, windows: np.ndarray, kind: np.ndarray, follow_kind: np.ndarray,
                  skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each id after the first ``skip`` + 1 of a window, and
    that of meeting any id there for which ``kind`` is 1.  ``follow_kind`` is
    the share of such ids after each id in the corpus."""
    weights, rest, *_ = attend(model, windows, skip)
    inputs, targets = windows[:, skip:-1], windows[:, 1:]
    total = (weights @ ONES)[..., 0] + rest
    any_of_kind = (weights @ kind.take(targets)[..., None])[..., 0] + rest * follow_kind.take(inputs)
    weights *= targets[:, skip:, None] == targets[:, None]
    found = (weights @ ONES)[..., 0] + rest * model["follow"][inputs, targets[:, skip:]]
    return found / total, any_of_kind / total


def gradients(model: dict, windows: np.ndarray, part: int = 16) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over a batch of windows.  Attention
    runs on a few windows at a time.  Their weights fit a processor's cache, and
    their memory is used again instead of going back to the system."""
    inputs, targets = windows[:, :-1], windows[:, 1:]
    kind, size = model["own"].dtype, 1 / targets.size
    d_seen, d_rest = np.empty((*inputs.shape, 2 * HEAD), kind), np.empty(inputs.shape, kind)
    d_place = np.zeros((WINDOW, WINDOW), kind)
    follow = model["follow"][inputs, targets]
    all_later, all_before = equal_places(targets)
    starts = np.arange(0, len(windows) + part, part)
    cuts = np.searchsorted(all_later // WINDOW, starts)
    for start, *pairs in zip(starts, cuts, cuts[1:]):
        now = slice(start, start + part)
        weights, rest, q, k = attend(model, windows[now])
        later, before = all_later[slice(*pairs)] - start * WINDOW, all_before[slice(*pairs)]
        at = later * WINDOW + before % WINDOW
        equal = weights.ravel()[at]
        right_rest = rest * follow[now]
        right = np.bincount(later, equal, rest.size).reshape(rest.shape).astype(kind) + right_rest
        total = (weights @ ONES)[..., 0] + rest
        # Each weight moves from its share before the target is known to its share after.
        # Both are weights times ``share``, which costs less to apply to the vectors.
        weights.ravel()[at] = equal * (1 - (total / right).ravel()[later])
        share = (size / total).astype(kind)
        spread = share.repeat(HEAD).reshape(q.shape)
        d_seen[now, :, :HEAD] = (weights @ k) * spread
        d_seen[now, :, HEAD:] = weights.transpose(0, 2, 1) @ (q * spread)
        d_rest[now] = rest * share - right_rest * (size / right)
        d_place += (share.T[:, None] @ weights.transpose(1, 0, 2))[:, 0]
    return {"own": sums_by(inputs, d_seen), "before": sums_by(ids_before(inputs), d_seen),
            "rest": np.bincount(inputs.ravel(), d_rest.ravel(), IDS)[:, None].astype(kind),
            "place": d_place}


def sums_by(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of the vectors that share an id, for each id."""
    index = index.ravel()
    order = np.argsort(index, kind="stable")
    starts = np.flatnonzero(np.diff(index[order], prepend=-1))
    out = np.zeros((IDS, values.shape[-1]), values.dtype)
    # Complex numbers add two values at once.
    pairs = np.result_type(values, np.complex64)
    out.view(pairs)[index[order[starts]]] = np.add.reduceat(
        values.reshape(-1, values.shape[-1]).view(pairs).take(order, 0), starts)
    return out


class Trainer:
    """Trains a copy of a model by Adam, batch by batch."""

    def __init__(self, model: dict, rate: float = 0.01):
        self.model = {name: value.copy() for name, value in model.items()}
        self.rate, self.steps, self.moments = rate, 0, {}

    def learn(self, windows: np.ndarray, batch: int = 128) -> None:
        for start in range(0, len(windows), batch):
            self.steps += 1
            for name, slope in gradients(self.model, windows[start:start + batch]).items():
                first, second = self.moments.setdefault(name, (np.zeros_like(slope), np.zeros_like(slope)))
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                self.model[name] -= self.rate / (1 - 0.9 ** self.steps) * first / (
                    np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-8)


def score_ids(model: dict, ids: np.ndarray, end: int, kind: np.ndarray,
              batch: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """``probabilities`` of each id of several texts, each closed by ``end``.

    Windows overlap by LOOK_BACK ids.  A window scores only ids that no earlier
    one has scored, and sees those that it shares with the one before it.  The
    first window of a text starts with the end of the text before it.
    """
    ends = np.flatnonzero(ids == end) + 1
    first = np.concatenate([[0], ends[:-1]])
    step = WINDOW - LOOK_BACK
    number = np.maximum(-(-(ends - first - LOOK_BACK) // step), 1)
    nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    at, close = np.repeat(first, number) + nth * step, np.repeat(ends, number)
    stream = np.concatenate([[end], ids, np.full(WINDOW, end)]).astype(ids.dtype)
    found = np.ones((2, len(ids)), np.float32)
    follow_kind = model["follow"] @ kind
    for skip, alike in ((0, nth == 0), (LOOK_BACK, nth > 0)):
        places, limit = at[alike], close[alike]
        for start in range(0, len(places), batch):
            part = places[start:start + batch, None]
            scores = probabilities(model, stream[part + np.arange(WINDOW + 1)], kind,
                                   follow_kind, skip)
            where = part + np.arange(skip, WINDOW)
            real = where < limit[start:start + batch, None]
            for out, values in zip(found, scores):
                out[where[real]] = values[real]
    return found[0], found[1]
