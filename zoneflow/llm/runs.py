"""Reading rows that come sorted by a key without holding more than one key's rows back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The same rows, cut so that no key is spread over two frames."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = int(np.searchsorted(batch[key], batch[key].iloc[-1]))
        if last or rest and rest[-1][key].iloc[-1] != batch[key].iloc[0]:
            yield pd.concat([*rest, batch.iloc[:last]], ignore_index=True)
            rest = []
        rest.append(batch.iloc[last:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def run_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts and ends."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return starts, np.append(starts[1:], len(keys)) if len(keys) else starts
