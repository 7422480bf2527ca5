"""Batch slicing that keeps Python worker memory usage independent of Spark's Arrow batch size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ienami.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Text processing can use up to about 50x the input size in memory.
SLICE_BYTES = 1 << 16


def map_in_slices(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    """Apply `function` to `texts` in slices of about `SLICE_BYTES`. Individual strings are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = [0, *(np.flatnonzero(np.diff(sizes.cumsum() // SLICE_BYTES)) + 1)]
    results = pa.concat_arrays(
        [
            function(texts[start:stop])
            for start, stop in zip(starts, [*starts[1:], len(texts)])
        ]
    )
    # Workers are reused, so the pool would otherwise retain freed memory across later stages.
    pa.default_memory_pool().release_unused()
    return results
