"""Memory-bounded cache for the results of an expensive per-word function."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

# Maximum bytes of words and results that one cache retains between calls.
MEMORY_BYTES = 48 << 20


class WordCache:
    """Memoize ``compute``, which returns one value per word, so only cache misses are computed."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value for each of ``words``, which must be distinct."""
        while (
            len(self._words) and self._words.nbytes + self._values.nbytes > MEMORY_BYTES
        ):
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]

        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._values = pa.concat_arrays([self._values, self._compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._values.take(cache_indices)
