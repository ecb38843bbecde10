"""Cache token ids so that repeated pieces of text are encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import build_list_array

MAX_CACHE_BYTES = 32 << 20


class TokenCache:
    """A size-bounded, per-worker cache from text pieces to token ids, backed by two Arrow arrays.

    When full, it evicts the newer half, since frequent pieces tend to be cached early.
    """

    def __init__(self, capacity_bytes: int = MAX_CACHE_BYTES):
        self._capacity_bytes = capacity_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.ListArray, encode_fn: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for `texts`, each a list of pieces. Cache misses go to `encode_fn`."""
        pieces = texts.values.dictionary_encode()
        ids = self._distinct_ids(pieces.dictionary, encode_fn).take(pieces.indices)
        return build_list_array(
            ids.offsets.to_numpy()[texts.offsets.to_numpy()], ids.values
        )

    def _distinct_ids(
        self, pieces: pa.StringArray, encode_fn: Callable
    ) -> pa.ListArray:
        input_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = pieces.take(misses)
            self._ids = pa.concat_arrays([self._ids, encode_fn(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        ids = self._ids.take(cache_indices)
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._capacity_bytes
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return ids
