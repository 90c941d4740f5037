"""An append-only table for iterative algorithms, so that each iteration writes only its changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakegraph.plans.joins import (
    HotKeys,
    Links,
    can_broadcast,
    lookup_join,
    get_shuffle_partitions,
)
from stakegraph.plans.sized import Sized, union_sized, save, union_all

# Beyond this many layers, the smaller half is compacted into one. The large layers are never rewritten.
MOST_LAYERS = 16
# A layer gets a reusable partitioned copy once it has more than this many rows per lookup key.
PARTITIONING_SIZE_RATIO = 4


class LayeredTable:
    """A table of materialized layers. A key may appear in several, so readers must merge its rows order-independently.

    A large layer's hot keys and partitioned copy are computed on first use
    and reused by all later iterations.
    """

    def __init__(self, *layers: Sized) -> None:
        self._layers = [_Layer(layer) for layer in layers]
        self._whole: Sized | None = None

    def __len__(self) -> int:
        return len(self._layers)

    @property
    def rows(self) -> int:
        return sum(layer.table.rows for layer in self._layers)

    @property
    def whole(self) -> Sized:
        """The union of all layers. The view is valid until the next ``append``."""
        if self._whole is None:
            self._whole = union_sized([layer.table for layer in self._layers])
        return self._whole

    def append(self, rows: Sized) -> None:
        if len(self._layers) == MOST_LAYERS:
            sorted_layers = sorted(self._layers, key=lambda layer: layer.table.rows)
            small_layers = sorted_layers[: MOST_LAYERS // 2 + 1]
            large_layers = sorted_layers[MOST_LAYERS // 2 + 1 :]
            self._layers = [
                *large_layers,
                _Layer(save(union_sized([layer.table for layer in small_layers]).df)),
            ]
            for layer in small_layers:
                layer.discard()
        self._layers.append(_Layer(rows))
        self._whole = None

    def matching(self, keys: Sized) -> DataFrame:
        """Semi-join the table with ``keys``, without shuffling layers that are much larger than ``keys``."""
        join_keys = keys.df.columns
        if not can_broadcast(keys):
            keys = save(keys.df.distinct(), keys)
        if can_broadcast(keys):
            return lookup_join(self.whole, keys, join_keys, "semi")
        large_layers = [
            layer
            for layer in self._layers
            if layer.table.rows > PARTITIONING_SIZE_RATIO * keys.rows
        ]
        matched_dfs = [
            layer.links(join_keys).matching(keys.df) for layer in large_layers
        ]
        if small_tables := [
            layer.table for layer in self._layers if layer not in large_layers
        ]:
            matched_dfs.append(
                lookup_join(union_sized(small_tables), keys, join_keys, "semi")
            )
        return union_all(matched_dfs)

    def hot_keys(self, join_keys: Sequence[str]) -> HotKeys:
        """Return the hot keys of the layers that are larger than an average shuffle partition."""
        num_partitions = get_shuffle_partitions(self._layers[0].table.df.sparkSession)
        layer_hot_keys = [
            layer.links(join_keys).hubs
            for layer in self._layers
            if layer.table.rows * num_partitions > self.rows
        ]
        return HotKeys(
            join_keys,
            dict(
                sorted(
                    item
                    for hot_keys in layer_hot_keys
                    for item in hot_keys.slices.items()
                )
            ),
        )

    def release(self) -> None:
        """Drop the partitioned copies; the table remains readable."""
        for layer in self._layers:
            layer.release()

    def discard(self) -> None:
        for layer in self._layers:
            layer.discard()


class _Layer:
    def __init__(self, table: Sized) -> None:
        self.table = table
        self._links: dict[tuple[str, ...], Links] = {}

    def links(self, join_keys: Sequence[str]) -> Links:
        return self._links.setdefault(tuple(join_keys), Links(self.table, join_keys))

    def release(self) -> None:
        for links in self._links.values():
            links.release()

    def discard(self) -> None:
        self.release()
        self.table.discard()
