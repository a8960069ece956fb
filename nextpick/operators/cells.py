"""Partitioning of vectors by direction into cells with roughly equal row counts.

Cells are the leaves of a hyperplane tree whose depth grows with the data. The top of the tree is
fitted on a bounded sample and serialized with each task. Each deeper layer is a table with one
subtree per cell of the layer above, fitted and applied per cell on the executors.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from nextpick.functions.numbers import hash_fraction
from nextpick.kernels import cells
from nextpick.kernels.batches import to_matrix
from nextpick.operators.blocks import collect_batch, match_within
from nextpick.operators.ranking import top_k
from nextpick.runtime import materialize, task_count

_LEVELS_PER_LAYER = 12
_SAMPLE_PER_CELL = 32
_ROWS_PER_TASK = 5_000_000
_SUBTREES = "cell long, first_cell long, levels long, normals array<double>, offsets array<double>"


@dataclass(frozen=True)
class Cells:
    top: cells.CellTree
    layers: tuple[DataFrame, ...]
    tasks: int

    @classmethod
    def fit(cls, rows: DataFrame, count: int, rows_per_cell: int) -> "Cells":
        """Fit cells that each hold between ``rows_per_cell`` and twice that many rows.

        ``count`` is the number of input rows and must be positive.
        """
        depth = int(math.log2(max(count / rows_per_cell, 1)))
        levels = min(depth, _LEVELS_PER_LAYER)
        sample_size = _SAMPLE_PER_CELL << levels
        hashed_rows = rows.select(
            "vector", hash_fraction(0, *rows.drop("vector").columns).alias("draw")
        )
        sample = (
            hashed_rows.filter(hashed_rows.draw < 2 * sample_size / count)
            .orderBy("draw")
            .limit(sample_size)
        )
        top_tree = cells.CellTree.fit(
            to_matrix(collect_batch(sample)["vector"]), levels
        )
        model = cls(top_tree, (), task_count(rows.sparkSession, count, _ROWS_PER_TASK))
        for current_depth in range(levels, depth, _LEVELS_PER_LAYER):
            model = model._deepened(
                hashed_rows, min(depth - current_depth, _LEVELS_PER_LAYER)
            )
        return model

    def _deepened(self, hashed_rows: DataFrame, levels: int) -> "Cells":
        samples = top_k(
            self.place(hashed_rows), ["cell"], ["draw"], _SAMPLE_PER_CELL << levels
        )
        subtrees = samples.groupBy("cell").applyInArrow(
            lambda sample: cells.fit_subtree(sample, levels), _SUBTREES
        )
        return replace(self, layers=(*self.layers, materialize(subtrees)))

    def place(self, rows: DataFrame, radius_fraction: float = 0) -> DataFrame:
        """Assign each vector to a ``cell``.

        With a nonzero ``radius_fraction``, a unit vector is replicated to every cell within that
        fraction of its search radius, the distance at which scores fall to its ``floor``.
        """
        schema = StructType(list(rows.schema.toNullable())).add("cell", "long")
        rows = rows.mapInArrow(
            partial(cells.place_in_tree, self.top, radius_fraction), schema
        )
        for subtrees in self.layers:
            matcher = partial(cells.place_in_subtree, radius_fraction)
            rows = match_within(rows, subtrees, ["cell"], matcher, schema, self.tasks)
        return rows
