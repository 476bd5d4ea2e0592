"""A graph with selected centers, the input of the neighborhood jobs."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from halo.operators import neighborhoods as nb
from halo.operators.ordering import materialize


@dataclass
class CenteredGraph:
    """``vertices(keys..., id, attrs)``, an edge bag ``edges(keys..., src, dst)``
    and the selected ``centers(keys..., id, attrs)``."""

    vertices: DataFrame
    edges: DataFrame
    centers: DataFrame
    keys: list[str] = field(default_factory=list)
    stored_star: DataFrame | None = None

    @property
    def star(self) -> DataFrame:
        if self.stored_star is not None:
            return self.stored_star
        return nb.star_edges(self.centers, self.edges, self.keys)

    def with_stored_star(self) -> CenteredGraph:
        """The same graph for jobs that use its neighborhoods several times: all edges are searched only once."""
        return replace(self, stored_star=materialize(self.star))

    @property
    def members(self) -> DataFrame:
        return nb.closed_neighborhoods(self.star, self.keys)
