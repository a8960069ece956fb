"""Model and job settings and their defaults."""

from dataclasses import dataclass
from typing import Literal

Feedback = Literal["explicit", "implicit"]


@dataclass(frozen=True)
class Thresholds:
    """Exclusive lower bounds on score and support for two games or users to be neighbors."""

    score_above: float = 0.7
    support_above: int = 10


@dataclass(frozen=True)
class Tolerance:
    """Error bounds that at least ``share`` of the estimates must meet.

    The ``score`` bound is absolute and the ``support`` bound is relative.
    """

    score: float = 0.05
    support: float = 0.25
    share: float = 0.98


@dataclass(frozen=True)
class AlsSettings:
    """Alternating least squares settings. See ``operators.factorization`` for the two solvers."""

    rank: int = 100
    iterations: int = 10
    regularization: float = 0.01
    alpha: float = 1.0
    seed: int = 1
    solver: Literal["sums", "mllib"] = "sums"

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")


@dataclass(frozen=True)
class SplitSettings:
    """Train/test split settings, including the fraction of ratings held out for evaluation."""

    held_out_share: float = 0.2
    seed: int = 1


@dataclass(frozen=True)
class WordVectorSettings:
    """Skip-gram word vector settings."""

    dimensions: int = 5
    window: int = 10
    min_count: int = 1
    passes: int = 1
    seed: int = 1


@dataclass(frozen=True)
class ForestSettings:
    """Random forest regression settings. Low-cardinality features are treated as categorical."""

    trees: int = 100
    depth: int = 10
    max_categories: int = 4
    seed: int = 1


@dataclass(frozen=True)
class HybridSettings:
    """Ridge penalties that shrink viewer preferences and per-title corrections toward zero."""

    viewer_shrinkage: float = 3.0
    title_shrinkage: float = 10.0

    def __post_init__(self) -> None:
        if min(self.viewer_shrinkage, self.title_shrinkage) <= 0:
            raise ValueError("shrinkage must be positive")


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and partitioning settings for a streaming query.

    Without a trigger ``interval``, such as "1 minute", the query processes the available data and
    stops. ``state_partitions`` and ``table_parts`` are fixed on the first run, so size them for
    future growth. ``state_partitions`` defaults to the session's shuffle partitions if set, and
    otherwise to ``table_parts``.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None
    table_parts: int = 32
