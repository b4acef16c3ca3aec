"""Configuration parameters for building a profile."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Settings for counting, scoring and ranking terms.

    Attributes:
        ns: The n-gram sizes to count, in words.
        stop_k: The number of most frequent terms per n-gram size to treat as stop terms.
        top_k: The number of entries in each top-k list.
        min_total: The minimum corpus count required for a term to be scored.
        factor: The scale factor that converts a share of a term's occurrences into a score.
        ascii_names: Whether to strip non-ASCII characters from credited names.
    """

    ns: tuple[int, ...] = (1, 2)
    stop_k: int = 200
    top_k: int = 10
    min_total: int = 10
    factor: float = 1_000_000.0
    ascii_names: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "ns", tuple(sorted(self.ns)))
        object.__setattr__(self, "factor", float(self.factor))
        if not self.ns or min(self.ns) < 1 or len(set(self.ns)) < len(self.ns):
            raise ValueError(f"ns must hold distinct positive lengths, not {self.ns}")
        if self.stop_k < 0 or self.min_total < 0:
            raise ValueError("stop_k and min_total must not be negative")
        if self.top_k < 1 or self.factor <= 0:
            raise ValueError("top_k and factor must be positive")


DEFAULTS = Settings()
WORDS_ONLY = Settings(ns=(1,))
