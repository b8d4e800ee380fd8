"""Detection rule parameters and their default values."""

from dataclasses import dataclass

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

AMOUNT_THRESHOLD = 5000.0
ALLOWED_LATENESS_MS = 10 * MINUTE_MS
LATENCY_TARGET_MS = 5 * SECOND_MS

LAKE_TRIGGER = "30 seconds"
ALERT_TRIGGER = "10 seconds"


@dataclass(frozen=True)
class VelocityRule:
    """Flags a transaction if its customer made at least `min_previous` in the lookback window."""

    horizon_ms: int = MINUTE_MS
    min_previous: int = 5

    def __post_init__(self) -> None:
        if self.horizon_ms <= 0 or self.min_previous <= 0:
            raise ValueError(
                "the horizon and the number of previous transactions must be positive"
            )


@dataclass(frozen=True)
class WindowRule:
    """Flags a sliding window with a total above `amount_threshold` or at least `min_count` rows."""

    length_ms: int = 5 * MINUTE_MS
    slide_ms: int = MINUTE_MS
    amount_threshold: float = AMOUNT_THRESHOLD
    min_count: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.length_ms or self.length_ms % self.slide_ms:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def panes(self) -> int:
        """Number of slide intervals per window, equal to the number of windows each row is in."""
        return self.length_ms // self.slide_ms
