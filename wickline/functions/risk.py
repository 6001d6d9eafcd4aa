"""Risk level classification."""

from dataclasses import dataclass

from wickline.functions.numbers import double

# Volatility thresholds above which risk is classified as MEDIUM or HIGH.
MEDIUM_RISK_THRESHOLD = 0.01
HIGH_RISK_THRESHOLD = 0.02


@dataclass(frozen=True)
class RiskLevels:
    """Thresholds that map volatility to a risk level. A value equal to a threshold gets the lower level."""

    medium: float = MEDIUM_RISK_THRESHOLD
    high: float = HIGH_RISK_THRESHOLD

    def __post_init__(self) -> None:
        if not self.medium <= self.high:
            raise ValueError(
                f"The medium threshold {self.medium} must not be above the high one {self.high}"
            )

    def signal(self, volatility: str) -> str:
        """Classify volatility as 'HIGH', 'MEDIUM' or 'LOW', returning null for null or NaN input."""
        return (
            f"CASE WHEN {volatility} <= {double(self.medium)} THEN 'LOW' "
            f"WHEN {volatility} <= {double(self.high)} THEN 'MEDIUM' "
            f"WHEN {volatility} IS NOT NULL AND NOT isnan({volatility}) THEN 'HIGH' END"
        )


DEFAULT_RISK_THRESHOLDS = RiskLevels()
