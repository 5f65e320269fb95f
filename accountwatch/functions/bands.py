"""Risk bands and their recommended actions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwatch.functions.literals import sql_double

# The recommended action for each band, from the lowest risk to the highest.
ACTIONS = {
    "low": "monitor normally",
    "medium": "proactive follow-up",
    "high": "urgent retention/escalation review",
}
BAND_NAMES = tuple(ACTIONS)


@dataclass(frozen=True)
class Bands:
    """Probability thresholds for the medium and high risk bands."""

    medium: float = 0.35
    high: float = 0.65

    def __post_init__(self) -> None:
        if not 0 <= self.medium < self.high <= 1:
            raise ValueError(
                f"Need 0 <= medium < high <= 1, but medium is {self.medium} and high is {self.high}"
            )

    def of(self, probability: str) -> Column:
        """Map a probability to its risk band. Lower bounds are inclusive, and null input returns null."""
        return F.expr(f"""CASE WHEN {probability} >= {sql_double(self.high)} THEN 'high'
                     WHEN {probability} >= {sql_double(self.medium)} THEN 'medium'
                     WHEN {probability} IS NOT NULL THEN 'low' END""")


DEFAULT_BANDS = Bands()


def recommended_action(band: str) -> Column:
    """Map a risk band to the recommended action for the account team."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{action}'" for name, action in ACTIONS.items()
    )
    return F.expr(f"CASE {band} {cases} END")
