"""Fee rates and pay tiers used to calculate restaurant and courier payouts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinhouse.runtime.files import Journal
from tiffinhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Tier:
    """Per-delivery pay when the monthly average rating is under `below` (None for the top tier)."""

    below: Decimal | None
    share: Decimal
    floor: Decimal

    @classmethod
    def parse(cls, text: str) -> "Tier":
        """Parse `below:share:floor`, e.g. `4.5:0.07:150`, or `:0.10:200` for the top tier."""
        upper_bound, share, min_pay = text.strip().split(":")
        return cls(
            Decimal(upper_bound) if upper_bound else None,
            Decimal(share),
            Decimal(min_pay),
        )

    def __str__(self) -> str:
        return f"{'' if self.below is None else self.below}:{self.share}:{self.floor}"

    def pay(self, order_sum: Column) -> Column:
        return F.greatest(order_sum * self.share, F.lit(self.floor))


@dataclass(frozen=True)
class Tariff:
    """The platform fee rate, the courier's share of tips, and the pay tiers in ascending order."""

    fee_share: Decimal
    tip_share: Decimal
    tiers: tuple[Tier, ...]

    def __post_init__(self):
        if not (0 <= self.fee_share <= 1 and 0 <= self.tip_share <= 1):
            raise ValueError("the fee and the tip share must be between 0 and 1")
        *bounds, top_bound = (tier.below for tier in self.tiers)
        if top_bound is not None or None in bounds or bounds != sorted(set(bounds)):
            raise ValueError(
                "tiers must ascend, and only the last must be without a bound"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "Tariff":
        tiers = tuple(map(Tier.parse, settings["tiers"].split(",")))
        return cls(
            Decimal(settings["fee_share"]), Decimal(settings["tip_share"]), tiers
        )

    def settings(self) -> dict[str, str]:
        tiers = ",".join(map(str, self.tiers))
        return {
            "fee_share": str(self.fee_share),
            "tip_share": str(self.tip_share),
            "tiers": tiers,
        }

    def tier_number(self, rating_sum: Column, delivery_count: Column) -> Column:
        """Return the 1-based tier for the average rating, cross-multiplying to avoid rounding."""
        thresholds_met = [
            (rating_sum >= delivery_count * tier.below).cast("int")
            for tier in self.tiers[:-1]
        ]
        return sum(thresholds_met, F.lit(1))

    def for_tier(
        self, tier_number: Column, value_fn: Callable[[Tier], Column]
    ) -> Column:
        """Return the result of `value_fn` for the tier selected by `tier_number`."""
        return F.element_at(F.array(*map(value_fn, self.tiers)), tier_number)


# Default tariff for a new warehouse: the platform fee, the courier's tip share and four pay tiers.
STANDARD_TARIFF = Tariff(
    fee_share=Decimal("0.25"),
    tip_share=Decimal("0.95"),
    tiers=(
        Tier(below=Decimal("4"), share=Decimal("0.05"), floor=Decimal("100")),
        Tier(below=Decimal("4.5"), share=Decimal("0.07"), floor=Decimal("150")),
        Tier(below=Decimal("4.9"), share=Decimal("0.08"), floor=Decimal("175")),
        Tier(below=None, share=Decimal("0.10"), floor=Decimal("200")),
    ),
)


class TariffStore:
    """Versioned store of a warehouse's tariffs. The latest version applies to all historical data."""

    def __init__(self, warehouse: Warehouse):
        self._journal = Journal(warehouse.spark, f"{warehouse.path}/state/pay_terms")

    def in_force(self) -> tuple[int, Tariff]:
        """Return the latest version and its tariff, or `(0, STANDARD_TARIFF)` if none is stored."""
        version = self._journal.last_number()
        return version, (
            Tariff.from_settings(self._journal.read(version))
            if version
            else STANDARD_TARIFF
        )

    def store(self, tariff: Tariff) -> None:
        """Save a new version if the tariff changed. Each mart is repriced on its next load of any kind."""
        version, current = self.in_force()
        if tariff != current:
            self._journal.write(version + 1, tariff.settings())
