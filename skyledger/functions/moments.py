"""Mean and standard deviation from exact sums, so rounding does not affect outlier detection.

The sums are additive across batches and slices, and a value exactly on a threshold is classified
the same way regardless of row order.
"""

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sqrt, try_divide, try_multiply, when

from skyledger.schemas import METRIC_TYPE

_TWO_PLACES = Decimal("0.01")


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares for a group of decimals with scale 2."""

    count: Column
    total: Column
    squares: Column

    @classmethod
    def named(cls, prefix: str) -> "Moments":
        """Build moments from columns `<prefix>_count`, `<prefix>_sum` and `<prefix>_squares`."""
        return cls(
            col(f"{prefix}_count"), col(f"{prefix}_sum"), col(f"{prefix}_squares")
        )

    @cached_property
    def _scatter(self) -> Column:
        """The sample variance times n(n - 1); null if it overflows 38 digits of precision."""
        return try_multiply(self.count, self.squares) - try_multiply(
            self.total, self.total
        )

    @cached_property
    def mean(self) -> Column:
        """The unrounded mean."""
        return try_divide(self.total.cast("double"), self.count)

    @cached_property
    def stddev(self) -> Column:
        """The sample standard deviation; null for fewer than two values."""
        count = self.count.cast("double")
        scaled_variance = coalesce(
            self._scatter.cast("double"),
            F.abs(count * self.squares - F.pow(self.total, 2)),
        )
        return sqrt(try_divide(scaled_variance, count * (count - 1)))

    def is_beyond(
        self, value: Column, sigmas: int, centre: Column | None = None
    ) -> Column:
        """Check whether `value` is strictly more than `sigmas` standard deviations from `centre`.

        `centre` defaults to the exact mean. Both sides are squared and compared as decimals,
        falling back to doubles only on overflow.
        """
        if centre is None:
            centre = self.mean
            offset = self.count * value - self.total
        else:
            offset = self.count * (value - centre)
        distance = try_multiply(try_multiply(offset, offset), self.count - 1)
        threshold = try_multiply(self._scatter, self.count * sigmas**2)
        return coalesce(
            distance > threshold, F.abs(value - centre) > sigmas * self.stddev
        )

    def usual_range(self, sigmas: int, centre: Column) -> tuple[Column, Column]:
        """Return the min and max scale-2 values within `sigmas` standard deviations of `centre`."""

        def compute_bound(sign: int) -> Column:
            rounded = (centre + sign * sigmas * self.stddev).cast(METRIC_TYPE)
            is_outside = self.is_beyond(rounded, sigmas, centre)
            return rounded - when(is_outside, sign * _TWO_PLACES).otherwise(
                0 * _TWO_PLACES
            )

        return compute_bound(-1), compute_bound(1)
