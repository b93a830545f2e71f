"""Job run metadata and tenant batching."""

import datetime
import itertools
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Limit the batch size because a job holds its tenants' table definitions in memory.
TENANTS_PER_WAVE = 200


def batch_tenants(
    tenants: Iterable[str], batch_size: int | None = None
) -> Iterator[tuple[str, ...]]:
    """Split the distinct tenants into batches of ``batch_size``, which defaults to :data:`TENANTS_PER_WAVE`."""
    return itertools.batched(dict.fromkeys(tenants), batch_size or TENANTS_PER_WAVE)


@dataclass(frozen=True)
class Run:
    """Metadata for one job run.

    Logs and quarantined rows are keyed by ``id``. Tables and views are stamped with the date of ``started_at``.
    """

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime.datetime = field(
        default_factory=lambda: datetime.datetime.now(datetime.UTC)
    )

    @property
    def day(self) -> str:
        """The start date in UTC, as ``yyyy-MM-dd``."""
        return self.started_at.astimezone(datetime.UTC).date().isoformat()

    @property
    def timestamp(self) -> Column:
        """The start time as a literal column."""
        return lit(self.started_at)
