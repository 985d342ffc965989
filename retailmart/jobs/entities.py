"""The user and SKU entities, which are loaded from the source through the raw layer into dimension tables."""

from dataclasses import dataclass

from retailmart.operators.changes import (
    SKU_CHANGE_TIME_COLUMNS,
    USER_CHANGE_TIME_COLUMNS,
)
from retailmart.sources import schemas
from retailmart.sources.schemas import TableSpec


@dataclass(frozen=True)
class Entity:
    """Table specs and change-tracking settings for an entity.

    A row's change timestamp is the first non-null value among the ``times`` columns. If ``touch`` is true, a merge
    updates the modification timestamp of every row, including unchanged rows.
    """

    kind: str
    source: TableSpec
    raw: TableSpec
    dimension: TableSpec
    times: tuple[str, ...]
    touch: bool

    @property
    def time(self) -> str:
        """The name of the change timestamp column in the warehouse."""
        return self.times[0]


USERS = Entity(
    "user",
    schemas.USER_INFO,
    schemas.RAW_USERS,
    schemas.DIM_USERS,
    USER_CHANGE_TIME_COLUMNS,
    touch=True,
)
SKUS = Entity(
    "sku",
    schemas.SKU_INFO,
    schemas.RAW_SKUS,
    schemas.DIM_SKUS,
    SKU_CHANGE_TIME_COLUMNS,
    touch=False,
)
