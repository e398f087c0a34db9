"""Data Vault hub, link and satellite definitions, derived from their raw source tables.

To add an entity, declare its tables at the end of this module. The declarations drive loading,
validation, quarantine and incremental merging.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.rules import Rules
from tallyhouse.sources.inputs import LOGIN_LENGTH, LOGINS, OPERATIONS, ORDERS, USERS
from tallyhouse.sources.spec import TEXT, TIME, TableSpec

_HUB_AUDIT_COLUMNS = {"load_dttm": TIME, "source": TEXT}
_SATELLITE_AUDIT_COLUMNS = {"source": TEXT, "load_dttm": TIME, "update_dttm": TIME}


@dataclass(frozen=True)
class Entity:
    """A business entity, with its business key and the raw table that lists all its instances."""

    name: str
    business_key: str
    origin: TableSpec
    max_length: int | None = None

    @property
    def hash_key(self) -> str:
        return f"{self.name}_hash_key"


@dataclass(frozen=True, eq=False)
class VaultTable:
    """A vault table and its mapping from the schema of its source table, ``origin``."""

    spec: TableSpec
    origin: TableSpec
    # Maps each business key column in the source table to its entity.
    entities: Mapping[str, Entity]
    # Maps each hash key to the source columns it is computed from.
    hash_keys: Mapping[str, tuple[str, ...]]
    attributes: tuple[str, ...] = ()
    separator: str = ""

    def faults(self) -> Rules:
        """Return row-level reject rules for null required columns and overlong business keys."""
        required_columns = [
            *self.entities,
            *(n for n in self.spec.required if n in self.origin.columns),
        ]
        null_rules = {f"null_{name}": F.isnull(name) for name in required_columns}
        length_rules = {
            f"{name}_too_long": F.length(name) > entity.max_length
            for name, entity in self.entities.items()
            if entity.max_length
        }
        return null_rules | length_rules

    def overlong_attributes(self) -> Rules:
        """Return reject rules for attributes that exceed the source table's length limits."""
        limits = self.origin.max_length
        return {
            f"{n}_too_long": F.length(n) > limits[n]
            for n in self.attributes
            if n in limits
        }

    def stamp(self, df: DataFrame, source: str, load_time: Column) -> DataFrame:
        """Add hash keys and audit columns to incoming rows."""
        hash_key_columns = {
            name: hash_key(*source_columns, separator=self.separator)
            for name, source_columns in self.hash_keys.items()
        }
        audit_columns = {
            "source": F.lit(source),
            "load_dttm": load_time,
            "update_dttm": load_time,
        }
        return df.withColumns(hash_key_columns | audit_columns)

    def shape(self, df: DataFrame, source: str, load_time: Column) -> DataFrame:
        """Add hash keys and audit columns, then conform the rows to this table's schema."""
        return self.spec.conform(self.stamp(df, source, load_time))


def define_hub(name: str, entity: Entity) -> VaultTable:
    """Define a hub with one row per business key."""
    key_columns = (entity.hash_key, entity.business_key)
    max_length = {entity.business_key: entity.max_length} if entity.max_length else {}
    columns = dict.fromkeys(key_columns, TEXT) | _HUB_AUDIT_COLUMNS
    spec = TableSpec("vault", name, columns, key_columns[:1], key_columns, max_length)
    entities = {entity.business_key: entity}
    return VaultTable(spec, entity.origin, entities, _hub_keys(entities))


def define_link(
    name: str, origin: TableSpec, separator: str = "", **entities: Entity
) -> VaultTable:
    """Define a link with one row per combination of business keys, named by source column.

    Without a ``separator`` between the business keys, two combinations could collide on the link's
    hash key. The table is therefore keyed by the hubs' hash keys.
    """
    hub_keys = _hub_keys(entities)
    hash_keys = {"l_hash_key": tuple(entities), **hub_keys}
    columns = dict.fromkeys(hash_keys, TEXT) | _HUB_AUDIT_COLUMNS
    spec = TableSpec("vault", name, columns, tuple(hub_keys), tuple(hash_keys))
    return VaultTable(spec, origin, entities, hash_keys, separator=separator)


def define_satellite(
    name: str,
    entity: Entity,
    origin: TableSpec,
    attributes: tuple[str, ...] = (),
    required: tuple[str, ...] = (),
) -> VaultTable:
    """Define an entity's satellite with one row per source key and the business key hashed."""
    extra_key_columns = tuple(
        column for column in origin.key if column != entity.business_key
    )
    key = (entity.hash_key, *extra_key_columns)
    columns = {entity.hash_key: TEXT} | origin.types_of(*extra_key_columns, *attributes)
    spec = TableSpec(
        "vault", name, columns | _SATELLITE_AUDIT_COLUMNS, key, key + required
    )
    entities = {entity.business_key: entity}
    return VaultTable(spec, origin, entities, _hub_keys(entities), attributes)


def _hub_keys(entities: Mapping[str, Entity]) -> dict[str, tuple[str, ...]]:
    return {entity.hash_key: (column,) for column, entity in entities.items()}


USER = Entity("user", "uid", USERS)
LOGIN = Entity("login", "login", LOGINS, LOGIN_LENGTH)

H_USERS = define_hub("h_users", USER)
H_LOGINS = define_hub("h_logins", LOGIN)
L_USER_LOGIN = define_link("l_user_login", LOGINS, user_uid=USER, login=LOGIN)
S_USERS = define_satellite(
    "s_users",
    USER,
    USERS,
    ("registration_date", "country"),
    required=("registration_date",),
)
S_LOGINS = define_satellite("s_logins", LOGIN, LOGINS, ("account_type",))
S_OPERATIONS = define_satellite("s_operations", LOGIN, OPERATIONS, ("amount",))
S_ORDERS = define_satellite("s_orders", LOGIN, ORDERS)

HUBS = {USER: H_USERS, LOGIN: H_LOGINS}
TABLES = (H_USERS, H_LOGINS, L_USER_LOGIN, S_USERS, S_LOGINS, S_OPERATIONS, S_ORDERS)
