"""The nested credit history of parsed requests, as typed counters, contracts and profiles."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.definitions import FAMILIES, granted_contracts_path
from scoreloom.functions.columns import built_once, bind_once
from scoreloom.functions.documents import (
    json_characters,
    json_kind,
    json_scalar,
    json_text,
    get_leaves,
    to_object_array,
    get_objects,
)
from scoreloom.functions.values import contract_key, read_day, read_month, read_number
from scoreloom.operators.envelope import HISTORY_PATH, accepted, filter_rejected
from scoreloom.operators.frames import explode_children, union_by_name

REPORT_TABLES = ("reports", "counters", "contracts", "profiles", "quarantine")
CHILD_COUNT_COLUMNS = {
    "counters": "counter_rows",
    "contracts": "contract_rows",
    "profiles": "profile_rows",
}


@dataclass(frozen=True)
class JsonField:
    """How one column is read: the paths of its JSON values, the type they are taken as, and their reader."""

    paths: Sequence[str]
    raw_type: str
    reader: Callable[..., Column]

    def read(self, raw_object: Column) -> Column:
        return self.reader(
            *(reduce(getitem, path.split("."), raw_object) for path in self.paths)
        )


def _text(path: str) -> JsonField:
    return JsonField([path], "variant", json_text)


def _number_field(path: str) -> JsonField:
    return JsonField([path], "string", read_number)


def _date_field(reader: Callable[..., Column], *paths: str) -> JsonField:
    def read(*values: Column) -> Column:
        decoded = F.array(*map(json_characters, values))
        return bind_once(
            decoded,
            lambda texts: reader(*(texts[index] for index in range(len(values)))),
        )

    return JsonField(paths, "variant", read)


# The bureau's JSON keys for the columns of a contract and of a monthly profile.
PROFILES_KEY = "Profiles"
CONTRACT_FIELDS = {
    "contract_code": _text("CommonData.CBContractCode"),
    "financing_type": _text("CommonData.TypeOfFinancing"),
    "phase": _text("CommonData.ContractPhase"),
    "last_update": _date_field(read_day, "CommonData.DateOfLastUpdate"),
    "credit_limit": _number_field("CreditLimit"),
    "total_amount": _number_field("TotalAmount"),
    "total_instalments": _number_field("TotalNumberOfInstalments"),
    "remaining_amount": _number_field("RemainingInstalmentsAmount"),
    "remaining_instalments": _number_field("RemainingInstalmentsNumber"),
}
PROFILE_FIELDS = {
    "month": _date_field(read_month, "ReferenceYear", "ReferenceMonth"),
    "status": _number_field("Status"),
    "default_flag": _text("Default"),
    "residual_amount": _number_field("ResidualAmount"),
    "utilization": _number_field("Utilization"),
    "granted": _number_field("Granted"),
    "guaranteed_amount": _number_field("GuarantedAmount"),
}


@built_once
def history_fields() -> Column:
    """`(path, value)` of every field of the history that lies outside lists, declared or not."""
    return get_leaves(F.col("document"), HISTORY_PATH)


@built_once
def counter_list() -> Column:
    """The history's fields as `(path, kind, value)`, where the value is read as a number."""

    def counter(field: Column) -> Column:
        kind = json_kind(field["value"])
        value = read_number(json_scalar(field["value"]))
        return F.struct(
            field["path"].alias("path"), kind.alias("kind"), value.alias("value")
        )

    return F.transform(history_fields(), counter)


@built_once
def contract_list(
    columns: tuple[str, ...] = tuple(CONTRACT_FIELDS),
    profile_columns: tuple[str, ...] = tuple(PROFILE_FIELDS),
    families: tuple[str, ...] = FAMILIES,
) -> Column:
    """The granted contracts as `(family, contract_pos, *columns, profiles)`, in document order.

    Each profile is `(profile_pos, *profile_columns)`. Fields that are not asked for are never decoded.
    """

    def profile(raw: Column, position: Column) -> Column:
        fields = [
            PROFILE_FIELDS[name].read(raw).alias(name) for name in profile_columns
        ]
        return F.struct(position.alias("profile_pos"), *fields)

    def contract(raw: Column) -> Column:
        keys = [raw[name].alias(name) for name in ("family", "contract_pos")]
        fields = [
            CONTRACT_FIELDS[name].read(raw["fields"]).alias(name) for name in columns
        ]
        return F.struct(
            *keys, *fields, F.transform(raw["profiles"], profile).alias("profiles")
        )

    contract_types = _raw_types(CONTRACT_FIELDS[name] for name in columns)
    profile_type = _build_struct_ddl(
        _raw_types(PROFILE_FIELDS[name] for name in profile_columns)
    )
    by_family = [
        _extract_raw_contracts(family, contract_types, profile_type)
        for family in families
    ]
    return F.transform(F.concat(*by_family), contract)


def counter_rows(nested: DataFrame) -> DataFrame:
    """One row per element of the `counters` column."""
    return explode_children(nested, "counters", ["report_id"])


def contract_rows(nested: DataFrame) -> DataFrame:
    """One row per element of the `contracts` column, with its `contract_key` after its code."""
    return _build_keyed_contracts(nested).drop("profiles")


def profile_rows(nested: DataFrame) -> DataFrame:
    """One row per profile in the `contracts` column, with its contract's keys."""
    keys = ["report_id", "family", "contract_pos"]
    profiles = explode_children(
        _build_keyed_contracts(nested), "profiles", [*keys, "contract_key"]
    )
    return _move_columns_first(profiles, [*keys, "profile_pos"])


def build_nested_reports(parsed: DataFrame) -> DataFrame:
    """One typed row per parsed request: the whole history if it is accepted, else the payload."""
    is_accepted = F.col("error").isNull()
    return parsed.withColumns(
        {
            "payload": F.when(~is_accepted, F.col("payload")),
            "counters": F.when(is_accepted, counter_list()),
            "contracts": F.when(is_accepted, contract_list()),
        }
    ).drop("document")


def split_report_tables(nested: DataFrame) -> dict[str, DataFrame]:
    """Split `nest_reports` rows into the `REPORT_TABLES`."""
    reports = accepted(nested)
    return {
        "reports": reports.select(
            "report_id", "received_at", "customer_id", "as_of", "has_history"
        ),
        "counters": counter_rows(reports),
        "contracts": contract_rows(reports),
        "profiles": profile_rows(reports),
        "quarantine": filter_rejected(nested).select(
            "report_id", "received_at", "error", "payload"
        ),
    }


def count_stored_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per request in the `REPORT_TABLES`: its `received_at`, its `error` and its `CHILD_COUNTS`."""
    rows = union_by_name(
        *(table.withColumn("table", F.lit(name)) for name, table in tables.items())
    )
    counts = [
        F.count_if(F.col("table") == table).alias(name)
        for table, name in CHILD_COUNT_COLUMNS.items()
    ]
    per_request = rows.groupBy("report_id").agg(
        F.max("received_at").alias("received_at"), *counts
    )
    return per_request.join(
        tables["quarantine"].select("report_id", "error"), "report_id", "left"
    )


def _build_keyed_contracts(nested: DataFrame) -> DataFrame:
    contracts = explode_children(nested, "contracts", ["report_id", "customer_id"])
    keyed = contracts.withColumn(
        "contract_key", contract_key(F.col("customer_id"), F.col("contract_code"))
    )
    return _move_columns_first(
        keyed,
        [
            "report_id",
            "family",
            "contract_pos",
            "customer_id",
            "contract_code",
            "contract_key",
        ],
    )


def _move_columns_first(rows: DataFrame, first: Sequence[str]) -> DataFrame:
    return rows.select(*first, *(name for name in rows.columns if name not in first))


def _extract_raw_contracts(
    family: str, field_types: dict[str, str], profile_type: str
) -> Column:
    """A family's contracts with undecoded fields. `Profiles` is read as a lone object only if it is no list."""
    path = f"{HISTORY_PATH}.{granted_contracts_path(family)}"

    def contract(fields: Column, position: Column) -> Column:
        profiles = fields[PROFILES_KEY]
        profiles = to_object_array(
            profiles.try_cast(f"array<{profile_type}>"), profiles.try_cast(profile_type)
        )
        keys = F.lit(family).alias("family"), position.alias("contract_pos")
        return F.struct(*keys, fields.alias("fields"), profiles.alias("profiles"))

    contract_type = _build_struct_ddl({**field_types, PROFILES_KEY: "variant"})
    return F.transform(get_objects(F.col("document"), path, contract_type), contract)


def _raw_types(fields: Iterable[JsonField]) -> dict[str, str]:
    return {path: field.raw_type for field in fields for path in field.paths}


def _build_struct_ddl(types: dict[str, str]) -> str:
    """The nested struct type that has the given types at the given dotted paths."""
    members = {}
    for key in dict.fromkeys(path.partition(".")[0] for path in types):
        below = {
            path.partition(".")[2]: kind
            for path, kind in types.items()
            if path.startswith(f"{key}.")
        }
        members[key] = _build_struct_ddl(below) if below else types[key]
    return f"struct<{','.join(f'`{key}`:{kind}' for key, kind in members.items())}>"
