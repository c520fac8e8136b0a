"""Test data builders for small credit reports and input tables. All customers, loans and scorecards are synthetic."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scoreloom.definitions import FAMILIES
from scoreloom.scorecard import Binning, Scorecard
from scoreloom.sources.tables import SCHEMAS, table_path

AS_OF = "2025-03-17 10:30:00"
RECEIVED_AT = datetime(2025, 3, 17, 11)

CHAMPION_SCORECARD = Scorecard(
    "champion",
    intercept=-3.0,
    binnings=[
        Binning("cc_os_rate_avg_l25m", [0.02, 0.1], [0.4, 0.1, -0.6], -0.8),
        Binning("card_summary_renounces", [1.0, 2.0], [0.2, -0.1, -0.5], -0.6),
        Binning("contracts_summary_terminates", [2.0, 5.0], [-0.3, 0.1, 0.4], -0.7),
        Binning("in_ln_grp_max_l4m", [2.0, 3.0], [0.3, -0.4, -1.2], -0.9),
        Binning("cashL_mth_pmt_sum_l4m", [1.0, 20000.0], [0.25, -0.15, -0.45], -0.5),
        Binning("cc_os_rate_max_l25m", [0.3, 0.9], [0.5, 0.05, -0.7], -0.4),
        Binning("od_utl_rate_max_l25m", [0.5, 1.25], [0.3, -0.2, -0.8], -0.55),
        Binning("pct_rm_term_lv", [0.25, 0.75], [0.35, 0.15, -0.35], -0.65),
        Binning(
            "consumerL_mth_pmt_sum_l25m", [1.0, 50000.0], [-0.1, 0.2, -0.25], -0.45
        ),
    ],
    valid_from=datetime(2024, 4, 1),
)
CHALLENGER_SCORECARD = Scorecard(
    "challenger",
    intercept=-2.8,
    binnings=[
        replace(
            binning,
            beta=binning.beta - 0.07,
            missing_woe=-0.11,
            special_values=[0.0],
            special_woe=0.06,
        )
        for binning in CHAMPION_SCORECARD.binnings
    ],
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_COMMON_KEYS = {
    "contract_code": "CBContractCode",
    "financing_type": "TypeOfFinancing",
    "phase": "ContractPhase",
    "start_date": "StartDate",
    "last_update": "DateOfLastUpdate",
}
_AMOUNT_KEYS = {
    "total_amount": "TotalAmount",
    "total_instalments": "TotalNumberOfInstalments",
    "remaining_amount": "RemainingInstalmentsAmount",
    "remaining_instalments": "RemainingInstalmentsNumber",
}
_PROFILE_KEYS = {
    "ref_year": "ReferenceYear",
    "ref_month": "ReferenceMonth",
    "status": "Status",
    "default_flag": "Default",
    "residual_amount": "ResidualAmount",
    "utilization": "Utilization",
    "granted": "Granted",
    "guaranteed_amount": "GuarantedAmount",
}


def make_profile(month: str, **values: object) -> dict:
    """Build a monthly profile for a 'YYYY-MM' month from values keyed by column name."""
    year, month_number = month.split("-")
    return {
        _PROFILE_KEYS[name]: value
        for name, value in {
            "ref_year": year,
            "ref_month": month_number,
            **values,
        }.items()
    }


def make_contract(profiles: object, **values: object) -> dict:
    """Build a contract from values keyed by column name. `contract_code` defaults to 'K1'."""
    values = {"contract_code": "K1", **values}
    common_fields = {
        key: values[name] for name, key in _COMMON_KEYS.items() if name in values
    }
    amount_fields = {
        key: values[name]
        for name, key in {"credit_limit": "CreditLimit", **_AMOUNT_KEYS}.items()
        if name in values
    }
    return {"CommonData": common_fields, **amount_fields, "Profiles": profiles}


def make_history(
    cards: object = (), loans: object = (), overdrafts: object = ()
) -> dict:
    families = {"Cards": cards, "Instalments": loans, "NonInstalments": overdrafts}
    return {
        "Contract": {
            family: {"GrantedContract": contracts}
            for family, contracts in families.items()
        }
    }


def payload(
    credit_history: object,
    customer_id: object = "C1",
    as_of: object = AS_OF,
    **style: object,
) -> str:
    envelope = {"customer_id": customer_id, "disbursed_time": as_of}
    pcb_info = {"pcb_output": {"CI_Req_Output": {"CreditHistory": credit_history}}}
    return json.dumps({"contract_info": envelope, "pcb_info": pcb_info}, **style)


def make_reference_history() -> dict:
    """Build a credit history that exercises every rule and whose expected features and score were computed by hand."""

    def make_loan(
        code: str,
        phase: str,
        financing_type: str,
        amount: int,
        term: int,
        remaining: int,
        statuses: dict,
    ) -> dict:
        profiles = [
            make_profile(month, status=status) for month, status in statuses.items()
        ]
        terms = {
            "total_amount": amount,
            "total_instalments": term,
            "remaining_instalments": remaining,
        }
        return make_contract(
            profiles,
            contract_code=code,
            phase=phase,
            financing_type=financing_type,
            **terms,
        )

    balances = {"2025-02": "500", "2025-01": "900", "2023-03": "250", "2023-02": "1000"}
    overdraft_usage = [
        ("2025-02", "1000", "1500"),
        ("2025-01", "0", "10"),
        ("2024-12", "1000", ""),
    ]
    card_profiles = [
        make_profile(month, residual_amount=amount, status="5")
        for month, amount in balances.items()
    ]
    overdraft_profiles = [
        make_profile(month, granted=limit, utilization=drawn)
        for month, limit, drawn in overdraft_usage
    ]
    history = make_history(
        cards=[
            make_contract(card_profiles, credit_limit="1000"),
            make_contract(
                make_profile("2025-02", residual_amount="1500"),
                contract_code="K2",
                credit_limit=3000,
            ),
        ],
        loans=[
            make_loan(
                "I1",
                "LV",
                "22",
                1200,
                12,
                6,
                {"2025-04": "1", "2025-02": "1", "2024-12": "2", "2024-11": "5"},
            ),
            make_loan(
                "I2",
                "LV",
                "23",
                4800,
                24,
                3,
                {"2025-02": "", "2023-03": "1", "2023-02": "1"},
            ),
            make_loan("I3", "TM", "23", 300, 6, 0, {"2025-05": "4", "2025-01": "3"}),
        ],
        overdrafts=make_contract(
            overdraft_profiles, contract_code="N1", financing_type="41"
        ),
    )
    history["Contract"]["Cards"]["Summary"] = {
        "NumberOfTerminated": 1,
        "NumberOfRenounced": 2,
    }
    history["Contract"]["Instalments"]["Summary"] = {"NumberOfTerminated": 2}
    return history


def make_request_rows(*payloads: str | None) -> list[tuple]:
    """Build request rows, using each payload's index as its ID."""
    return [(index, RECEIVED_AT, text) for index, text in enumerate(payloads)]


def make_archive_tables(
    histories: Sequence[dict], headers: Sequence[tuple] | None = None
) -> dict[str, list]:
    """Build the four archive tables for the given histories. Headers default to a single customer at `AS_OF`."""
    headers = headers or [
        (index, "C1", AS_OF, date(2025, 3, 17)) for index in range(len(histories))
    ]
    tables = {
        "report_headers": list(headers),
        "report_counters": [],
        "report_contracts": [],
        "report_profiles": [],
    }
    for (report_id, customer_id, *_), credit_history in zip(headers, histories):
        tables["report_counters"] += [
            (report_id, path, _to_raw_string(value))
            for path, value in _flatten_scalars(credit_history)
        ]
        for family in FAMILIES:
            contracts = (
                credit_history.get("Contract", {})
                .get(family, {})
                .get("GrantedContract")
            )
            for position, contract in enumerate(_as_dict_list(contracts)):
                keys = {
                    "report_id": report_id,
                    "customer_id": customer_id,
                    "family": family,
                    "contract_pos": position,
                }
                common_fields = {
                    name: _to_raw_string(contract.get("CommonData", {}).get(key))
                    for name, key in _COMMON_KEYS.items()
                }
                amount_fields = {
                    name: _to_float_or_none(contract.get(key))
                    for name, key in _AMOUNT_KEYS.items()
                }
                limit = {"credit_limit": _to_raw_string(contract.get("CreditLimit"))}
                tables["report_contracts"].append(
                    keys | common_fields | amount_fields | limit
                )
                tables["report_profiles"] += [
                    keys
                    | {
                        name: _to_raw_string(profile.get(key))
                        for name, key in _PROFILE_KEYS.items()
                    }
                    for profile in _as_dict_list(contract.get("Profiles"))
                ]
    return tables


def make_scorecard_tables(*scorecards: Scorecard) -> dict[str, list]:
    bins = [
        {"model_name": scorecard.name, **asdict(binning)}
        for scorecard in scorecards
        for binning in scorecard.binnings
    ]
    models = [
        (scorecard.name, scorecard.valid_from, scorecard.intercept)
        for scorecard in scorecards
    ]
    return {"scorecard_models": models, "scorecard_bins": bins[::-1]}


def write_tables(data_dir: Path, **tables: Sequence) -> str:
    """Write all input tables to `data_dir`. Omitted tables are empty, except for the default champion and challenger."""
    tables = make_scorecard_tables(CHAMPION_SCORECARD, CHALLENGER_SCORECARD) | tables
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS.get(schema, schema), rows), SCHEMAS.get(schema, schema)
    )


def make_arrow_table(schema: str, rows: Sequence) -> pa.Table:
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def _as_dict_list(value: object) -> list[dict]:
    return [
        item
        for item in (value if isinstance(value, list | tuple) else [value])
        if isinstance(item, dict)
    ]


def _flatten_scalars(
    mapping: Mapping, prefix: str = ""
) -> Iterator[tuple[str, object]]:
    for key, value in mapping.items():
        if isinstance(value, dict):
            yield from _flatten_scalars(value, f"{prefix}{key}.")
        elif not isinstance(value, list | tuple):
            yield prefix + key, value


def _to_raw_string(value: object) -> str | None:
    return None if value is None else str(value)


def _to_float_or_none(value: object) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None
