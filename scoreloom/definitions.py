"""Credit bureau codes and model input constants shared by all jobs."""

# Contract families.
INSTALMENTS = "Instalments"
NON_INSTALMENTS = "NonInstalments"
CARDS = "Cards"
FAMILIES = (INSTALMENTS, NON_INSTALMENTS, CARDS)

# Financing types.
CASH_LOAN = "22"
CONSUMER_LOAN = "23"
OVERDRAFT = "41"

# Contract phases: active, and terminated on schedule or early.
ACTIVE_PHASE = "LV"
TERMINATED_PHASES = ("TM", "TA")

# Summary counters: the two common to all families, the keyword that identifies any terminated-contract counter, and
# the path to the renounced-card counter.
ACTIVE_COUNTER = "NumberOfLiving"
TERMINATED_COUNTER = "NumberOfTerminated"
TERMINATED_KEYWORD = "Terminated"
RENOUNCED_CARDS_PATH = "Contract.Cards.Summary.NumberOfRenounced"

# Loan statuses range from 1 (current) to 5 (worst). A loan at or above this status is in arrears.
ARREARS_STATUS = 2

# Lookback horizons for the model features, and the maximum age of a fresh contract, in months.
SHORT_HORIZON_MONTHS = 3
LONG_HORIZON_MONTHS = 24
FRESHNESS_MONTHS = 6

# The nine model features. Scorecards refer to them by these exact names.
FEATURES = (
    "cc_os_rate_avg_l25m",
    "card_summary_renounces",
    "contracts_summary_terminates",
    "in_ln_grp_max_l4m",
    "cashL_mth_pmt_sum_l4m",
    "cc_os_rate_max_l25m",
    "od_utl_rate_max_l25m",
    "pct_rm_term_lv",
    "consumerL_mth_pmt_sum_l25m",
)

# Names of the production model and its candidate replacement.
CHAMPION = "champion"
CHALLENGER = "challenger"

# Composite key that identifies a contract in a report.
CONTRACT_KEY_COLUMNS = ("report_id", "family", "contract_pos")


def summary_path(family: str, counter: str) -> str:
    """Return the JSON path to a summary counter of a contract family."""
    return f"Contract.{family}.Summary.{counter}"


def granted_contracts_path(family: str) -> str:
    """Return the JSON path to the granted contracts of a contract family."""
    return f"Contract.{family}.GrantedContract"
