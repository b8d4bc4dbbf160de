"""Code lists the land-records checks compare against.

The lists a client sets are gathered in ``ClientCodes``: one with other codes
passes its own to ``build_pack``. Codes are compared after trailing blanks are
removed and letters upper-cased.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

# The 18 agreement provision types that are payments.
PAYMENT_TYPES = (
    "BN", "COMPROY", "DBN", "DRILL", "EXT", "MIN", "MR", "P1", "RA",
    "RN", "ROWPAY", "ROY", "SI", "SPF", "SUR", "SURPAY", "SURPAYWELL", "MSPT",
)

# The client's own company codes, as owner names on its interests.
COMPANY_CODES = ("BRASSHORN", "BRASSHORN OP", "KESTREL MIDSTREAM")

# Owner names of placeholder interest rows, which carry no owner number.
PLACEHOLDER_OWNERS = ("ROYALTY RATE", "OVERRIDE BURDEN")

# Tract status code to status category; other codes have no category.
STATUS_CATEGORY = {
    "ACT": "ACTIVE",
    "HBP": "HBP",
    "EXP": "EXPIRED",
    "REL": "RELEASED",
    "TBD": "PENDING",
    "ORR": "ORRI",
    "NPR": "NPRI",
    "MIN": "MIN",
    "PMN": "PARTMIN",
}

# (status category, plain interest type) pairs the client's own interests must
# not use, with the company interest type expected instead.
COMPANY_INTEREST_TYPE = (
    ("ORRI", "ORRI", "COORRI"),
    ("NPRI", "NPRI", "CONPRI"),
    ("MIN", "MIN", "COMIN"),
    ("PARTMIN", "MIN", "COMIN"),
)

# Allowed (class, type, rights type) codes of an agreement with the status
# codes its tracts may have, as the cross product of each line's code sets.
ALLOWED_CODE_SETS = (
    (("LSE",), ("OGL", "MEM"), ("MIN", "ALL"), ("ACT", "HBP", "EXP", "REL", "ORR", "NPR", "MIN", "PMN")),
    (("CON",), ("SURF", "PIPE", "PART"), ("SURF", "WI"), ("ACT", "EXP", "REL")),
    (("ROW",), ("SURF", "PIPE"), ("SURF",), ("ACT", "EXP")),
    (("JOA",), ("PART",), ("WI",), ("ACT", "HBP")),
    (("SWD",), ("SURF",), ("SURF",), ("ACT",)),
)


def allowed_combinations(code_sets=ALLOWED_CODE_SETS) -> tuple[tuple[str, str, str, str], ...]:
    """Every allowed (class, type, rights, status) tuple."""
    return tuple(t for sets in code_sets for t in product(*sets))


# Legal-location columns a tract must match in the land grid. In text columns a
# NULL is read as the text 'NULL'; in township and range as 0.
GRID_TEXT_COLUMNS = ("state_abbr", "county", "twpdir", "sec", "survey", "abstract", "block", "parcel_id")
GRID_NUMBER_COLUMNS = ("twp", "rng")
GRID_COLUMNS = ("state_abbr", "county", "twp", "twpdir", "rng", "sec", "survey", "abstract", "block", "parcel_id")

# Well interest pairs compared with the accounting extract: (well column, feed column).
WELL_PAIRS = (
    ("wi_calc", "wi"),
    ("orri_calc", "orri"),
    ("ri_calc", "ri"),
    ("nrioil_calc", "nrioil"),
    ("nrigas_calc", "nrigas"),
    ("apo_wi_calc", "apo_wi"),
    ("apo_nri_calc", "apo_nri"),
)

# Interest columns of a well's interest line that identify a repeated load.
ASSET_INTEREST_VALUES = (
    "wi", "orri", "ri", "nrioil", "nrigas", "apo_wi", "apo_nrioil",
    "apo_nrigas", "apo_ori", "apo_ri", "bcpwi", "acpwi",
)

# Limit of a well's summed working, override, royalty and net revenue interests.
INTEREST_TOTAL_LIMIT = 100


@dataclass(frozen=True)
class ClientCodes:
    """The code lists and limits a client can set. Codes are upper-case, without trailing blanks."""

    payment_types: tuple[str, ...] = PAYMENT_TYPES
    company_codes: tuple[str, ...] = COMPANY_CODES
    placeholder_owners: tuple[str, ...] = PLACEHOLDER_OWNERS
    status_category: Mapping[str, str] = field(default_factory=lambda: dict(STATUS_CATEGORY))
    company_interest_type: tuple[tuple[str, str, str], ...] = COMPANY_INTEREST_TYPE
    allowed_code_sets: tuple[tuple[tuple[str, ...], ...], ...] = ALLOWED_CODE_SETS
    interest_total_limit: int = INTEREST_TOTAL_LIMIT
