"""Column names shared by the jobs.

Raw header names keep their case and may contain ``-`` (``PSSM_r2_-1_L``),
which needs quoting in SQL.  Typed tables use snake names instead: the header
name lower-cased with ``-`` written as ``m``.
"""

from __future__ import annotations

# The six modelled features, in feature-vector order, and the class column,
# exactly as the header file names them.
FEATURES = (
    "PredCN_central_2",
    "PredSS_r1_4",
    "PSSM_r1_3_T",
    "AA_freq_central_M",
    "PSSM_r2_-1_L",
    "PSSM_r1_-2_R",
)
CLASS = "class"
CATEGORICAL = "PredSS_r1_4"


def column_name(header_name: str) -> str:
    """Snake name of a header column: lower case, ``-`` written as ``m``."""
    return header_name.lower().replace("-", "m")


FEATURE_COLUMNS = tuple(column_name(n) for n in FEATURES)
CATEGORICAL_COLUMN = column_name(CATEGORICAL)
CLASS_COLUMN = column_name(CLASS)
# Column types of the narrow table, by snake name.
NARROW_TYPES = {
    "predcn_central_2": "int",
    "predss_r1_4": "string",
    "pssm_r1_3_t": "int",
    "aa_freq_central_m": "double",
    "pssm_r2_m1_l": "int",
    "pssm_r1_m2_r": "int",
    "class": "int",
}
NARROW_COLUMNS = tuple(NARROW_TYPES)
