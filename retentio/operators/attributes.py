"""Fixed 0/1 encodings of a student-term's attributes, with stated NULL rules.

Levels are fixed, not learned from the data, so the encoding is the same for
every batch. A NULL college or ethnicity gives all zeros, including "other";
the athletic flag is 0 only for ``no``, so NULL gives 1; missing age is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.indicators import new_student_flag

# Home colleges with their own indicator; HW is the omitted reference level.
COLLEGES = ["DA", "HW", "KK", "MX", "OH", "TR", "WR"]
COLLEGE_INDICATORS = ["DA", "KK", "MX", "OH", "TR", "WR"]
# Ethnicities with their own indicator; Hispanic is the omitted reference level.
ETHNICITIES = ["black", "hispanic", "white", "asian"]
ETHNICITY_INDICATORS = ["black", "asian", "white"]
CERTIFICATE_DEGREES = ["ac", "bc"]
TERMINAL_DEGREES = ["aas", "ags"]

ATTRIBUTE_COLUMNS = [
    "new_student", "hc_da", "hc_kk", "hc_mx", "hc_oh", "hc_tr", "hc_wr", "hc_other",
    "gender_male", "gender_unknown", "age", "eth_black", "eth_asian", "eth_white",
    "eth_other", "star_status", "deg_cert", "deg_terminal", "ft", "athletic",
]


def _flag(cond: F.Column) -> F.Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def attribute_exprs() -> dict[str, F.Column]:
    """Attribute indicator expressions over canonical student-term rows."""
    hc = F.col("home_college")
    eth = F.col("ethnicity")
    exprs = {"new_student": new_student_flag()}
    for college in COLLEGE_INDICATORS:
        exprs[f"hc_{college.lower()}"] = _flag(hc == college)
    exprs["hc_other"] = _flag(~hc.isin(COLLEGES))
    exprs["gender_male"] = _flag(F.col("gender") == "male")
    exprs["gender_unknown"] = _flag(F.col("gender") == "(blank)")
    exprs["age"] = F.coalesce(F.col("age_at_census"), F.lit(0)).cast("int")
    for e in ETHNICITY_INDICATORS:
        exprs[f"eth_{e}"] = _flag(eth == e)
    exprs["eth_other"] = _flag(~eth.isin(ETHNICITIES))
    exprs["star_status"] = _flag(F.col("star_eligibility") == "str")
    exprs["deg_cert"] = _flag(F.col("declared_degree").isin(CERTIFICATE_DEGREES))
    exprs["deg_terminal"] = _flag(F.col("declared_degree").isin(TERMINAL_DEGREES))
    exprs["ft"] = _flag(F.col("full_or_part_time") == "full-time")
    exprs["athletic"] = F.when(F.col("athletic_indicator") == "no", 0).otherwise(1).cast("int")
    return exprs


def student_attribute_flags(clean: DataFrame) -> DataFrame:
    """One row per clean student-term with its attribute indicators."""
    exprs = attribute_exprs()
    return clean.select("student_id", "term_order", "home_college",
                        *[exprs[c].alias(c) for c in ATTRIBUTE_COLUMNS])
