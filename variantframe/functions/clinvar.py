"""ClinVar significance abbreviations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ClinVar terms and their abbreviations, applied case-insensitively in this
# order (longer terms that contain shorter ones come first).
CLINVAR_ABBREVIATIONS = [
    ("Conflicting_interpretations_of_pathogenicity", "CONF"),
    ("Conflicting_classifications_of_pathogenicity", "CONF"),
    ("Established_risk_allele", "ERA"),
    ("no_classification_for_the_single_variant", "NCFSV"),
    ("no_classifications_from_unflagged_records", "NCFUR"),
    ("risk_factor", "RISK"),
    ("Affects", "AFF"),
    ("_low_penetrance", "LOWPEN"),
    ("association_not_found", "NOASSO"),
    ("association", "ASSO"),
    ("drug_response", "DRUG"),
    ("Likely_benign", "LB"),
    ("Benign", "BEN"),
    ("other", "OTH"),
    ("protective", "PROT"),
    ("confers_sensitivity", "CONFER"),
    ("Likely_pathogenic", "LP"),
    ("Pathogenic", "PAT"),
    ("not_provided", "NOPRO"),
    ("Uncertain_risk_allele", "URA"),
    ("Uncertain_significance", "VUS"),
]


def abbreviate(c: Column) -> Column:
    for term, short in CLINVAR_ABBREVIATIONS:
        c = F.regexp_replace(c, "(?i)" + term, short)
    return c


def clinvar_label(clnsig: Column, clnsigconf: Column) -> Column:
    """Abbreviated significance, with the conflict detail appended for CONF.

    Null significance gives null; a null conflict text adds nothing.
    """
    detail = F.replace(F.replace(abbreviate(clnsigconf), F.lit("&"), F.lit("; ")),
                       F.lit(","), F.lit(", "))
    # An array of one, so that the replacements run once for all uses of their result.
    return F.get(F.transform(F.array(abbreviate(clnsig)), lambda s: F.when(
        s.contains("CONF"), F.concat(s, F.coalesce(F.concat(F.lit("; "), detail), F.lit("")))).otherwise(s)), 0)
