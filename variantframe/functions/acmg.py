"""ACMG class and evidence codes from classifier evidence text."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from variantframe.functions.text import strip_ws

# The five ACMG tiers, most significant first.  The rank is the index.
ACMG_CLASSES = [
    "Pathogenic",
    "Likely pathogenic",
    "Uncertain significance",
    "Likely benign",
    "Benign",
]


def with_acmg_call(df, text_col: str, class_col: str = "acmg_classification",
                   evidence_col: str = "acmg_evidences"):
    """Add the class that a classifier text names and its evidence codes, or nulls.

    What follows ``InterVar:`` starts with one of ``ACMG_CLASSES`` and white
    space; then come criteria.  ``NAME=n`` counts as ``NAME`` unless n is 0, and
    ``NAME=[n, n, ..]`` as ``NAME<i>`` for every i-th n, from 1, that is not 0.
    """
    said = F.when(F.contains(text_col, F.lit("InterVar:")),
                  strip_ws(F.regexp_replace(text_col, "(?s)^.*?InterVar:", "")))
    named = F.coalesce(*(F.when(F.col("_said").rlike(rf"^{name}\s"), name) for name in ACMG_CLASSES))
    df = df.withColumn("_said", said).withColumn(class_col, named)
    criteria = F.split(F.substring("_said", F.length(class_col) + 2, 1 << 30), r"\s+(?=\w+=)")

    def codes(criterion: Column) -> Column:
        name = strip_ws(F.substring_index(criterion, "=", 1))
        value = F.regexp_extract(criterion, r"=(\[[^\]]*\]|\d+)", 1)
        numbers = F.split(F.translate(value, "[] ", ""), ",")
        number_of = F.transform(numbers, lambda n, i: F.when(
            ~n.isin("", "0"), F.when(value.startswith("["), F.concat(name, (i + 1).cast("string"))).otherwise(name)))
        return F.array_compact(number_of)

    found = F.array_join(F.flatten(F.transform(criteria, codes)), ", ")
    return (df.withColumn("_codes", found)
            .withColumn(evidence_col, F.when(F.col(class_col).isNotNull() & (F.col("_codes") != ""), F.col("_codes")))
            .drop("_said", "_codes"))


#: The combining rules of the 2015 ACMG/AMP guidelines: for each class, numbers of criteria of a strength that meet it.
COMBINING_RULES = {
    "Pathogenic": [{"PVS": 1, "PS": 1}, {"PVS": 1, "PM": 2}, {"PVS": 1, "PM": 1, "PP": 1}, {"PVS": 1, "PP": 2},
                   {"PS": 2}, {"PS": 1, "PM": 3}, {"PS": 1, "PM": 2, "PP": 2}, {"PS": 1, "PM": 1, "PP": 4}],
    "Likely pathogenic": [{"PVS": 1, "PM": 1}, {"PS": 1, "PM": 1}, {"PS": 1, "PP": 2}, {"PM": 3},
                          {"PM": 2, "PP": 2}, {"PM": 1, "PP": 4}],
    "Benign": [{"BA": 1}, {"BS": 2}],
    "Likely benign": [{"BS": 1, "BP": 1}, {"BP": 2}],
}


def _of(strength: str) -> Callable[[Column], Column]:
    return lambda code: code.rlike(rf"^{strength}\d*$")


def class_from_evidence(evidences: Column) -> Column:
    """The class that follows from evidence codes such as ``PVS1, PM2``.

    Uncertain significance if no rule is met, or rules of both sides.
    """
    codes = F.split(F.coalesce(evidences, F.lit("")), r"\s*,\s*")

    def met(rule: dict[str, int]) -> Column:
        enough = [F.size(F.filter(codes, _of(name))) >= n for name, n in rule.items()]
        return reduce(Column.__and__, enough)

    def first_class(*classes: str) -> Column:
        return F.coalesce(*[F.when(reduce(Column.__or__, map(met, COMBINING_RULES[name])), name) for name in classes])

    harmful, harmless = first_class("Pathogenic", "Likely pathogenic"), first_class("Benign", "Likely benign")
    return F.when(harmful.isNotNull() & harmless.isNotNull(), "Uncertain significance").otherwise(
        F.coalesce(harmful, harmless, F.lit("Uncertain significance")))


def acmg_rank(cls: Column) -> Column:
    """0 for Pathogenic .. 4 for Benign; null for anything else."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(ACMG_CLASSES))):
        expr = F.when(cls == name, F.lit(i)).otherwise(expr)
    return expr
