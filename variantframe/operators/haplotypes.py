"""Comparison of calls with a truth set by the sequences that they produce.

One change can be written in several ways: two neighbouring substitutions or
one of two bases, a deletion and an insertion or a complex replacement.  Both
call sets are therefore applied to the genome, and as many variants as
possible are accepted on both sides so that the two copies of the contig read
the same.

Only variants near each other can interact.  Spark cuts each contig where a
long enough stretch without variants does not repeat itself; each piece is one
row with its variants and genome bases, and is solved inside a task.  There it
is cut again, exactly: behind variants that change the length by up to ``d``
bases in all, both sides are in step again after a stretch that no shift by
``d`` or less maps to itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.operators.concordance import VARIANT
from variantframe.operators.normalize import allele_class, shared_start, snp_or_indel
from variantframe.operators.sweep import in_ranges, running
from variantframe.sources.genome import DEFAULT_TILE, SHORT_SPAN, fetch_any, overlapping_tiles

CALL_SET = ["sample_id", "caller", "chrom"]
#: Bases without variants that may separate two pieces, and how many of them must not come again.
APART, MARKER = 32, 16
#: Choices per side and cluster up to which all are compared; larger clusters are matched by allele.
MAX_CHOICES = 60_000


class Variant(NamedTuple):
    """A replacement of the bases [start, end) on one copy (``copies`` 1) or both."""

    start: int
    end: int
    bases: str
    copies: int
    snp: bool


def haplotypes(variants: list[Variant], bases: str, low: int) -> dict[tuple[str, str], list[tuple[int, ...]]] | None:
    """Both copies' sequences under every choice of variants that fit together, with the choices that give them.

    A choice has a number for each variant: 0 if left out, else 1 and 2 for the
    copies it changes, 3 for both.  None if there are more than ``MAX_CHOICES``.
    """
    # Sequence so far, end of the last replacement and point of the last insertion, for each copy.
    states = [((), ("", low, -1), ("", low, -1))]
    for v in variants:
        def changed(copy, v=v):
            text, done, inserted = copy
            if v.start < done or v.start == v.end == inserted:
                return None
            return text + bases[done - low:v.start - low] + v.bases, v.end, v.start if v.start == v.end else -1

        grown = []
        for choice, one, two in states:
            grown.append(((*choice, 0), one, two))
            new_one, new_two = changed(one), changed(two)
            if v.copies == 2:
                if new_one and new_two:
                    grown.append(((*choice, 3), new_one, new_two))
                continue
            if new_one:
                grown.append(((*choice, 1), new_one, two))
            if new_two:
                grown.append(((*choice, 2), one, new_two))
        if len(grown) > MAX_CHOICES:
            return None
        states = grown
    found: dict[tuple[str, str], list[tuple[int, ...]]] = {}
    for choice, one, two in states:
        found.setdefault(tuple(text + bases[done - low:] for text, done, _ in (one, two)), []).append(choice)
    return found


def best_choice(choices: list[tuple[int, ...]], variants: list[Variant]) -> tuple[int, int, tuple[int, ...]]:
    """(variants, SNPs, choice) of the largest choice in which no variants merely undo each other.

    ``choices`` all give the same sequences; variants undo each other if a choice without them does too.
    """
    def size(choice):
        return sum(map(bool, choice)), sum(v.snp for v, c in zip(variants, choice) if c)

    for choice in sorted(choices, key=size, reverse=True):
        if not any(other != choice and all(o in (0, c) for o, c in zip(other, choice)) for other in choices):
            return *size(choice), choice
    raise AssertionError("the smallest choice contains no other")


def matched(truth: list[Variant], calls: list[Variant], bases: str, low: int) -> tuple[list[bool], list[bool], bool]:
    """Which variants of each side are accepted in one cluster, and whether sequences were compared."""
    if len(truth) and len(calls):
        ours, theirs = haplotypes(truth, bases, low), haplotypes(calls, bases, low)
        if ours is None or theirs is None:
            return [v in calls for v in truth], [v in truth for v in calls], False
        best = None
        for pair in ours.keys() & theirs.keys():
            n_truth, truth_snps, truth_choice = best_choice(ours[pair], truth)
            n_calls, call_snps, call_choice = best_choice(theirs[pair], calls)
            rank = (n_truth + n_calls, n_truth, truth_snps, call_snps, truth_choice, call_choice)
            best = max(best or rank, rank)
        return [*map(bool, best[4])], [*map(bool, best[5])], True
    return [False] * len(truth), [False] * len(calls), True


def clusters(variants: list[Variant], bases: str, low: int) -> Iterator[tuple[int, int]]:
    """Borders of the parts of sorted ``variants`` that can't interact with each other."""
    first, end, shift = 0, 0, 0
    for i, v in enumerate(variants):
        if i > first and v.start >= end:
            gap = bases[end - low:v.start - low]
            if shift == 0 or len(gap) > shift and not any(
                    gap.startswith(gap[d:]) for d in range(1, shift + 1)):
                yield first, i
                first, shift = i, 0
        end = max(end, v.end)
        shift += abs(len(v.bases) - (v.end - v.start))
    yield first, len(variants)


def _piece_labels(variants: list[dict], bases: str, low: int) -> list[tuple[bool, bool]]:
    """(accepted, compared by sequence) for each variant of a piece, which come sorted."""
    known = [Variant(v["start"], v["end"], v["bases"], v["copies"], v["type"] == "SNP") for v in variants]
    labels: list[tuple[bool, bool]] = [(False, True)] * len(known)
    for a, b in clusters(known, bases, low):
        sides = [[i for i in range(a, b) if variants[i]["is_call"] == side] for side in (False, True)]
        start, end = min(v.start for v in known[a:b]), max(v.end for v in known[a:b])
        truth, calls, whole = matched(*[[known[i] for i in side] for side in sides],
                                      bases[start - low:end - low], start)
        for i, accepted in zip(sides[0] + sides[1], truth + calls):
            labels[i] = accepted, whole
    return labels


def haplotype_labels(calls: DataFrame, truth: DataFrame, tiles: DataFrame, width: int = DEFAULT_TILE) -> DataFrame:
    """Every truth variant and call with ``accepted``: whether it is part of the sequences that both sides share.

    ``calls`` and ``truth`` have sample_id, caller, chrom, pos, ref, alt and an
    unphased gt, each variant once; ``concordance.compared`` gives both.  A
    genotype with one 1 changes either copy.  Of all choices that give the same
    two sequences, the one with most variants counts, then most truth variants,
    truth SNPs and call SNPs; variants that merely undo each other are never
    accepted.  ``by_sequence`` is false in clusters with too many choices,
    where a variant is accepted if the other side has the same allele and
    genotype.  Variants on contigs without sequence are not accepted.
    """
    both = truth.withColumn("is_call", F.lit(False)).unionByName(calls.select(truth.columns).withColumn("is_call", F.lit(True)))
    shared = shared_start(F.upper("ref"), F.upper("alt"))
    rows = both.select(
        *CALL_SET, *VARIANT[1:], "gt", "is_call",
        snp_or_indel(allele_class(F.col("ref"), F.col("alt")), F.col("ref"), F.col("alt")).alias("type"),
        F.when(F.regexp_count("gt", F.lit("1")) > 1, 2).otherwise(1).alias("copies"), shared.alias("shared"))
    rows = rows.select("*", (F.col("pos") + F.col("shared")).alias("start"),
                       (F.col("pos") + F.length("ref")).alias("end"),
                       F.expr("substring(upper(alt), shared + 1)").alias("bases")).drop("shared")
    order = ["start", "end", "ref", "alt", "gt", "is_call"]
    ranged = in_ranges(rows, CALL_SET, order)

    change = F.abs(F.length("alt") - F.length("ref"))
    swept = running(ranged, CALL_SET, order, {"_end": ("max", F.col("end")),
                                              "_reach": ("max", F.col("end") + APART + 4 * change)})
    ext = materialize(overlapping_tiles(tiles, min(SHORT_SPAN, width), width))
    far = F.col("start") > F.col("_reach")
    gap = F.when(far, F.least(F.col("start") - F.col("_end"), F.lit(200))).otherwise(0)
    swept = fetch_any(swept, tiles, ext, F.col("chrom"), F.col("_end"), F.coalesce(gap, F.lit(0)), width, "_gap")
    repeats = F.expr(f"locate(substring(_gap, 1, {MARKER}), _gap, 2) > 0")
    cut = F.when(F.col("_end").isNull() | far & F.coalesce(~repeats, F.lit(False)), 1).otherwise(0)
    cuts = materialize(swept.withColumn("_cut", cut).drop("_end", "_reach", "_gap"))
    numbered = running(cuts, CALL_SET, order, {"_before": ("sum", F.col("_cut"))})
    variant = F.struct(*order, "pos", "bases", "copies", "type")
    pieces = (numbered.withColumn("piece", F.coalesce("_before", F.lit(0)) + F.col("_cut"))
              .groupBy(*CALL_SET, "piece").agg(F.min("start").alias("low"), F.max("end").alias("high"),
                                               F.array_sort(F.collect_list(variant)).alias("variants")))
    pieces = fetch_any(pieces, tiles, ext, F.col("chrom"), F.col("low"),
                       F.greatest(F.col("high") - F.col("low"), F.lit(1)), width, "genome")

    @F.pandas_udf("array<struct<accepted: boolean, by_sequence: boolean>>")
    def label(variants: pd.Series, genome: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([[{"accepted": a, "by_sequence": s} for a, s in _piece_labels(v, g, int(at))]
                          if g is not None else [{"accepted": False, "by_sequence": False}] * len(v)
                          for v, g, at in zip(variants, genome, low)])

    labelled = pieces.select(*CALL_SET, F.explode(F.arrays_zip("variants", label("variants", "genome", "low").alias("label"))))
    return labelled.select(*CALL_SET, *[f"col.variants.{c}" for c in ("pos", "ref", "alt", "gt", "type", "is_call")],
                           "col.label.accepted", "col.label.by_sequence")


def haplotype_metrics(labels: DataFrame) -> DataFrame:
    """Recall, precision and F1 per sample, caller and type; null on a zero denominator.

    Accepted truth variants and accepted calls are counted apart, as one side may need more of them.
    """
    def count(is_call: bool, accepted: bool) -> Column:
        return F.count_if((F.col("is_call") == is_call) & (F.col("accepted") == accepted))

    counts = labels.groupBy("sample_id", "caller", "type").agg(
        count(False, True).alias("truth_tp"), count(False, False).alias("fn"),
        count(True, True).alias("call_tp"), count(True, False).alias("fp"))
    recall, precision = F.expr("try_divide(truth_tp, truth_tp + fn)"), F.expr("try_divide(call_tp, call_tp + fp)")
    return counts.withColumns({"recall": recall, "precision": precision}).withColumn(
        "f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
