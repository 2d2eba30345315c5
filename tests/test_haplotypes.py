"""Comparison by sequence, against a search of all choices over whole contigs."""

from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from variantframe.operators import haplotypes as H
from variantframe.operators.sweep import in_ranges, running


def sequence(genome, variants):
    """The genome with (start, end, bases) put in, or None if they don't fit together."""
    out, done, inserted = "", 0, None
    for start, end, bases in sorted(variants):
        if start < done or start == end == inserted:
            return None
        out, done, inserted = out + genome[done:start] + bases, end, start if start == end else None
    return out + genome[done:]


def choices(genome, variants):
    """Every fitting choice of variants: the two sequences, and which copies each variant changes."""
    for copies in product(*[((), (0, 1)) if v["copies"] == 2 else ((), (0,), (1,)) for v in variants]):
        pair = tuple(sequence(genome, [(v["start"], v["end"], v["bases"]) for v, c in zip(variants, copies) if k in c])
                     for k in (0, 1))
        if None not in pair:
            yield pair, copies


def best_by_definition(genome, truth, calls):
    """(variants, truth variants, truth SNPs, call SNPs) of the best pair of choices."""
    def irreducible(side):
        found = {}
        for pair, copies in choices(genome, side):
            found.setdefault(pair, []).append(copies)
        for pair, group in found.items():
            yield pair, [c for c in group if not any(
                d != c and all(not b or a == b for a, b in zip(c, d)) for d in group)]

    ours, theirs = dict(irreducible(truth)), dict(irreducible(calls))

    def snps(side, choice):
        return sum(v["type"] == "SNP" for v, c in zip(side, choice) if c)

    return max((sum(map(bool, a)) + sum(map(bool, b)), sum(map(bool, a)), snps(truth, a), snps(calls, b))
               for pair in ours.keys() & theirs.keys() for a in ours[pair] for b in theirs[pair])


@st.composite
def cases(draw):
    genome = draw(st.text("AC", min_size=8, max_size=18))
    variants = []
    for is_call in (False, True):
        for _ in range(draw(st.integers(0, 4))):
            start = draw(st.integers(0, len(genome) - 1))
            end = draw(st.integers(start, min(start + 2, len(genome))))
            bases = draw(st.text("AC", min_size=int(start == end), max_size=2))
            if bases != genome[start:end]:
                variants.append({"start": start, "end": end, "bases": bases, "copies": draw(st.sampled_from([1, 1, 2])),
                                 "type": "SNP" if len(bases) == end - start else "INDEL", "is_call": is_call})
    return genome, sorted(variants, key=lambda v: (v["start"], v["end"]))


@settings(max_examples=400, deadline=None)
@given(cases())
def test_most_variants_are_accepted(case):
    genome, variants = case
    labels = H._piece_labels(variants, genome, 0) if variants else []
    accepted = [v for v, (yes, _) in zip(variants, labels) if yes]
    truth = [v for v in accepted if not v["is_call"]]
    score = (len(accepted), len(truth), sum(v["type"] == "SNP" for v in truth),
             sum(v["type"] == "SNP" and v["is_call"] for v in accepted))
    assert score == best_by_definition(genome, *[[v for v in variants if v["is_call"] == c] for c in (False, True)])


GENOME = "TTGACCATGCAACGTTAGCCGATACGGATTACAGCATCGGA" * 40  # made up


def test_spellings_of_one_change(spark):
    tiles = spark.createDataFrame([("chr1", 0, GENOME)], "contig string, tile long, seq string")

    def table(rows):
        return spark.createDataFrame([("s", "c", "chr1", *r) for r in rows],
                                     "sample_id string, caller string, chrom string, pos long, ref string, alt string, gt string")

    assert GENOME[4:6] == "CC" and GENOME[99] == "G"
    truth = table([(5, "CC", "GT", "0/1"), (100, "G", "A", "1/1"), (300, GENOME[299], "N", "0/1")])
    calls = table([(5, "C", "G", "0/1"), (6, "C", "T", "0/1"), (100, "G", "A", "0/1"), (500, GENOME[499], "N", "0/1")])
    labels = H.haplotype_labels(calls, truth, tiles)
    accepted = {(r.is_call, r.pos): r.accepted for r in labels.collect()}
    assert accepted == {(False, 5): True, (True, 5): True, (True, 6): True, (False, 100): False, (True, 100): False,
                        (False, 300): False, (True, 500): False}
    metrics = H.haplotype_metrics(labels).collect()
    assert [tuple(r) for r in metrics] == [("s", "c", "SNP", 1, 2, 2, 2, 1 / 3, 0.5, 0.4)]


def test_clusters_with_too_many_choices_match_by_allele(monkeypatch):
    monkeypatch.setattr(H, "MAX_CHOICES", 2)
    same = [H.Variant(1, 2, "G", 1, True), H.Variant(3, 4, "G", 1, True)]
    other = [H.Variant(1, 2, "G", 1, True), H.Variant(3, 4, "T", 1, True)]
    assert H.matched(same, other, "AAAAAA", 0) == ([True, False], [True, False], False)


def test_running_totals_cross_ranges(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "hot").otherwise("cold").alias("g"), "id",
                                    ((F.col("id") * 37) % 101).alias("x"))
    found = running(in_ranges(rows, ["g"], ["id"], 7), ["g"], ["id"],
                    {"total": ("sum", F.col("x")), "most": ("max", F.col("x"))}).collect()
    assert len({r._range for r in found if r.g == "hot"}) > 1
    values = [i * 37 % 101 for i in range(1000)]
    for r in found:
        before = values[0 if r.g == "hot" else 900:r.id]
        assert (r.total, r.most) == ((sum(before), max(before)) if before else (None, None))
