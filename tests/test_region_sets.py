"""Region sets and coverage against a count of every base."""

import random
import re

from variantframe.operators.regions import combine_regions, target_coverage

INTERVALS = "chrom string, start long, end long"


def stretches(bases):
    """(start, end) of the longest runs of consecutive numbers."""
    return sorted((b, next(e for e in range(b, b + 1000) if e not in bases)) for b in bases if b - 1 not in bases)


def test_operations_equal_sets_of_bases(spark):
    rng = random.Random(5)
    sides = [[(c, a, a + rng.choice([0, 1, 3, 10, 10, 25])) for c in ("chr1", "1", "chr2")
              for a in rng.choices(range(0, 400, 5), k=12)] for _ in "ab"]
    sides[1] += sides[0][:2] * 2  # the same intervals on both sides, and repeated ones
    found = combine_regions(*[spark.createDataFrame(rows, INTERVALS) for rows in sides]).collect()
    a, b = [{c: {x for chrom, s, e in rows if chrom == c for x in range(s, e)} for c in ("chr1", "1", "chr2")} for rows in sides]
    expected = [(name, c, *s) for c in a for name, bases in (
        ("union", a[c] | b[c]), ("intersection", a[c] & b[c]), ("only_a", a[c] - b[c]), ("only_b", b[c] - a[c]))
        for s in stretches(bases)]
    assert sorted((r.operation, r.chrom, r.start, r.end) for r in found) == sorted(expected)


def test_touching_intervals_are_one_stretch(spark):
    a = spark.createDataFrame([("c", 0, 10), ("c", 10, 20)], INTERVALS)
    b = spark.createDataFrame([("c", 15, 30)], INTERVALS)
    assert sorted(map(tuple, combine_regions(a, b).collect())) == [
        ("intersection", "c", 15, 20), ("only_a", "c", 0, 15), ("only_b", "c", 20, 30), ("union", "c", 0, 30)]
    assert combine_regions(a.where("false"), b.where("false")).count() == 0


def test_coverage_equals_a_count_of_every_base(spark):
    rng = random.Random(6)
    cigars = ["20M", "5S10M2D8M", "4M3I6M", "3=2X10N5M2H", "10M1P4M"]
    reads = [(f"s{i % 2}.sam", rng.choice([0, 16, 0, 0, 4, 256, 1024, 2048]), rng.choice(["c1", "c1", "c2"]),
              rng.randint(1, 60), rng.choice([0, 1, 60, 60]), rng.choice(cigars)) for i in range(400)]
    targets = [(1, "c1", 0, 30), (2, "c1", 25, 80), (3, "c1", 25, 80), (4, "c2", 40, 41), (5, "c2", 7, 7), (6, "c3", 0, 9)]
    depth = {}
    for name, flag, contig, pos, mapq, cigar in reads:
        at = pos - 1
        for n, op in re.findall(r"(\d+)([A-Z=])", cigar):
            if op in "M=X" and flag in (0, 16) and mapq:
                for base in range(at, at + int(n)):
                    depth[name[:2], contig, base] = depth.get((name[:2], contig, base), 0) + 1
            at += int(n) if op in "MDN=X" else 0
    table = spark.createDataFrame(reads, "file_name string, flag int, rname string, pos long, mapq int, cigar string")
    lines = spark.createDataFrame([("s0.sam",), ("s1.sam",), ("s2.sam",)], "file_name string")
    found = target_coverage(table, lines, spark.createDataFrame(targets, "line_no long, " + INTERVALS)).collect()
    assert len(found) == 3 * len(targets)
    for r in found:
        depths = [depth.get((r.sample, r.chrom, b), 0) for b in range(r.start, r.end)]
        expected = [sum(depths), sum(d >= 1 for d in depths), sum(d >= 20 for d in depths)]
        assert [r.mean_depth, r.share_1, r.share_20] == [x / len(depths) if depths else None for x in expected]
