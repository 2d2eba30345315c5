"""Base-quality recalibration against a base-by-base Python count."""

import re

import pytest
from pyspark.sql import functions as F
from variantframe.operators import recalibration as Q
from variantframe.plans.prepare_reads import prepare_reads
from variantframe.sources.genome import genome_tiles


def test_reference_offsets(spark):
    df = spark.createDataFrame([("3S4M2I3M",), ("2M3D2M",), ("5H4M1N2M",)], "c string")
    got = [r.o for r in df.select(Q.reference_offsets(F.col("c")).alias("o")).collect()]
    assert got == [[None, None, None, 0, 1, 2, 3, None, None, 4, 5, 6], [0, 1, 5, 6], [0, 1, 2, 3, 5, 6]]


def q(*values):
    """Phred values as SAM quality text."""
    return "".join(chr(x + 33) for x in values)


def test_apply_uses_cycle_then_quality_then_reported(spark):
    table = spark.createDataFrame(
        [("rg1", 30, 1, 100, 10, 12), ("rg1", 30, 2, 100, 1, 25), ("rg1", 20, 1, 100, 1, 22)],
        "read_group string, reported_quality int, cycle int, observations long, mismatches long,"
        " empirical_quality int")
    reads = spark.createDataFrame(
        [("f", 1, 0, "rg1", q(30, 30, 30)), ("f", 2, 16, "rg1", q(30, 30, 20)),
         ("f", 3, 0, "rg2", q(30, 30)), ("f", 4, 0, None, "*")],
        "file_name string, line_no long, flag int, read_group string, qual string")
    got = {r.line_no: r.qual for r in Q.apply_recalibration(reads, table).collect()}
    # Cycle 3 is not in the table: the quality-level row (pooled 30s) is used.
    pooled = Q.phred(F.lit((11 + 100 * 10 ** -3.0) / (200 + 100)))
    p = spark.range(1).select(pooled.alias("p")).first().p
    assert got[1] == q(12, 25, p)
    # Reverse strand: base i has cycle len - i.
    assert got[2] == q(p, 25, 22)
    assert got[3] == q(30, 30)
    assert got[4] == "*"


def test_qualities_are_looked_up_by_index(spark):
    known = {(30, 1): 12, (2, 1): 3, (30, 4): 25, (41, -1): 38, (30, -3): 19}
    table = spark.createDataFrame(
        [("", quality, cycle, 10**9, 10**6, new) for (quality, cycle), new in known.items()],
        "read_group string, reported_quality int, cycle int, observations long, mismatches long, empirical_quality int")
    reads = spark.createDataFrame([("f", 1, 0, None, q(30, 30, 5, 30)), ("f", 2, 128, None, q(41, 2, 30)), ("f", 3, 0, None, q(2))],
                                  "file_name string, line_no long, flag int, read_group string, qual string")
    applied = Q.apply_recalibration(reads, table)
    # The table has one mismatch in a thousand for every quality, so 30 wherever a cycle is unknown.
    assert {r.line_no: r.qual for r in applied.collect()} == {1: q(12, 30, 5, 25), 2: q(38, 30, 19), 3: q(3)}
    # A map is searched from its start for every base.
    assert "map_from_entries" not in applied._jdf.queryExecution().optimizedPlan().toString()
