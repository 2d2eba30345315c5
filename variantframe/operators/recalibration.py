"""Base-quality recalibration: an empirical quality table and its application.

Sequencers report a Phred quality per base; recalibration measures how often
bases of each (read group, reported quality, machine cycle) actually disagree
with the reference, away from known variant sites, and replaces the reported
value by the observed one.

Plan shape:

* The genome is held as tiles (``sources.genome``).  Known sites are folded
  into the tiles once (``mask_known_sites``): each known position becomes
  ``*`` so that its bases are skipped without a base-level join.
* Each read fetches the reference stretch it aligns to with one equi-join
  on (contig, tile) against tiles that overlap their successor by 2 kb
  (longer spans take the general path), then walks its CIGAR
  inside the row and emits one row per aligned base.  The table is a
  ``groupBy`` whose partial aggregation collapses those rows map-side to at
  most one row per (read group, quality, cycle) per task, so the shuffle is
  tiny whatever the coverage or skew.
* Applying the table needs one array per read group (cycles x qualities,
  bounded by the read length, not by the data).  The arrays are broadcast
  when the table's row count is below the broadcast bound, and every read's
  qualities are rewritten in one expression -- no explode of the reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize
from variantframe.operators.joins import MAX_BROADCAST_ROWS
from variantframe.operators.reads import (DUPLICATE, REVERSE, SECOND, SECONDARY, SUPPLEMENTARY,
                                          UNMAPPED, has, reference_length)
from variantframe.sources.genome import DEFAULT_TILE, SHORT_SPAN, fetch_any, overlapping_tiles

QC_FAIL = 512
MAX_QUALITY = 93
MASK = "*"

TABLE_COLUMNS = ["read_group", "reported_quality", "cycle", "observations", "mismatches",
                 "empirical_quality"]


def mask_known_sites(tiles: DataFrame, known_sites: DataFrame, width: int = DEFAULT_TILE) -> DataFrame:
    """Tiles with every known-site base replaced by ``*``.

    ``known_sites`` has ``chrom``, 1-based ``pos`` and optionally ``ref``
    (a site covers ``length(ref)`` bases; one base without it).  The text is
    rebuilt in one pass over the sorted site offsets of each tile.
    """
    span = F.greatest(F.coalesce(F.length("ref"), F.lit(1)), F.lit(1)) if "ref" in known_sites.columns \
        else F.lit(1)
    bases = known_sites.select(F.col("chrom").alias("contig"),
                               F.explode(F.sequence(F.col("pos"), F.col("pos") + span - 1)).alias("p"))
    per_tile = (bases.select("contig", F.floor((F.col("p") - 1) / width).cast("bigint").alias("tile"),
                             ((F.col("p") - 1) % width + 1).cast("int").alias("o"))
                .groupBy("contig", "tile").agg(F.array_sort(F.collect_set("o")).alias("_offs")))
    t = tiles.join(per_tile, ["contig", "tile"], "left")
    offs = F.col("_offs")

    def piece(o, j):
        prev = F.coalesce(F.get(offs, j - 1), F.lit(0))
        return F.concat(F.substring("seq", prev + 1, o - prev - 1), F.lit(MASK))

    tail = F.substring("seq", F.coalesce(F.try_element_at(offs, F.lit(-1)), F.lit(0)) + 1, 1 << 30)
    masked = F.concat(F.array_join(F.transform(offs, piece), ""), tail)
    return t.select("contig", "tile", F.when(offs.isNull() | (F.size(offs) == 0), F.col("seq"))
                    .otherwise(masked).alias("seq"))


def _cigar_ops(cigar: Column) -> Column:
    ops = F.regexp_extract_all(cigar, F.lit(r"(\d+[MIDNSHP=X])"), 1)
    return F.transform(ops, lambda o: F.struct(
        F.regexp_extract(o, r"(\d+)", 1).cast("int").alias("n"),
        F.substring(o, -1, 1).alias("t")))


def reference_offsets(cigar: Column) -> Column:
    """0-based reference offset of every read base (null for inserted or clipped bases)."""
    ops = _cigar_ops(cigar)
    consumes_ref = F.transform(ops, lambda o: F.when(o["t"].isin("M", "D", "N", "=", "X"), o["n"]).otherwise(0))

    def per_op(o, i):
        start = F.aggregate(F.slice(consumes_ref, 1, i), F.lit(0), lambda a, x: a + x)
        return (F.when(o["t"].isin("M", "=", "X"), F.sequence(start, start + o["n"] - 1))
                .when(o["t"].isin("I", "S"), F.array_repeat(F.lit(None).cast("int"), o["n"]))
                .otherwise(F.array().cast("array<int>")))

    return F.flatten(F.transform(ops, per_op))


def machine_cycle(i: Column, length: Column, flag: Column) -> Column:
    """Cycle of 0-based read base ``i``: counted from the 5' end, negative for mate 2."""
    c = F.when(has(flag, REVERSE), length - i).otherwise(i + 1)
    return F.when(has(flag, SECOND), -c).otherwise(c)


def usable_for_recalibration(reads: DataFrame) -> DataFrame:
    flag = F.col("flag")
    return reads.where(~has(flag, UNMAPPED) & ~has(flag, SECONDARY) & ~has(flag, SUPPLEMENTARY)
                       & ~has(flag, DUPLICATE) & ~has(flag, QC_FAIL) & (F.col("mapq") > 0)
                       & (F.col("cigar") != "*") & (F.col("seq") != "*") & (F.col("qual") != "*")
                       & (F.length("seq") == F.length("qual")))


# Pseudo-observations a level's estimate carries into the level below it: a
# (quality) row starts from its reported error rate, a (quality, cycle) row
# from its quality row, so sparsely observed rows stay near their parent.
PRIOR_WEIGHT = 100


def phred(rate: Column) -> Column:
    """Integer Phred value of an error rate, between 1 and 93."""
    return F.least(F.greatest(F.round(-10 * F.log10(rate)), F.lit(1)), F.lit(MAX_QUALITY)).cast("int")


def _smoothed_rate(mismatches: Column, observations: Column, prior_rate: Column, weight: int) -> Column:
    return (mismatches + F.lit(weight) * prior_rate) / (observations + F.lit(weight))


def recalibration_table(reads: DataFrame, tiles: DataFrame, width: int = DEFAULT_TILE,
                        prior_weight: int = PRIOR_WEIGHT) -> DataFrame:
    """Observations, mismatches and empirical quality per (read group, quality, cycle).

    ``reads`` are SAM rows (``sources.sam``); duplicates, secondary,
    supplementary, QC-failed, unmapped and mapq-0 reads are skipped, as are
    bases on ``N`` or masked (known-site) reference positions and ``N`` read
    bases.  Pass tiles through :func:`mask_known_sites` to exclude known
    variant sites.  Each row's empirical quality is its mismatch rate
    shrunk toward its quality row's rate by ``prior_weight``
    pseudo-observations.
    """
    r = usable_for_recalibration(reads).select(
        "file_name", "line_no", "rname", "pos", "flag", "cigar", "seq", "qual",
        F.coalesce("read_group", F.lit("")).alias("read_group"),
        reference_length(F.col("cigar")).alias("_rl"))
    # Reads spanning at most `overlap` reference bases (nearly all) take their
    # stretch from one extended tile in a single join; longer spans go
    # through the general tile fetch.
    ext = overlapping_tiles(tiles, min(SHORT_SPAN, width), width)
    r = fetch_any(r, tiles, ext, F.col("rname"), F.col("pos"), F.col("_rl"), width, out="_ref")
    r = r.where(F.col("_ref").isNotNull()).withColumn("_off", reference_offsets(F.col("cigar")))
    r = r.withColumns({"_refs": F.split("_ref", ""), "_reads": F.split(F.upper("seq"), ""),
                       "_quals": F.split("qual", "")})
    n = F.length("seq")

    def base(i):
        o = F.get(F.col("_off"), i)
        refb = F.get("_refs", o)
        readb = F.get("_reads", i)
        return F.struct(
            (F.ascii(F.get("_quals", i)) - 33).alias("q"),
            machine_cycle(i, n, F.col("flag")).cast("int").alias("c"),
            (readb != refb).alias("mm"),
            (o.isNotNull() & (readb != "N") & ~refb.isin("N", MASK)).alias("ok"))

    bases = F.filter(F.transform(F.sequence(F.lit(0), n - 1), base), lambda b: b["ok"])
    e = (r.where(F.size("_off") == n)
         .select("read_group", F.explode(bases).alias("b")))
    fine = (e.groupBy("read_group", F.col("b.q").alias("reported_quality"), F.col("b.c").alias("cycle"))
            .agg(F.count(F.lit(1)).alias("observations"), F.count_if("b.mm").alias("mismatches")))
    fine = materialize(fine)
    coarse = quality_table(fine, prior_weight).select(
        "read_group", "reported_quality", F.col("_rate").alias("_qrate"))
    rate = _smoothed_rate(F.col("mismatches"), F.col("observations"), F.col("_qrate"), prior_weight)
    return (fine.join(coarse, ["read_group", "reported_quality"])
            .select(*TABLE_COLUMNS[:-1], phred(rate).alias("empirical_quality")))


def quality_table(table: DataFrame, prior_weight: int = PRIOR_WEIGHT) -> DataFrame:
    """The table rolled up over cycles: one row per (read group, reported quality).

    The empirical quality starts from the reported error rate with
    ``prior_weight`` pseudo-observations.
    """
    t = table.groupBy("read_group", "reported_quality").agg(
        F.sum("observations").alias("observations"), F.sum("mismatches").alias("mismatches"))
    reported = F.pow(F.lit(10.0), -F.col("reported_quality") / 10.0)
    t = t.withColumn("_rate", _smoothed_rate(F.col("mismatches"), F.col("observations"), reported, prior_weight))
    return t.withColumn("empirical_quality", phred(F.col("_rate")))


def _cycle_index(cycle: Column) -> Column:
    """Index of a cycle in its read group's array, which holds the cycles of both mates in turn."""
    return (2 * F.abs(cycle) - F.when(cycle < 0, 1).otherwise(2)).cast("int")


def _by_quality() -> Column:
    """Aggregate to the lowest reported quality and the empirical ones from there on, null where none is known."""
    known = F.collect_list(F.struct("reported_quality", "empirical_quality"))
    low, high = F.min("reported_quality"), F.max("reported_quality")
    return F.struct(low.alias("low"), F.transform(F.sequence(low, high), lambda q: F.get(
        F.filter(known, lambda k: k["reported_quality"] == q), 0)["empirical_quality"]).alias("values"))


def _look_up(qualities: Column, reported: Column) -> Column:
    return F.get(qualities["values"], reported - qualities["low"])


def _arrays(table: DataFrame) -> DataFrame:
    """One row per read group: empirical qualities by cycle and reported quality, and by the latter alone.

    Every base looks one up, so they are found by index: a map would be
    searched from its start each time.
    """
    cycles = table.groupBy("read_group", _cycle_index(F.col("cycle")).alias("_at")).agg(_by_quality().alias("_known"))
    every = cycles.groupBy("read_group").agg(F.max("_at").alias("_last")).select(
        "read_group", F.explode(F.sequence(F.lit(0), "_last")).alias("_at"))
    fine = every.join(cycles, ["read_group", "_at"], "left").groupBy("read_group").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_at", "_known"))), lambda c: c["_known"]).alias("_by_cycle"))
    coarse = quality_table(table).groupBy("read_group").agg(_by_quality().alias("_by_quality"))
    return fine.join(coarse, "read_group")


def apply_recalibration(reads: DataFrame, table: DataFrame, keep_original: bool = True) -> DataFrame:
    """Replace each base quality by the empirical one for its read group, quality and cycle.

    A (quality, cycle) the table lacks falls back to the read group's
    quality-level value, then to the reported value.  Reads without a
    quality string or read group in the table are unchanged.  With
    ``keep_original`` the reported qualities are kept in ``original_qual``.
    """
    table = materialize(table)
    arrays = _arrays(table).withColumnRenamed("read_group", "_rg")
    # The arrays hold about one entry per table row; broadcast them only when
    # the table itself is small, else join on the read group (adaptive
    # execution splits a read group that holds most reads).
    if table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        arrays = F.broadcast(arrays)
    r = reads.join(arrays, F.coalesce(F.col("read_group"), F.lit("")) == F.col("_rg"), "left")
    r = r.withColumn("_quals", F.split("qual", ""))
    n = F.length("qual")

    def new_q(i):
        q = F.ascii(F.get("_quals", i)) - 33
        cycle = F.get("_by_cycle", _cycle_index(machine_cycle(i, n, F.col("flag"))))
        v = F.coalesce(_look_up(cycle, q), _look_up(F.col("_by_quality"), q), q)
        return F.chr(v + 33)

    recal = F.array_join(F.transform(F.sequence(F.lit(0), n - 1), new_q), "")
    out = r.withColumn("original_qual", F.col("qual")).withColumn(
        "qual", F.when((F.col("qual") != "*") & (n > 0) & F.col("_rg").isNotNull(), recal)
        .otherwise(F.col("qual")))
    out = out.drop("_rg", "_by_cycle", "_by_quality", "_quals")
    return out if keep_original else out.drop("original_qual")
