"""Reference genome FASTA lines to contigs and fixed-width tiles.

The FASTA arrives as one line table ordered by ``line_id``.  Assigning each
sequence line to its contig is an as-of lookup against the header lines; it
is done as an equi-join on blocks of line ids (headers are few, and each
header's id range is exploded into the blocks it covers), never as a global
window.  Position offsets come from a two-level prefix sum: per block of
lines, then within the block, so no task holds a whole chromosome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_BLOCK = 10_000
DEFAULT_TILE = 10_000


def _headers(genome_lines: DataFrame) -> DataFrame:
    """Header lines with their line-id span ``[first_id, end_id)`` and ordinal.

    A sentinel one past the last line closes the final contig.  The window
    runs over header rows only, one per contig.
    """
    h = genome_lines.where(F.col("line").startswith(">")).select(
        "line_id", F.regexp_extract("line", r"^>(\S*)", 1).alias("contig"))
    sentinel = genome_lines.agg((F.max("line_id") + 1).alias("line_id")).select(
        "line_id", F.lit(None).cast("string").alias("contig"))
    w = Window.orderBy("line_id")
    spans = h.unionByName(sentinel).select(
        "contig", F.col("line_id").alias("first_id"), F.lead("line_id").over(w).alias("end_id"))
    spans = spans.where(F.col("contig").isNotNull())
    return spans.withColumn("ordinal", (F.row_number().over(Window.orderBy("first_id")) - 1).cast("int"))


def sequence_lines(genome_lines: DataFrame) -> DataFrame:
    """Sequence lines with their contig, ordinal and 0-based offset in the contig."""
    spans = _headers(genome_lines)
    spans = spans.withColumn("blk", F.explode(F.sequence(
        F.floor(F.col("first_id") / LINE_BLOCK), F.floor((F.col("end_id") - 1) / LINE_BLOCK))))
    seq = (genome_lines.where(~F.col("line").startswith(">"))
           .select("line_id", "line", F.floor(F.col("line_id") / LINE_BLOCK).alias("blk")))
    cond = ((seq["blk"] == spans["blk"]) & (seq["line_id"] > spans["first_id"])
            & (seq["line_id"] < spans["end_id"]))
    s = seq.join(spans, cond).select("contig", "ordinal", seq["blk"], "line_id", "line",
                                     F.length("line").cast("long").alias("n"))
    # Two-level prefix sum of line lengths: block totals, then within block.
    blocks = s.groupBy("contig", "blk").agg(F.sum("n").alias("bn"))
    wb = Window.partitionBy("contig").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("bn").over(wb), F.lit(0)))
    wl = Window.partitionBy("contig", "blk").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("inblk", F.coalesce(F.sum("n").over(wl), F.lit(0)))
    return (s.join(blocks.select("contig", "blk", "before"), ["contig", "blk"])
            .select("contig", "ordinal", "line_id", "line", "n",
                    (F.col("before") + F.col("inblk")).alias("offset")))


def genome_contigs(genome_lines: DataFrame) -> DataFrame:
    """Contigs in file order with their sequence lengths."""
    heads = _headers(genome_lines).select("contig", "ordinal")
    lens = sequence_lines(genome_lines).groupBy("contig").agg(F.sum("n").alias("length"))
    return (heads.join(lens, "contig", "left")
            .select("contig", F.coalesce("length", F.lit(0)).cast("bigint").alias("length"), "ordinal"))


def genome_tiles(genome_lines: DataFrame, width: int = DEFAULT_TILE) -> DataFrame:
    """Upper-cased sequence cut into tiles of ``width`` bases.

    Tile k holds 1-based positions k*width+1 .. min((k+1)*width, length).
    A line crossing a tile edge is cut in two; pieces are put back in order
    within (contig, tile), a group of at most width/line-length pieces.
    """
    s = sequence_lines(genome_lines).where(F.col("n") > 0)
    t0 = F.floor(F.col("offset") / width)
    t1 = F.floor((F.col("offset") + F.col("n") - 1) / width)
    p = s.withColumn("tile", F.explode(F.sequence(t0, t1)))
    lo = F.greatest(F.col("offset"), F.col("tile") * width)
    hi = F.least(F.col("offset") + F.col("n"), (F.col("tile") + 1) * width)
    p = p.select("contig", "tile", lo.alias("at"),
                 F.substring(F.upper("line"), (lo - F.col("offset") + 1).cast("int"),
                             (hi - lo).cast("int")).alias("piece"))
    return (p.groupBy("contig", "tile")
            .agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("ps"))
            .select("contig", F.col("tile").cast("bigint").alias("tile"),
                    F.array_join(F.transform("ps", lambda x: x["piece"]), "").alias("seq")))


def write_tiles(tiles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save tiles once as Parquet partitioned by contig, for repeated joins."""
    (tiles.repartitionByRange("contig", "tile").sortWithinPartitions("contig", "tile")
     .write.mode(mode).option("compression", "zstd").partitionBy("contig").parquet(path))


def fetch_sequence(df: DataFrame, tiles: DataFrame, chrom, start, length, width: int = DEFAULT_TILE,
                   out: str = "genome_seq") -> DataFrame:
    """Add the genome stretch of ``length`` bases from 1-based ``start`` on ``chrom``.

    Null when the contig is absent, the length is not positive, or the
    stretch runs past the contig's end.  Rows are exploded over the tiles
    they touch, joined to the tiles on (contig, tile) and put back together
    with every input column as the grouping key, so ``df``'s rows must be
    distinct (include a row id).
    """
    cols = df.columns
    req = (df.withColumn("__fs_c", chrom).withColumn("__fs_s", start.cast("long")).withColumn("__fs_n", length.cast("long")))
    first = F.floor((F.col("__fs_s") - 1) / width)
    last = F.floor((F.col("__fs_s") - 1 + F.col("__fs_n") - 1) / width)
    ok = F.col("__fs_n") > 0
    req = req.withColumn("__fs_t", F.explode_outer(F.when(ok & (F.col("__fs_s") >= 1), F.sequence(first, last))))
    t = tiles.select(F.col("contig").alias("__fs_tc"), F.col("tile").alias("__fs_tt"), F.col("seq").alias("__fs_ts"))
    j = req.join(t, (F.col("__fs_c") == F.col("__fs_tc")) & (F.col("__fs_t") == F.col("__fs_tt")), "left")
    g = (j.groupBy(*[F.col(f"`{c}`") for c in cols], "__fs_s", "__fs_n")
         .agg(F.count("__fs_t").alias("__fs_want"), F.count("__fs_ts").alias("__fs_have"),
              F.min("__fs_t").alias("__fs_t0"),
              F.array_sort(F.collect_list(F.when(F.col("__fs_ts").isNotNull(), F.struct("__fs_tt", "__fs_ts")))).alias("__fs_p")))
    text = F.array_join(F.transform("__fs_p", lambda x: x["__fs_ts"]), "")
    piece = F.substring(text, (F.col("__fs_s") - 1 - F.col("__fs_t0") * width + 1).cast("int"), F.col("__fs_n").cast("int"))
    value = F.when((F.col("__fs_want") > 0) & (F.col("__fs_want") == F.col("__fs_have"))
                   & (F.length(piece) == F.col("__fs_n")), piece)
    return g.select(*[F.col(f"`{c}`") for c in cols], value.alias(out))


# Contigs, lengths and file order in SQL (DuckDB dialect).
GENOME_CONTIGS_SQL = r"""
WITH t AS (
  SELECT line_id, line,
         max(CASE WHEN starts_with(line, '>') THEN line_id END) OVER (ORDER BY line_id) AS hid
  FROM genome_lines),
hd AS (
  SELECT line_id AS hid, regexp_extract(line, '^>(\S*)', 1) AS contig,
         CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS ordinal
  FROM genome_lines WHERE starts_with(line, '>')),
ln AS (SELECT hid, sum(length(line)) AS n FROM t WHERE NOT starts_with(line, '>') GROUP BY hid)
SELECT contig, CAST(coalesce(n, 0) AS BIGINT) AS length, ordinal FROM hd LEFT JOIN ln USING (hid)
"""


# Bases in each piece of an extended tile.
PIECE = 100


def overlapping_tiles(tiles: DataFrame, overlap: int, width: int = DEFAULT_TILE) -> DataFrame:
    """Tiles extended by the first ``overlap`` bases of the next tile (``overlap <= width``).

    Any stretch of at most ``overlap`` bases that starts in tile k lies
    wholly in extended tile k, so short lookups need one equi-join and no
    regrouping.  Built once per genome with one self-join of the tiles.
    ``pieces`` holds the bases in pieces of ``PIECE``: taking a stretch out of
    one long text would walk through all of it for every lookup.
    """
    if not 0 < overlap <= width:
        raise ValueError("overlap must lie in (0, width]")
    nxt = tiles.select("contig", (F.col("tile") - 1).alias("tile"),
                       F.substring("seq", 1, overlap).alias("_next"))
    return (tiles.join(nxt, ["contig", "tile"], "left")
            .select("contig", "tile", F.regexp_extract_all(
                F.concat("seq", F.coalesce("_next", F.lit(""))), F.lit(f"(?s).{{1,{PIECE}}}"), 0).alias("pieces")))


def fetch_short_sequence(df: DataFrame, ext_tiles: DataFrame, chrom, start, length, overlap: int,
                         width: int = DEFAULT_TILE, out: str = "genome_seq") -> DataFrame:
    """Add the genome stretch for rows whose ``length`` is at most ``overlap``.

    ``ext_tiles`` comes from :func:`overlapping_tiles` with the same
    ``overlap``.  One left join on (contig, tile); the stretch is null when
    the contig is absent, the length is not in 1..overlap, or it runs past
    the contig's end.  Every input row is kept once.
    """
    s = start.cast("long")
    n = length.cast("long")
    t = ext_tiles.select(F.col("contig").alias("__fx_c"), F.col("tile").alias("__fx_t"),
                         F.col("pieces").alias("__fx_s"))
    req = (df.withColumn("__fx_rc", chrom).withColumn("__fx_rs", s).withColumn("__fx_rn", n)
           .withColumn("__fx_rt", F.floor((F.col("__fx_rs") - 1) / width)))
    j = req.join(t, (F.col("__fx_rc") == F.col("__fx_c")) & (F.col("__fx_rt") == F.col("__fx_t")), "left")
    at = F.col("__fx_rs") - 1 - F.col("__fx_rt") * width
    first = F.floor(at / PIECE)
    count = F.greatest(F.floor((at + F.col("__fx_rn") - 1) / PIECE) - first + 1, F.lit(0))
    text = F.array_join(F.slice("__fx_s", (first + 1).cast("int"), count.cast("int")), "")
    piece = F.substring(text, (at - first * PIECE + 1).cast("int"), F.col("__fx_rn").cast("int"))
    ok = (F.col("__fx_rn") >= 1) & (F.col("__fx_rn") <= overlap) & (F.col("__fx_rs") >= 1)
    value = F.when(ok & (F.length(piece) == F.col("__fx_rn")), piece)
    return j.select(*[F.col(f"`{c}`") for c in df.columns], value.alias(out))


# Span (bases) up to which lookups use overlapping tiles and a single join.
SHORT_SPAN = 2_000


def fetch_any(df: DataFrame, tiles: DataFrame, ext_tiles: DataFrame, chrom, start, length,
              width: int = DEFAULT_TILE, out: str = "genome_seq", overlap: int = SHORT_SPAN) -> DataFrame:
    """:func:`fetch_sequence` with short stretches served by :func:`fetch_short_sequence`.

    ``ext_tiles`` must be ``overlapping_tiles(tiles, min(overlap, width), width)``.
    Rows needing at most that many bases take one join; the rest (and null
    lengths) take the general path.  Rows of ``df`` must be distinct.
    """
    ov = min(overlap, width)
    n = length.cast("long")
    short = fetch_short_sequence(df.where(n <= ov), ext_tiles, chrom, start, length, ov, width, out)
    long_ = fetch_sequence(df.where(n.isNull() | (n > ov)), tiles, chrom, start, length, width, out)
    return short.unionByName(long_)


# Genome tiles of 10,000 upper-cased bases in SQL (DuckDB dialect).
GENOME_TILES_SQL = r"""
WITH t AS (
  SELECT line_id, line,
         max(CASE WHEN starts_with(line, '>') THEN line_id END) OVER (ORDER BY line_id) AS hid
  FROM genome_lines),
hd AS (
  SELECT line_id AS hid, regexp_extract(line, '^>(\S*)', 1) AS contig
  FROM genome_lines WHERE starts_with(line, '>')),
s AS (
  SELECT hd.contig, upper(string_agg(t.line, '' ORDER BY t.line_id)) AS seq
  FROM t JOIN hd USING (hid) WHERE NOT starts_with(t.line, '>') GROUP BY hd.contig),
k AS (
  SELECT contig, seq, unnest(range(0, CAST(ceil(length(seq) / 10000.0) AS BIGINT))) AS tile
  FROM s WHERE length(seq) > 0)
SELECT contig, CAST(tile AS BIGINT) AS tile, substr(seq, CAST(tile * 10000 + 1 AS BIGINT), 10000) AS seq
FROM k
"""
