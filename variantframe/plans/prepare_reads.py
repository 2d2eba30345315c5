"""Read preparation: SAM text to analysis-ready reads and a recalibration table.

Steps, all on the read table of every sample at once:

1. parse the SAM lines (``sources.sam``);
2. mark duplicate pairs (flag 1024) per library;
3. keep reads on contigs of the reference genome (mate on ``*``, ``=`` or a
   known contig);
4. rank reads by coordinate in genome contig order within each file;
5. measure the empirical base-quality table on the kept, non-duplicate
   reads, away from known sites when a site list is given.

The reads are checkpointed once after step 3 because steps 4 and 5 both
read them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from variantframe.checkpoints import materialize
from variantframe.operators import reads as R
from variantframe.operators import recalibration as Q
from variantframe.sources.genome import DEFAULT_TILE, genome_contigs, genome_tiles
from variantframe.sources.sam import sam_records


class PreparedReads(NamedTuple):
    reads: DataFrame
    recalibration: DataFrame | None


def prepare_reads(read_lines: DataFrame, genome_lines: DataFrame, known_sites: DataFrame | None = None,
                  width: int = DEFAULT_TILE, with_table: bool = True) -> PreparedReads:
    """Duplicate-marked, known-contig reads with a coordinate ``rank`` per file, and the
    recalibration table of :func:`variantframe.operators.recalibration.recalibration_table`, unless it isn't wanted."""
    contigs = genome_contigs(genome_lines)
    reads = R.mark_duplicate_reads(sam_records(read_lines), read_lines)
    kept = materialize(R.known_contig_reads(reads, contigs.select("contig")))
    ranks = R.sort_reads(kept, contigs, "coordinate")
    ordered = kept.join(ranks, ["file_name", "line_no"])
    if not with_table:
        return PreparedReads(ordered, None)
    tiles = genome_tiles(genome_lines, width)
    if known_sites is not None:
        tiles = Q.mask_known_sites(tiles, known_sites, width)
    table = Q.recalibration_table(kept, materialize(tiles), width)
    return PreparedReads(ordered, table)
