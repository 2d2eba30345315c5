"""variantframe: germline variant annotation and analytics on Spark DataFrames.

The package turns raw variant-workflow text (annotated VCF, classifier TSV,
BED, FASTA, SAM, sample sheets) into typed tables, annotates calls with
transcript, gene, disease and ACMG lookups, and answers region, gene, rarity,
impact and pathogenicity queries over the result.  Every function takes and
returns DataFrames; nothing is collected to the driver.

Subpackages:

* ``sources``   -- parsers of line tables and score files into typed tables
* ``functions`` -- column expressions (hashes, text rules, numeric reads)
* ``operators`` -- table transforms (CSQ projection, joins, filters, stats)
* ``plans``     -- end-to-end jobs (annotation, normalisation, benchmarking)
* ``streaming`` -- incremental annotation of files that arrive over time
"""

__version__ = "0.1.0"
