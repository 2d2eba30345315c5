"""Files that jobs write next to their results, and annotation of repeated lines."""

import gzip
from collections import Counter

import pytest

from variantframe import queries as q
from variantframe.plans import annotate
from variantframe.sources.lines import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def rows(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("job", [q.annotate_pairs, q.annotate_all_genes, q.revel_scores, q.missense_scores])
def test_stored_tables_equal_the_result(spark, folder, tmp_path, job):
    stored = job(spark, folder, out=str(tmp_path / "table"))
    assert rows(stored) == rows(job(spark, folder))
    assert list((tmp_path / "table").glob("chrom=*/*.zstd.parquet"))


def test_benchmark_report_is_written(spark, folder, tmp_path):
    q.benchmark_callsets(spark, folder, out=str(tmp_path / "report"))
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == rows(q.accuracy_report(spark, folder))


def test_repeated_lines_give_repeated_rows(spark, folder):
    lines, *lookups = (read_table(spark, folder, n) for n in
                       ("vcf_lines", "gene_ids", "gene_modes", "omim_rows", "acmg_lines"))
    twice = lines.union(lines.where("line NOT LIKE '#%'"))
    for job in (annotate.annotate_pairs, annotate.annotate_all_genes):
        once = rows(job(lines, *lookups))
        assert rows(job(twice, *lookups)) == Counter({row: 2 * n for row, n in once.items()})
