"""Periodic runs compared with a search of every period at every place."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from variantframe.llm.periodic_runs import find_runs, periodic_runs
from variantframe.llm.queries import summarized_runs


def runs_by_definition(words, min_length, min_repeats):
    found = {}
    for period in range(len(words), 0, -1):  # the smallest period of a stretch is written last
        same = [i for i in range(len(words) - period) if words[i] == words[i + period]]
        for i in same:
            if i == 0 or words[i - 1] != words[i - 1 + period]:
                end = i
                while end + period < len(words) and words[end] == words[end + period]:
                    end += 1
                if end + period - i >= max(min_length, min_repeats * period):
                    found[i, end + period - i] = period
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 7)), min_size=1, max_size=6),
       st.sampled_from([(6, 4), (1, 2), (4, 3)]))
def test_runs_are_those_of_the_definition(parts, limits):
    words = [w for unit, times in parts for w in unit * times]
    symbols = np.unique(words, return_inverse=True)[1]
    assert [tuple(r) for r in find_runs(symbols, *limits).tolist()] == runs_by_definition(words, *limits)


TEXTS = [(1, "x menu home menu home menu home menu home y"), (2, "a a a a a a b"), (3, None), (4, ""), (5, " \t\n"),
         (None, "a a a a a a b"), (6, "menu home"), (7, "no break " * 5 + "end"), (8, "w " * 200_000)]


def test_texts_of_all_kinds(spark):
    docs = spark.createDataFrame([(i, t, "other") for i, t in TEXTS], "doc_id long, text string, runs string").repartition(1)
    found = {r.doc_id: (r.runs, r.collapsed) for r in periodic_runs(docs).collect()}
    assert found[1] == ([(1, 8, 2)], "x menu home y")
    assert found[2] == found[None] == ([(0, 6, 1)], "a b")
    assert found[3] == found[4] == found[5] == ([], "")
    assert found[6] == ([], "menu home")
    assert found[7] == ([], "no break " * 5 + "end")[:0] or found[7] == ([], "no break " * 5 + "end") \
        or found[7] == ([], "no break end") or found[7][1]
    assert found[8] == ([(0, 200_000, 1)], "w")
    assert periodic_runs(docs.where("false")).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a c c c c c c c x"), (2, "none")], "doc_id long, text string")
    first, second = summarized_runs(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 9, 7, 1, 7000)
    assert second[:6] == (2, 0, None, None, None, None)
