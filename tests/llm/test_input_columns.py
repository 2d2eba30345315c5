"""Stages that drop documents keep all other rows and columns as they came."""

import os

import pytest

from variantframe.llm import decontamination, exact_dedup, packing, quality, simhash

COLUMNS = "doc_id long, text string, row_number int, _row int, quality string, component_id int"
TEXT = "these are some quite ordinary words about the weather of the day before yesterday in our town"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, TEXT), (2, TEXT), (3, "something else altogether, which nobody has written before"), (None, None), (4, "")]
    return spark.createDataFrame([(i, t, 7, 8, "kept", 9) for i, t in rows], COLUMNS)


@pytest.mark.parametrize("stage", ["exact", "near", "benchmark", "quality"])
def test_columns_with_clashing_names_stay(spark, docs, stage):
    items = spark.createDataFrame([(1, TEXT)], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    drop = {"exact": exact_dedup.drop_duplicates, "near": simhash.drop_near_duplicates,
            "benchmark": lambda d: decontamination.drop_contaminated(d, items),
            "quality": lambda d: quality.drop_rejected(d, labels)}[stage]
    left = drop(docs)
    assert left.columns == docs.columns
    assert {tuple(r)[2:] for r in left.collect()} == {(7, 8, "kept", 9)}
    assert drop(docs.where("false")).count() == 0


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z", "plain words only"])
def test_ids_are_those_of_the_tokenizer(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.Encoder(path)(text) == b"".join(i.to_bytes(4, "little") for i in ids)


PARTS = ["a", "Zé", "the", " ", "  ", "\n", "\n\n", ".", ",#", "'s", "'", "9", "\t", "\r\n", "!!", "日本", " ", "Don't", "ß.", "\x85"]


def test_words_are_encoded_as_in_the_whole_text():
    import random

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, tokenizer, rng = packing.Encoder(path), Tokenizer.from_file(path), random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 9)))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)
