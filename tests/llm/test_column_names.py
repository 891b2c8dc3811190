"""Input columns that have the names of result columns."""

import os

from pyspark.sql import functions as F

from bourse.llm import byte_bpe, kd_shards, packing, quality


def test_good_documents_keep_a_column_named_quality(documents):
    docs = documents(["Good words, as always. " * 30]).withColumn("quality", F.lit("x")).withColumn("_quality", F.lit("y"))
    row = quality.good_documents(docs).first()
    assert (row["quality"], row["_quality"]) == ("x", "y")


def test_result_columns_replace_those_of_the_same_name(documents, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(documents(["some text"]), ranks).withColumn("decoded", F.lit(1))
    assert bytes(byte_bpe.decode(encoded, ranks).first()["decoded"]) == b"some text"
    rows = documents(["a"]).select("doc_id", F.lit(5).alias("size"), F.lit(0).alias("d"), F.lit("x").alias("shard"), F.lit("x").alias("slot"))
    assert kd_shards.kd_shards(rows, ["d"], shards=1).select("shard", "slot").collect() == [(0, 0)]
    pieces = documents(["a"]).select("doc_id", F.lit(0).alias("piece"), F.lit(7).cast("long").alias("length"),
                                     F.lit("x").alias("offset"), F.lit("x").alias("sequence_id"))
    assert packing.pack(pieces).select("sequence_id", "offset").collect() == [(0, 0)]
