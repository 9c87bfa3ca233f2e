"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` contains the `documents`, `labels` and `benchmark` tables. In every stage, null text is
treated as empty, null is a valid id, text is never truncated, and empty input gives empty output.
All stages except the last preserve their input columns, regardless of column names.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from hirelake.llm.batches import configure_arrow_batch_size
from hirelake.llm.corpus import read
from hirelake.llm.decontamination import drop_contaminated
from hirelake.llm.near_duplicates import drop_near_duplicates
from hirelake.llm.packing import pack_chunks, tokenize_and_chunk
from hirelake.llm.queries import train_toxicity_model
from hirelake.llm.secret_scan import redact_secrets
from hirelake.llm.toxicity import drop_toxic
from hirelake.session import build_session
from hirelake.sources.scratch import create_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a classifier trained on `labels`. Identical texts get the same result."""
    configure_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row, duplicates included, with at least 5% of its words in benchmark passages."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` and adjust `n_chars` by the change in length. Keeps all rows."""
    configure_arrow_batch_size(spark)
    offset_df = docs.withColumn(
        "n_chars", col("n_chars") - coalesce(length("text"), lit(0))
    )
    masked_df = redact_secrets(offset_df)
    return masked_df.withColumn(
        "n_chars", col("n_chars") + coalesce(length("text"), lit(0))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, then pack the chunks and `ids` into 4,096-token sequences."""
    configure_arrow_batch_size(spark)
    chunks_df = tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    packed_df = pack_chunks(chunks_df)
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), data_dir).write.parquet(output)
