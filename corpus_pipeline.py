"""From raw documents to shuffled training shards.

Each stage reads the previous stage's output, and its result is materialized as Parquet in the shared
directory before the next stage starts. All stages but the last preserve the input columns. Document text
is shuffled only once, in the last stage.

Every stage processes long texts without truncation, passes extra columns through, treats duplicate rows
and rows with a null id as separate documents, and returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jobs import (
    MIX_EPOCHS,
    MIX_SHARE,
    MIX_WEIGHTS,
    QUALITY_THRESHOLD,
    SHARDS,
    load_corpus_table,
)
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.quality import fit_quality, filter_by_quality_score
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.session import build_session, materialize, temporary_stages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier from the documents labelled as good, and drop the documents it rejects.

    Null and empty texts are always dropped. If there are no positive labels, all other documents are kept.
    """
    positive_labels = load_corpus_table(spark, sf_dir, "labels").filter("quality = 1")
    return filter_by_quality_score(
        docs, fit_quality(docs, positive_labels), QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    If several rows tie, one is kept. Null and empty texts never count as duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; an empty benchmark drops nothing."""
    return decontaminate(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. One document per source may be truncated.

    A null source is treated as its own source. Null and empty texts are dropped. Upsampled documents keep their id.
    """
    texts = docs.select("doc_id", "text", "source", struct("*").alias("given"))
    mixed = mix_sources(
        texts, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_EPOCHS
    )
    truncated = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("text") == col("given.text"), col("given")).otherwise(truncated)
    return mixed.select(row.alias("row")).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents uniformly and add ``shard`` and ``slot``, replacing existing columns with those names."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a source directory and return the training shards."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet, partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    spark = build_session()
    with temporary_stages(spark):
        shards = run(spark, options.source_dir).sortWithinPartitions("shard", "slot")
        shards.write.parquet(options.output_dir, partitionBy="shard")


if __name__ == "__main__":
    main()
