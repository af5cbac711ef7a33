"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept, written as Parquet, and its decisions take effect:

1. quality: documents that the classifier rejects go;
2. near duplicates: one document of each group stays, the one with the least id;
3. repeated passages: text that also stands elsewhere is cut from documents;
4. mixing: documents of small languages are repeated until token totals are closer together;
   none is left out;
5. packing: every document gets its place in the training sequences.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm.mixing import mix, tempered_upwards
from adlake.llm.packing import pack_texts
from adlake.llm.quality import GOOD, score_quality, train
from adlake.llm.repeats import remove_repeats
from adlake.llm.shingle_join import near_duplicate_rows
from adlake.llm.tables import stored
from adlake.sources.raw import read_table

PASSAGE_BYTES = 200  # well below the length of fifty words


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score_quality(F.col("text"), model) >= GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less all but the first of each near-duplicate group; repeated rows count once.

    Ids needn't be there or be unique: documents with other texts stay, also under the same id.
    """
    rows, groups = near_duplicate_rows(docs)
    order = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    first = groups.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    copies = groups.join(first, "row_key", "left_anti").select("row_key")
    return rows.join(copies, "row_key", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere."""
    cut = remove_repeats(docs, PASSAGE_BYTES)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their rates say, at least once."""
    mixed = mix(docs, "lang", tempered_upwards, least_rate=1.0)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
