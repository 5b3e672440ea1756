"""Preparation of a training corpus in five stages.

Toxic documents go, one document of each near-duplicate group stays, personal data is
masked, sources are mixed to their target weights, and what is left is packed into
training sequences. Each stage writes its result and the next one reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix_passes
from tillroll.llm.near_duplicates import near_duplicate_components
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import mask_personal_data
from tillroll.llm.queries import TOXIC_FROM
from tillroll.llm.scratch import stored
from tillroll.llm.toxicity import fit_toxicity, sample_labels, score_toxicity


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, and the name of that column.

    Document ids can be missing or repeated, so stages that decide on rows go by this key.
    It is the row's place in the stored files, so nothing is written to make it; rows that
    come from elsewhere are stored first.
    """
    key = unused(docs, "row_key")

    def keyed(rows: DataFrame) -> DataFrame:
        place = rows.metadataColumn("_metadata")
        return rows.withColumn(key, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")))

    try:
        return keyed(docs), key
    except AnalysisException:  # not read from files
        return keyed(stored(docs, "rows")), key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic.

    Null and empty texts stay, and every row is judged by its own text.
    """
    score = unused(docs, "toxicity")
    model = fit_toxicity(sample_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"), docs))
    return score_toxicity(docs, model, score_col=score).filter(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80% common runs of five words.

    The smallest document id stays, and of rows that share it the first. Texts without
    words are no copies of each other and all stay.
    """
    rows, key = with_row_key(docs)
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key")).alias("row"), "text")
    groups = near_duplicate_components(keyed, "row", words=5, percent=80)
    return rows.join(groups.filter("not kept").select(F.col("row.key").alias(key)), key, "left_anti").select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind and lengths brought up to date.

    Null texts stay null, and rows that repeat an id are masked one by one.
    """
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix, once for every pass that takes at least half of them.

    A document taken twice stands in two places far apart, and any stretch of the rows
    holds the sources close to their weights. Texts without words have no place in a mix
    by words and are left out.
    """
    rows, key = with_row_key(docs)
    places = mix_passes(rows, key, hashed=("doc_id", "text")).filter("2 * taken >= size")
    slot, begin = unused(docs, "slot"), unused(docs, "begin")
    return rows.join(places.select(key, F.col("slot").alias(slot), F.col("begin").alias(begin)), key).orderBy(slot, begin).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, one row per piece of a document."""
    return pack_documents(docs, capacity=2048, end_token=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus made from the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
