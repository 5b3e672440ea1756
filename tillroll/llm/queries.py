"""Ready queries over the tables of a folder, one per operator.

Each applies its operator to the whole table and adds columns that let two results be
compared without shipping texts: checksums, digests and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chat import chat_examples, count_turns, read_turns, unescape
from tillroll.llm.collocations import collocations
from tillroll.llm.importance import resample
from tillroll.llm.language_id import fit_languages, identify_languages
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicate_components
from tillroll.llm.packing import pack_documents
from tillroll.llm.periodic_runs import periodic_runs
from tillroll.llm.personal_data import KINDS, find_personal_data
from tillroll.llm.top_k import top_k
from tillroll.llm.toxicity import fit_toxicity, sample_labels, score_toxicity
from tillroll.llm.vector_duplicates import near_duplicate_vectors
from tillroll.llm.web_archives import archive_pages, read_archives

TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its packed sequence, token ids as a checksum."""
    pieces = pack_documents(_table(spark, folder, "documents"), capacity=2048, end_token=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 80% common word pairs."""
    return near_duplicate_components(_table(spark, folder, "documents"), words=2, percent=80)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts and a digest of the fixed forms, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"), joined("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(sample_labels(_table(spark, folder, "labels").filter(~held_out), docs))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its training examples hold, read back from their text."""
    reply = unescape(F.expr("substring(text, loss_start, loss_chars)"))
    whole = F.when(F.col("last"), F.col("text"))
    parts = chat_examples(turns).select("conv_id", whole.alias("whole"), F.struct("turn_no", reply.alias("reply")).alias("part"), F.length("text").alias("chars"))
    read = parts.groupBy("conv_id").agg(F.max("whole").alias("whole"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    trained = F.array_join("parts.reply", "")
    return read.select(
        "conv_id",
        count_turns(F.col("whole")).alias("n_turns"),
        F.sha2(read_turns(F.col("whole")), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for reading like those labelled good; as many as the labels call good."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").filter("quality in (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    # Labels grow with the documents, so the join never relies on their fitting in memory.
    good = docs.join(labels.filter("quality = 1").select("doc_id").hint("merge"), "doc_id", "left_semi")
    return resample(docs, good, share)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads in normalised web archives."""
    archives, target = archive_pages(_table(spark, folder, "pages"))
    records = read_archives(archives.repartition(max(1, min(archives.count(), 10_000))), target, payloads=False)
    return records.select(F.col("page").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to")


def near_duplicate_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled vectors linked by a cosine of at least 0.93."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, on components scaled to integers."""
    scaled = F.transform("embedding", lambda x: F.floor(F.when(F.abs(x) < float("inf"), x.cast("double") * 1024)))
    vectors = _table(spark, folder, "embeddings").select("vec_id", scaled.alias("embedding"))
    found = top_k(vectors, F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, of phrases used 100 times or more."""
    return collocations(_table(spark, folder, "documents"), least=100, longest=5, top=2000)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of its periodic runs, the longest one, and digests of all runs and of the text without them."""
    longest = F.expr("array_min(transform(runs, r -> named_struct('size', -r.length, 'start', r.start, 'period', r.period)))")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("longest", longest).withColumn("length", -F.col("longest.size"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "length",
        "longest.period",
        F.expr("1000 * length div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
