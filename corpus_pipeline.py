"""Prepare a corpus for training a language model: from raw documents to token ids.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "hdfs:///corpus")

``STAGES`` are applied in order by ``run``. Each takes the documents its predecessor kept and returns them with the
same columns; the last returns token ids. Stages that work on texts in Python lower the session's
``spark.sql.execution.arrow.maxBytesPerBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.bpe import BytePairColumns
from tierlake.llm.language_id import UNDETERMINED, LanguageModel
from tierlake.llm.line_dedup import drop_shared_lines
from tierlake.llm.mixing import Mix
from tierlake.llm.near_copies import drop_near_copies
from tierlake.llm.queries import table, tokenizer_file
from tierlake.session import new_path, remove_path

#: Texts of so many bytes go to a Python worker at a time. Spark's default of 64 MB is held several times over by
#: every running task, in the executor and in its worker.
BATCH_BYTES = 4 << 20


#: Texts in a language of the corpus take 2 to 5 bits a byte under its model, others 16 or more. Texts of fewer bytes than
#: ``SHORT_BYTES`` show too little to tell.
FOREIGN_BITS, SHORT_BYTES = 14, 20


def _in_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language of the corpus: without a letter, or unlike all that its labels teach.

    Null and empty texts go, repeated rows all stay. If no document has a label, every text with a letter stays.
    """
    _in_small_batches(spark)
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = model.detect(spark, docs["text"])
    known = (found["bits_per_byte"] < FOREIGN_BITS) | (F.octet_length(docs["text"]) < SHORT_BYTES)
    return docs.where((found["lang"] != UNDETERMINED) & known)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document of a smaller id has too, and documents that have no other lines. Rows without an id
    keep their lines."""
    kept = drop_shared_lines(docs)
    left = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return _sized(kept.where(left).select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that of the smallest id. Rows without an id all stay."""
    _in_small_batches(spark)
    return drop_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents lose words, or come a second time. A null source is one too."""
    _in_small_batches(spark)
    return _sized(Mix(docs, block_words=512).documents())


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``text`` becomes what the ids decode to. Null texts have no ids and become empty."""
    _in_small_batches(spark)
    codec = BytePairColumns(spark, tokenizer_file())
    coded = codec.round_trip(docs.select("doc_id", "lang", "source", "text"), decoded="text")
    return coded.withColumn("n_tokens", F.size("token_ids"))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near copies", one_of_each),
    ("mix", weighted_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. What a stage kept is written as Parquet under the session's shared folder,
    so a lost executor never sets the run back by more than a stage; it is removed once the next stage is written."""
    docs, written = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        path = new_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if written:
            remove_path(spark, written)
        written = path
    return STAGES[-1][1](spark, docs, sf_dir)
