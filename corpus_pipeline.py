"""From raw documents to packed training sequences, as five stages that each read the last one's rows.

A stage takes (spark, docs, data_dir) and returns a table. All stages but the last keep the
columns of ``docs``, whatever they are; doc_id, text, lang and source must be among them and may
be NULL. An empty table stays empty.
"""

from pyspark.sql import DataFrame, SparkSession

from rfmlens.llm import cotraining, decontamination, packing, personal_data, simhash
from rfmlens.llm.queries import tokenizer_file
from rfmlens.llm.storage import written
from rfmlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = cotraining.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return cotraining.drop_bad_documents(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in every text by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of every document with their place in sequences of 4096 tokens."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file()))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are stored before the next reads them."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
