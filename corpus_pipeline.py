"""Corpus preparation pipeline: language filtering, toxicity filtering, near-deduplication and sequence packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the
full output of the previous stage. Filter stages return the retained rows unchanged, including any extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.llm import jobs
from swipewatch.llm.language import fit_language_model, has_letter, detect_language
from swipewatch.llm.simhash import drop_near_duplicates
from swipewatch.llm.toxicity import predict_severity
from swipewatch.sources.scratch import materialize

# The score is calibrated, so this threshold keeps texts whose detected language is more likely right than wrong.
MIN_LANGUAGE_SCORE = 0.5
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_score: float = MIN_LANGUAGE_SCORE,
) -> DataFrame:
    """Keep documents with a calibrated language score of at least ``min_score``, using a model fit on ``docs.lang``.

    Texts are scored without truncation, and duplicate rows get the same result. Texts that are null, empty, have no
    letters or use a script absent from the labelled data are dropped. Unlabelled documents are scored too; if no
    document has a label, no model can be trained and every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    return docs.where(
        detect_language("text", model).score >= min_score
        if model.languages
        else has_letter("text")
    )


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity grade 0, using a model trained on the labelled documents in ``sf_dir``.

    Every line is scored, regardless of length. Null text is treated as empty, and duplicate rows get the same result.
    """
    return docs.where(
        predict_severity("text", jobs.fit_toxicity(spark, sf_dir)).grade == 0
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ``doc_id``. Rows with a null ID are dropped.

    Texts are not truncated, and rows sharing an ID are evaluated independently. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2,048-token sequence.

    Long texts span multiple sequences, null or empty texts yield only the end-of-document token, and duplicate rows
    are packed once per occurrence.
    """
    return jobs.pack_texts(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_harmless),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = jobs.read_corpus(spark, sf_dir, "documents", spread=True)
    *filter_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
