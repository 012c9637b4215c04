"""From raw documents to a layout of training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory containing ``labels`` and ``benchmark``. The first four stages only
filter rows: they preserve all input columns and values, regardless of column names. Empty input
produces empty output.

Run with ``python corpus_pipeline.py DATA_FOLDER OUTPUT`` or ``spark-submit``. Each stage's output
is written to ``OUTPUT/<stage>``, and rerunning the same command resumes an interrupted run.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.corpus import (
    fit_language_model,
    fit_quality_model,
    read_corpus_table,
)
from trackpulse.llm.decontamination import (
    drop_contaminated_documents,
    with_contamination,
)
from trackpulse.llm.language import with_language
from trackpulse.llm.packing import plan_layout
from trackpulse.llm.quality import with_quality, with_statistics
from trackpulse.llm.simhash import drop_near_duplicates
from trackpulse.llm.vocabulary import load_vocabulary
from trackpulse.session import (
    build_session,
    compute_and_materialize,
    configure,
    passing_scratch,
)
from trackpulse.sources.files import Folder

# Minimum fraction of a document's n-grams that must occur in its detected language.
MIN_LANGUAGE_SCORE = 0.4


def _wrap_document_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest each row in a struct so added columns cannot overwrite its own."""
    return docs.select("text", F.struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(
        with_statistics(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    scored_df = with_quality(with_statistics(_wrap_document_rows(docs)), model)
    return scored_df.filter("predicted = 1").select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    If no document has a language label, there is nothing to score against and all are kept.
    """
    configure(spark)
    language_model = fit_language_model(docs)
    min_score = MIN_LANGUAGE_SCORE if language_model.languages else 0
    scored_df = with_language(_wrap_document_rows(docs), language_model)
    return scored_df.filter(F.col("score") >= min_score).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    overlap_df = with_contamination(
        _wrap_document_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return drop_contaminated_documents(overlap_df).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 1024-token sequence.

    Null text is treated as empty.
    """
    configure(spark)
    return plan_layout(docs, load_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = compute_and_materialize(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Run all stages, write each result to ``<output>/<stage>``, and return them by stage name.

    Each result is moved from a staging directory only once complete, and existing results are
    reused. An interrupted run therefore resumes at the unfinished stage, and different input data
    requires a new ``output`` directory.
    """
    output_dir, results = Folder(spark, output), {}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.has(name):
            with passing_scratch(spark), output_dir.work_folder() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    staging_dir.child(name).location
                )
                staging_dir.move(name, output_dir)
        results[name] = docs = spark.read.parquet(output_dir.child(name).location)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder", help="holds documents, labels and benchmark")
    parser.add_argument(
        "output", help="gets each stage's result; those it has are not redone"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    for name, df in run_pipeline(spark, args.data_folder, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
