"""Read the corpus tables and fit models on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm.language import LanguageFilters, fit_language_filters
from trackpulse.llm.quality import Discriminant, fit_discriminant
from trackpulse.operators.joins import lookup_join
from trackpulse.session import configure
from trackpulse.sources.tables import table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return configure(spark).read.parquet(table_location(data_dir, name))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set. A null id is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality_model(doc_stats: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit the quality model on the statistics of every labelled document that is not held out."""
    training_labels = labels.filter(~held_out()).select("doc_id", "quality").distinct()
    return fit_discriminant(
        lookup_join(doc_stats.select("doc_id", "statistics"), training_labels, "doc_id")
    )


def fit_language_model(docs: DataFrame) -> LanguageFilters:
    """Fit the language filters on every document that is not held out."""
    return fit_language_filters(docs.filter(~held_out()))
