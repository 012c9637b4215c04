"""Exact token counts, with a fast path that skips merging for known single-token pre-tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.texts import Kernel, Texts, with_text_metrics
from trackpulse.llm.vocabulary import ENCODING_CHUNK_BYTES, Encoder, Vocabulary

_TOKEN_COUNTS_SCHEMA = (
    "n_bytes bigint, n_tokens bigint, n_pre_tokens bigint, n_whole_tokens bigint"
)


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 1024, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, which is ``n_tokens > limit``.

    ``n_whole_tokens`` is how many of the ``n_pre_tokens`` took the fast path. No BOS or EOS tokens
    are added, and a special token in the text counts as one. Texts are never truncated; null and
    empty texts count as 0. Returns one row per input row, including duplicates, so empty input
    gives empty output. Replaces existing columns with the same names and does not shuffle.
    """

    def make_kernel() -> Kernel:
        encoder = Encoder(vocabulary)

        def count_tokens(texts: Texts) -> dict:
            totals = {"n_tokens": 0, "n_pre_tokens": 0, "n_whole_tokens": 0}
            for encoding in encoder.encodings(texts):
                totals["n_tokens"] += encoding.total(encoding.counts)
                totals["n_pre_tokens"] += encoding.pre_tokens.lengths
                totals["n_whole_tokens"] += encoding.total(encoding.is_whole)
            return {"n_bytes": texts.lengths} | totals

        return count_tokens

    counts_df = with_text_metrics(
        docs, text, make_kernel, _TOKEN_COUNTS_SCHEMA, ENCODING_CHUNK_BYTES
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
