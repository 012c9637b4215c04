"""Test that results are complete when every read task fails once, on workers without the library installed."""

from tests.elsewhere import run_in_subprocess

SCRIPT = """
    import os
    from concurrent.futures import ThreadPoolExecutor
    from pyspark import TaskContext
    from trackpulse.llm import corpus, queries
    from trackpulse.llm.__main__ import QUERIES

    def die_at_the_end_of_the_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    def read_unreliably(*place):
        rows = corpus.read_corpus_table(*place)
        return rows.mapInArrow(die_at_the_end_of_the_first_attempt, rows.schema)

    def result(query):
        return sorted(map(repr, query(spark, {data_dir!r}).drop("score").collect()))

    spark.sparkContext.setLogLevel("OFF")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    with ThreadPoolExecutor(4) as pool:
        steady = list(pool.map(result, QUERIES))
        queries.read_corpus_table = read_unreliably
        for query, wanted, found in zip(QUERIES, steady, pool.map(result, QUERIES)):
            assert wanted and found == wanted, query.__name__
"""


def test_all_queries_recover_from_task_failures(data_root, tmp_path):
    run_in_subprocess(SCRIPT.format(data_dir=str(data_root / "sf0.001")), tmp_path)
