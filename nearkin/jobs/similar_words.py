"""Find each word's nearest neighbours in a word embeddings file."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, size

from nearkin.functions.bits import random_hyperplanes
from nearkin.jobs.output import JobOutput, job_output
from nearkin.operators.block_join import BlockSettings, block_nearest, vector_blocks
from nearkin.operators.cap_search import CapSearch
from nearkin.operators.pairs import with_names
from nearkin.operators.ranking import collect_by_rank
from nearkin.sources.embedding_files import parse_embeddings
from nearkin.sources.lines import read_lines
from nearkin.sources.versions import write_table

PREVIEW_ROWS = 20


def to_word_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert parsed embeddings to a DataFrame of ``id`` and ``vec``."""
    return embeddings.select(col("line_id").alias("id"), "vec")


def collect_similar_words(embeddings: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Aggregate ranked ``neighbours`` per word into ``neighbour_ids``, ``similar_words`` and ``best_similarity``."""
    word_pairs = with_names(
        neighbours, embeddings.select("line_id", "word").toDF("id", "name")
    )
    return word_pairs.groupBy(
        col("id_a").alias("line_id"), col("name_a").alias("word")
    ).agg(
        collect_by_rank("id_b").alias("neighbour_ids"),
        array_join(collect_by_rank("name_b"), ",").alias("similar_words"),
        F.max("similarity").alias("best_similarity"),
    )


def find_similar_words(
    spark: SparkSession,
    embeddings_path: str,
    output_folder: str,
    dimension: int | None = None,
    k: int = 10,
    threshold: float = 0.5,
    recall: float = 0.8,
    seed: int = 0,
    blocks: BlockSettings | None = None,
) -> JobOutput:
    """For each word in an embeddings file, find the most similar words that appear after it.

    Writes the top ``k`` by cosine similarity to ``words``. A pair that meets ``threshold`` is found
    with probability at least ``recall``. Passing ``blocks`` uses the block join instead, which has linear cost
    but no recall guarantee. ``dimension`` defaults to the most common vector length in the file.
    The report previews the first twenty results.
    """
    parsed = parse_embeddings(
        read_lines(spark, embeddings_path, numbered="overall"), dimension
    )
    vectors = to_word_vectors(parsed.rows)
    if blocks is None:
        neighbours = CapSearch(threshold, recall, seed).nearest_later(vectors, k)
    else:
        (vector_size,) = vectors.select(size("vec")).first() or (1,)
        hyperplanes = random_hyperplanes(blocks.n_bits, vector_size, seed)
        signature_blocks = vector_blocks(
            vectors, hyperplanes, blocks.permutations(seed), blocks.block_size
        )
        neighbours = block_nearest(vectors, signature_blocks, k, threshold, np.less)
    with job_output(spark, output_folder) as output:
        output.quarantine(parsed.rejected)
        output.result = write_table(
            collect_similar_words(parsed.rows, neighbours).drop("best_similarity"),
            f"{output.path}/words",
        )
        preview_rows = output.result.orderBy("line_id").take(PREVIEW_ROWS)
        output.report["preview"] = [
            f"{row.word} --> {row.similar_words}" for row in preview_rows
        ]
    return output
