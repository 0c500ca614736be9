"""Read rating files and write a sorted file of product pairs with similar audiences."""

from pyspark.sql import DataFrame, SparkSession

from nearkin.evaluation.pairs import precision_recall
from nearkin.functions.overlap import SET_MEASURES
from nearkin.jobs.load_files import parse_ground_truth_files
from nearkin.jobs.output import JobOutput, job_output
from nearkin.operators.block_join import BlockSettings, set_block_join
from nearkin.operators.minhash import HashFamily, minhash_join
from nearkin.operators.pairs import PAIR_COLUMNS
from nearkin.operators.set_join import similar_sets
from nearkin.operators.sets import Sets, audiences
from nearkin.sources.lines import ParsedLines, read_lines
from nearkin.sources.rating_files import INTERACTIONS, NAMED_INTERACTIONS
from nearkin.sources.sorted_text import write_sorted
from nearkin.workspace import run_concurrently, materialize

BANDS = 100
ROWS_PER_BAND = 3


def find_similar_products(
    spark: SparkSession,
    ratings_path: str,
    output_folder: str,
    measure: str = "jaccard",
    threshold: float = 0.5,
    truth_path: str | None = None,
    hashed: bool = False,
    seed: int = 0,
    blocks: BlockSettings | None = None,
    text_users: bool = False,
) -> JobOutput:
    """Find the product pairs with similar audiences in rating files.

    Writes ``item_a,item_b,similarity`` to ``pairs`` for those whose ``measure``, 'jaccard' or 'cosine',
    is at least ``threshold``. The join is exact unless ``hashed`` is set, which generates candidates from
    MinHash bands or sorted signature blocks. This yields fewer candidates when all users are very active,
    but may miss pairs. Pass ``blocks`` to use signature blocks with custom settings. With ``text_users``,
    a user id may be any text without a comma. With ``truth_path``, the report includes precision and recall.
    """
    if measure not in SET_MEASURES:
        raise ValueError(
            f"The measure must be one of {sorted(SET_MEASURES)}, not {measure!r}."
        )
    if blocks and measure != "cosine":
        raise ValueError("Signature blocks serve the cosine measure only.")
    layout = NAMED_INTERACTIONS if text_users else INTERACTIONS
    parsed, ground_truth = run_concurrently(
        lambda: layout.parse(read_lines(spark, ratings_path, "full")),
        lambda: parse_ground_truth_files(spark, truth_path) if truth_path else None,
    )
    with job_output(spark, output_folder) as output:
        pairs, _ = run_concurrently(
            lambda: materialize(
                _join(audiences(parsed.rows), measure, threshold, hashed, seed, blocks)
            ),
            lambda: output.quarantine(
                parsed.rejected.union(ground_truth.rejected)
                if ground_truth
                else parsed.rejected
            ),
        )
        item_pairs = pairs.selectExpr("id_a AS item_a", "id_b AS item_b", "similarity")
        output.result, metrics = run_concurrently(
            lambda: write_sorted(item_pairs, f"{output.path}/pairs"),
            lambda: _compute_metrics(pairs, ground_truth),
        )
        output.report.update(metrics)
    return output


def _compute_metrics(pairs: DataFrame, ground_truth: ParsedLines | None) -> dict:
    if ground_truth is None:
        return {"n_found": pairs.count()}
    scores = precision_recall(
        pairs, ground_truth.rows.select("item_a", "item_b").toDF(*PAIR_COLUMNS)
    ).first()
    return {"n_found": scores.tp + scores.fp, **scores.asDict()}


def _join(
    sets: Sets,
    measure: str,
    threshold: float,
    hashed: bool,
    seed: int,
    blocks: BlockSettings | None,
) -> DataFrame:
    if not (hashed or blocks):
        return similar_sets(sets, SET_MEASURES[measure], threshold)
    if measure == "jaccard":
        return minhash_join(
            sets,
            HashFamily.seeded(BANDS * ROWS_PER_BAND, seed),
            ROWS_PER_BAND,
            threshold,
        )
    return set_block_join(sets, threshold, seed, blocks or BlockSettings())
