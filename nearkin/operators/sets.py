"""Collections of sets in long format, such as the users of each item or the items of each user."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from nearkin import limits
from nearkin.operators.groups import GroupSizes
from nearkin.operators.joins import (
    skew_aware_join,
    join_pair_attributes,
    bloom_prefilter,
    add_column_suffix,
)
from nearkin.operators.pairs import (
    PAIR_COLUMNS,
    canonicalize_pairs,
    map_to_representatives,
    has_many_copies,
    keep_representatives,
    swap_where,
)
from nearkin.workspace import materialize, materialize_all, repartition_for_compute

FINGERPRINT_COLUMNS = ["print_1", "print_2"]
SIZED_PAIR_COLUMNS = [*PAIR_COLUMNS, "size_a", "size_b"]

# Every member sets one bit of its set's bitmap, so an unset bit proves that a member is absent.
BITMAP_WORDS = 4
_WORD_INDEX = f"pmod(shiftright(hash(member), 6), {BITMAP_WORDS})"
_BIT_MASK = "shiftleft(1L, hash(member) & 63)"

# Upper bound on a pair's overlap: each bit that differs between the bitmaps implies at least one unshared member.
_DIFFERING_BITS = " + ".join(
    f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])" for word in range(BITMAP_WORDS)
)
OVERLAP_UPPER_BOUND = (
    f"least(size_a, size_b, (size_a + size_b - ({_DIFFERING_BITS})) div 2)"
)


def fingerprint_aggs(*columns: str) -> list[Column]:
    """Return aggregates for a 128-bit fingerprint of a set of distinct ``columns`` values, without collecting it."""
    return [
        bit_xor(xxhash64(lit(name), *columns)).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]


def bitmap_agg() -> Column:
    """Aggregate a set's members into a bitmap."""
    word_exprs = ", ".join(
        f"bit_or(if({_WORD_INDEX} = {word}, {_BIT_MASK}, 0))"
        for word in range(BITMAP_WORDS)
    )
    return expr(f"array({word_exprs}) AS bitmap")


def _summarise_sets(members: DataFrame) -> DataFrame:
    return materialize(
        members.groupBy("id").agg(
            count("*").alias("size"), bitmap_agg(), *fingerprint_aggs("member")
        )
    )


class Sets:
    """A collection of sets backed by ``members``, a materialized table of distinct (``id``, ``member``) rows.

    Any additional columns are membership attributes and are passed through by ``shared_members``.
    The materialized ``summaries`` table holds each set's ``size``, ``bitmap`` and fingerprint.
    """

    def __init__(self, members: DataFrame, summaries: DataFrame | None = None):
        self.members = members
        self.summaries = _summarise_sets(members) if summaries is None else summaries
        self.sizes = GroupSizes(self.summaries.select("id", "size"), "id")

    @classmethod
    def of(cls, df: DataFrame, id_col: str, member_col: str) -> "Sets":
        """Build a set of distinct ``member_col`` values per ``id_col``, ignoring rows where either is null."""
        members = (
            df.select(id_col, member_col)
            .toDF("id", "member")
            .filter("id IS NOT NULL AND member IS NOT NULL")
        )
        return cls(materialize(members.distinct()))

    @cached_property
    def copies(self) -> DataFrame:
        """Mapping from each ``id`` to the representative (``leader``) and ``n_copies`` of its duplicate group."""
        return map_to_representatives(self.summaries, ["size", *FINGERPRINT_COLUMNS])

    @cached_property
    def has_many_copies(self) -> bool:
        """Whether any set has enough duplicates to justify deduplicating before comparison."""
        return has_many_copies(self.summaries, FINGERPRINT_COLUMNS)

    def copy_counts(self) -> DataFrame:
        """Return ``id``, ``size`` and ``n_copies`` for each representative set."""
        return keep_representatives(self.sizes.table, self.copies)

    def leaders(self) -> "Sets":
        """Deduplicate the sets, keeping one representative per group of identical sets."""
        tables = (
            keep_representatives(table, self.copies).drop("n_copies")
            for table in (self.members, self.summaries)
        )
        return Sets(*materialize_all(*tables))

    def shared_members(
        self, pairs: DataFrame, worthwhile: Column | str = "true"
    ) -> DataFrame:
        """Return one row per distinct unordered pair and shared member, with the smaller set as ``id_a``.

        Only the smaller set is expanded, so its size bounds the cost even if the other set is huge.
        Only members that pass the larger set's bitmap filter are shuffled for the lookup.
        ``worthwhile`` can prefilter pairs on ``size_a``, ``size_b`` and ``OVERLAP_UPPER_BOUND``.
        """
        distinct_pairs = repartition_for_compute(
            canonicalize_pairs(pairs.select(*PAIR_COLUMNS)), *PAIR_COLUMNS
        ).distinct()
        enriched_pairs = join_pair_attributes(
            distinct_pairs, self.summaries.select("id", "size", "bitmap")
        ).filter(worthwhile)
        oriented_pairs = materialize(
            swap_where(enriched_pairs, "size_a > size_b").drop("bitmap_a")
        )
        candidate_members = (
            self._walk(oriented_pairs)
            .filter(f"(bitmap_b[{_WORD_INDEX}] & {_BIT_MASK}) <> 0")
            .drop("bitmap_b")
        )
        return skew_aware_join(
            candidate_members,
            self._members_at(oriented_pairs, "_b"),
            ["id_b", "member"],
        )

    def _members_at(self, pairs: DataFrame, suffix: str) -> DataFrame:
        """Return the members with ``suffix`` applied, Bloom-filtered to the sets on that side of ``pairs``.

        Some other sets may remain as false positives.
        """
        return bloom_prefilter(
            add_column_suffix(self.members, suffix, "member"), pairs, "id" + suffix
        )

    def _walk(self, pairs: DataFrame) -> DataFrame:
        """Expand each pair to one row per member of set ``id_a``.

        Large sets are split into stripes to bound the join fan-out per row. A partition's size in bytes
        then reflects its workload, so adaptive query execution can split skewed partitions.
        """
        n_stripes = ceil(col("size_a") / limits.HUB_DEGREE.of(pairs))
        large_sets = add_column_suffix(self.sizes.table, "_a").filter(n_stripes > 1)
        members = skew_aware_join(
            self._members_at(pairs, "_a"), large_sets, "id_a", "left"
        )
        members = members.withColumn(
            "stripe", coalesce(pmod(xxhash64("member"), n_stripes), lit(0))
        )
        replicated_pairs = pairs.withColumn(
            "stripe", explode(sequence(lit(0), n_stripes - 1))
        )
        return skew_aware_join(
            replicated_pairs, members.drop("size_a"), ["id_a", "stripe"]
        ).drop("stripe")

    def count_shared(
        self, pairs: DataFrame, worthwhile: Column | str = "true"
    ) -> DataFrame:
        """Return ``size_a``, ``size_b`` and ``n_common`` for the ``pairs`` that overlap, with the smaller id first."""
        shared = self.shared_members(pairs, worthwhile)
        return canonicalize_pairs(
            shared.groupBy(*SIZED_PAIR_COLUMNS).agg(count("*").alias("n_common"))
        )

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Return ``size_a``, ``size_b`` and ``n_common`` for each pair, using 0 for unknown sets.

        ``pairs`` must be distinct and have ``id_a < id_b``.
        """
        pair_sizes = join_pair_attributes(
            pairs.select(*PAIR_COLUMNS), self.sizes.table, "left"
        )
        counts = self.count_shared(pairs).select(*PAIR_COLUMNS, "n_common")
        return pair_sizes.join(counts, PAIR_COLUMNS, "left").fillna(
            0, ["size_a", "size_b", "n_common"]
        )

    def chunks(self, chunk_size: int) -> DataFrame:
        """Split each set into sorted arrays of up to ``chunk_size`` members.

        Columns: ``id``, ``chunk_no``, ``members``, ``size``.
        """
        indexed = self.sizes.positions(self.members, ["member"])
        return (
            indexed.groupBy(
                "id", "size", expr(f"position div {chunk_size}").alias("chunk_no")
            )
            .agg(sort_array(collect_list("member")).alias("members"))
            .select("id", "chunk_no", "members", "size")
        )


def audiences(ratings: DataFrame) -> Sets:
    """Return the set of distinct users for each item, regardless of rating."""
    return Sets.of(ratings, "item_id", "user_id")
