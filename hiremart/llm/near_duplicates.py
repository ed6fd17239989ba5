"""Cluster near-duplicate documents with an exact grouped prefix join (Bouros et al., 2012).

Documents with the same shingle count and prefix get the same result from every filter, so they are collapsed
into one group. Pairs of groups are filtered first, then expanded to their members and verified.

A cluster of near-duplicates has far more edges than are needed to connect it, so the join runs in two passes.
The first compares each group with the most central group for each of its tokens. The second compares all
remaining candidate pairs whose two sides are still in different components. No edge that could merge two
components is skipped, and pairs within a component are never enumerated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import iter_text_chunks
from hiremart.llm.components import connected_components
from hiremart.llm.corpus import packed, select_texts, deduplicate_by_id
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import (
    broadcast_if_small,
    salted_join,
    broadcast_or_salted_join,
    assign_tiles,
)
from hiremart.llm.token_sets import (
    RARITY_BITS,
    JaccardThreshold,
    to_list_array,
    compute_token_rarity,
    hash_sets,
    build_ordered_sets,
)
from hiremart.llm.words import Tokens, WordSpans, hash_ngrams

GROUPS_PER_TILE = 256


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    Each document is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased. A shorter
    text is a single shingle. Two documents are connected when their Jaccard similarity is at least `percent`.
    Text that is null or has no words matches nothing. Rows with a null id are dropped, and the rest are
    deduplicated by id. `rarity_bits` sizes the table used to order shingles and affects only performance.

    Text is processed in full, regardless of length. Other columns are ignored, regardless of name. Empty input
    returns no rows.
    """
    return _compute_classes(
        select_texts(deduplicate_by_id(docs)),
        shingle_words,
        JaccardThreshold(percent),
        rarity_bits,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `near_duplicate_classes` component, with all its columns."""
    docs = deduplicate_by_id(docs)
    components = _compute_classes(
        select_texts(docs), shingle_words, JaccardThreshold(percent), RARITY_BITS
    )
    duplicate_ids = broadcast_if_small(
        components.where("doc_id != component_id").select("doc_id")
    )
    return (
        packed(docs, "doc_id")
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _compute_classes(
    corpus: DataFrame, shingle_words: int, rule: JaccardThreshold, rarity_bits: int
) -> DataFrame:
    def hash_shingles(text: pa.Array) -> Tokens:
        return hash_ngrams(
            WordSpans(text, lower=True).tokens(), shingle_words, keep_short=True
        )

    rarity = compute_token_rarity(corpus, hash_shingles, rarity_bits)
    with ScratchDir(corpus.sparkSession) as scratch:
        join = _GroupedJoin(
            corpus,
            lambda text: build_ordered_sets(hash_shingles(text), rarity.value),
            rule,
            scratch,
        )
        members = join.members.withColumn("component", F.col("member"))
        members = join.merged(members, join.central_pairs())
        members = join.merged(members, join.remaining_pairs(members))
        doc_digests = join.signatures.select("doc_id", "size", "digest")
        components = broadcast_or_salted_join(
            doc_digests, members.select("digest", "component"), ["digest"], "left"
        )
        return stored(
            components.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, doc_id) AS component_id",
            ),
            "near-duplicates",
        )


class _GroupedJoin:
    """Intermediate tables for one grouped prefix join.

    A `member` is the smallest document id with a given shingle set. A `group` is identified by its smallest member.
    """

    def __init__(
        self,
        corpus: DataFrame,
        build_sets: Callable[[pa.Array], Tokens],
        rule: JaccardThreshold,
        scratch: ScratchDir,
    ) -> None:
        self.corpus = corpus
        self.sets_of = build_sets
        self.rule = rule
        self.scratch = scratch
        self.signatures = scratch.store(_compute_signatures(corpus, build_sets, rule))

        group_keys = ["size", "prefix_digest"]
        distinct_sets = (
            self.signatures.where("size > 0")
            .groupBy("digest", *group_keys)
            .agg(F.min("doc_id").alias("member"))
        )
        distinct_sets = scratch.store(distinct_sets)
        groups = scratch.store(
            distinct_sets.groupBy(*group_keys).agg(
                F.min("member").alias("group"), F.count("*").alias("count")
            )
        )
        members = broadcast_or_salted_join(
            distinct_sets, groups.drop("count"), group_keys, counts=groups
        )
        self.members = scratch.store(members.select("member", "group", "digest"))

        prefixes = self.signatures.selectExpr("doc_id AS group", "size", "prefix")
        prefixes = prefixes.join(
            broadcast_if_small(groups.select("group", "count")), "group"
        )
        postings = rule.postings(prefixes, "group", "count")
        self.tokens = scratch.store(
            postings.groupBy("token")
            .agg(F.sum("count").alias("count"))
            .where("count > 1")
        )
        self.postings = scratch.store(
            self._by_token(postings.drop("count"), self.tokens.select("token"))
        )

    def central_pairs(self) -> DataFrame:
        """Pair each member with its group's first member, and each group with the central group of each of its tokens.

        A token's central group is the one with the fewest rarer tokens ahead of that token in its prefix.
        """
        central_groups = self.postings.groupBy("token").agg(
            F.min(F.struct("position", "group", "size", "reach")).alias("b")
        )
        left_postings = self.postings.select(
            "token", F.struct("group", "size", "reach").alias("a")
        )
        candidates = self._by_token(left_postings, self.scratch.store(central_groups))
        inter_group_pairs = self._filtered(
            candidates.where("a.group != b.group"), "group"
        )
        intra_group_pairs = self.members.where("member != group").select(
            "member", "group"
        )
        return inter_group_pairs.selectExpr("a.group AS a", "b.group AS b").union(
            intra_group_pairs
        )

    def remaining_pairs(self, members: DataFrame) -> DataFrame:
        """Return all pairs of members that are in different components and pass the filters."""
        subgroup_keys = ["group", "component"]
        subgroups = self.scratch.store(members.select(*subgroup_keys).distinct())
        postings = self.scratch.store(salted_join(subgroups, self.postings, ["group"]))
        token_components = postings.groupBy("token").agg(
            F.min(F.struct("position", *subgroup_keys))["component"].alias("central"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        postings = self.scratch.store(
            self._by_token(postings, token_components.where("mixed").drop("mixed"))
        )

        posting_struct = F.struct(*subgroup_keys, "size", "reach")
        non_central_postings = postings.where("component != central").select(
            "token", "central", posting_struct.alias("a")
        )
        all_postings = postings.select("token", posting_struct.alias("b"))
        left, right = assign_tiles(
            non_central_postings, all_postings, "token", GROUPS_PER_TILE, self.scratch
        )
        candidates = left.join(right, ["token", "tile"]).where(
            "b.component = central OR b.component < a.component"
        )
        pairs = self._filtered(candidates, *subgroup_keys)
        for side in ("a", "b"):
            expanded = broadcast_or_salted_join(
                members.select(F.struct(*subgroup_keys).alias(side), "member"),
                self.scratch.store(pairs),
                [side],
            )
            pairs = expanded.drop(side).withColumnRenamed("member", side)
        return pairs

    def merged(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the candidate pairs and return `members` with the components of each similar pair merged."""
        pairs = self.scratch.store(pairs)
        if pairs.isEmpty():
            return members
        candidate_ids = broadcast_if_small(
            pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        )
        sets = self.scratch.store(
            _compute_shingle_sets(
                self.corpus.join(candidate_ids, "doc_id", "left_semi"), self.sets_of
            )
        )
        edges = self.scratch.store(self.rule.verified(pairs, sets, self.scratch))
        if edges.isEmpty():
            return members
        components = connected_components(
            edges.union(members.select("member", "component")), self.scratch
        )
        components = broadcast_if_small(components.withColumnRenamed("node", "member"))
        joined = members.drop("component").join(components, "member", "left")
        return self.scratch.store(
            joined.withColumn("component", F.coalesce("component", "member"))
        )

    def _by_token(self, postings: DataFrame, table: DataFrame) -> DataFrame:
        return salted_join(postings, table, ["token"], counts=self.tokens)

    def _filtered(self, candidates: DataFrame, *key_fields: str) -> DataFrame:
        """Apply the length, position and count filters to pairs of postings `a` and `b` that share a token."""
        min_size = F.least("a.size", "b.size")
        can_meet_threshold = self.rule.met_by(
            F.least(min_size, "a.reach", "b.reach"), F.col("a.size") + F.col("b.size")
        )
        side_keys = [
            F.struct(*(F.col(side)[field].alias(field) for field in key_fields)).alias(
                side
            )
            for side in ("a", "b")
        ]
        # Which side is `a` can vary by token, so normalize the order to count all of a pair's shared tokens together.
        canonical_pair = F.greatest(*side_keys).alias("a"), F.least(*side_keys).alias(
            "b"
        )
        token_matches = candidates.where(can_meet_threshold).select(
            *canonical_pair, self.rule.witnesses(min_size).alias("needed")
        )
        return (
            token_matches.groupBy("a", "b", "needed")
            .count()
            .where("count >= needed")
            .select("a", "b")
        )


def _compute_signatures(
    corpus: DataFrame, build_sets: Callable[[pa.Array], Tokens], rule: JaccardThreshold
) -> DataFrame:
    def compute_signature_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = build_sets(chunk["text"])
            prefixes = rule.prefixes(sets)
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    sets.counts,
                    hash_sets(sets),
                    hash_sets(prefixes),
                    to_list_array(prefixes),
                ],
                ["doc_id", "size", "digest", "prefix_digest", "prefix"],
            )

    return corpus.mapInArrow(
        compute_signature_batches,
        "doc_id long, size long, digest binary, prefix_digest binary, prefix array<long>",
    )


def _compute_shingle_sets(
    corpus: DataFrame, build_sets: Callable[[pa.Array], Tokens]
) -> DataFrame:
    def list_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "id": chunk["doc_id"],
                    "tokens": to_list_array(build_sets(chunk["text"])),
                }
            )

    return corpus.mapInArrow(list_shingles, "id long, tokens array<long>")
