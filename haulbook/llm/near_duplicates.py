"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Compute a MinHash signature for each document and deduplicate identical shingle sets.
2. Group candidate sets into neighbourhoods using chosen-path trees (see `chosen_path`).
3. Shuffle texts by neighbourhood and verify candidate pairs on the full sets. A neighbourhood too large for one
   task is split into blocks, with its most central set replicated to each. All sets connected to the centre within
   their block share a component, so a large cluster of near duplicates takes linear work.
4. Compare unmatched sets (`strays`) with the other blocks. If there are many, exact filters (see `prefix_filter`)
   first prune the neighbourhood to the sets that can still gain an edge, and only those texts are shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.chosen_path import (
    SIGNATURE_SIZE,
    ChosenPathForest,
    assign_neighbourhoods,
    compute_minhash_signatures,
    find_neighbourhoods,
)
from haulbook.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    nest_with_key,
    lookup,
    checkpoint,
    checkpoint_and_count,
    text_bytes,
    select_with_key,
)
from haulbook.llm.hashing import hash_ngrams, hash_windows, mix64
from haulbook.llm.linking import find_local_components, find_connected_components
from haulbook.llm.prefix_filter import (
    SET_SUMMARY_SCHEMA,
    find_candidate_edges,
    summarize_sets,
)
from haulbook.llm.ragged import Ragged, lengths_to_bounds, is_run_start
from haulbook.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    select_columns,
    chunk_by_size,
)
from haulbook.llm.words import lower_ascii, split_words
from haulbook.operators.edits import union_all
from haulbook.operators.joins import broadcast_within_limit

# Block size is measured in slots of this many shingles; a larger set takes more than one slot.
_SHINGLES_PER_SLOT = 500
_TEXT_BYTES_PER_CALL = 1 << 21
_INCIDENCE_COLUMNS = 1024
# Up to this many blocks of unmatched sets are compared directly with every block. Each one shuffles the texts twice,
# while prefix filtering costs about as many bytes as shuffling them nine times.
_SMALL_CLUSTER_COUNT = 4
_MEMBER_KEY = ["set_id", "neighbourhood"]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle forms one shingle."""
    words = split_words(lower_ascii(Ragged.from_bytes(texts))).hashes()
    shingles = hash_ngrams(words, shingle_words)
    sets = []
    for row, word_count in enumerate(words.lengths.tolist()):
        hashes = np.sort(
            hash_windows(words[row], word_count)
            if word_count < shingle_words
            else shingles[row]
        )
        sets.append(hashes[is_run_start(hashes)])
    return Ragged(
        np.concatenate(sets), lengths_to_bounds([len(hashes) for hashes in sets])
    )


def compute_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a square matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful.

    Tokens that occur in exactly the same sets share one weighted column, which keeps the incidence matrix narrow.
    """
    order = np.argsort(sets.values)
    set_indices = sets.rows[order]
    is_new_token = is_run_start(sets.values[order])
    is_shared = ~(is_new_token & np.roll(is_new_token, -1))
    set_indices = set_indices[is_shared]
    is_new_token = is_new_token[is_shared]
    intersection_sizes = np.zeros((len(sets), len(sets)))
    if len(set_indices):
        membership_hashes = np.add.reduceat(
            mix64(set_indices), np.flatnonzero(is_new_token)
        )
        _, column_by_token, weights = np.unique(
            membership_hashes, return_inverse=True, return_counts=True
        )
        columns = column_by_token[np.cumsum(is_new_token) - 1]
        for start in range(0, len(weights), _INCIDENCE_COLUMNS):
            chunk_weights = weights[start : start + _INCIDENCE_COLUMNS]
            in_chunk = (columns >= start) & (columns < start + _INCIDENCE_COLUMNS)
            incidence = np.zeros((len(sets), len(chunk_weights)))
            incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
            intersection_sizes += (incidence * chunk_weights) @ incidence.T
    return intersection_sizes.astype(np.int64)


def _sketch_documents(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    sets = build_shingle_sets(batch["text"], shingle_words)
    signatures = Ragged(
        compute_minhash_signatures(sets).ravel(),
        SIGNATURE_SIZE * np.arange(len(sets) + 1),
    )
    digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
    sketch_columns = {
        "n_shingles": sets.lengths,
        "set_digest": digests,
        "signature": signatures.to_binary(),
    }
    return {**select_columns(batch, ["doc_id", *DOC_KEY]), **sketch_columns}


def _verify_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, shingle_words: int, threshold: Fraction
) -> Iterator[Columns]:
    """Per group, yield each set's lowest `doc_id` over verified edges and flag sets not connected to the centre."""
    group_bytes = np.add.reduceat(
        pc.binary_length(batch["text"]).to_numpy(), bounds[:-1], dtype=np.int64
    )
    for start_group, end_group in chunk_by_size(group_bytes, _TEXT_BYTES_PER_CALL):
        chunk = batch.slice(
            bounds[start_group], bounds[end_group] - bounds[start_group]
        )
        all_sets = build_shingle_sets(chunk["text"], shingle_words)
        doc_ids = chunk["doc_id"].to_numpy()
        is_centre = chunk["is_centre"].to_numpy(zero_copy_only=False)
        root_ids = np.empty_like(doc_ids)
        is_unmatched = np.empty(len(chunk), bool)
        for start, end in pairwise(
            bounds[start_group : end_group + 1] - bounds[start_group]
        ):
            sets = all_sets.between(start, end)
            group_rows = slice(start, end)
            intersection_sizes = compute_intersection_sizes(sets)
            union_sizes = sets.lengths[:, None] + sets.lengths - intersection_sizes
            is_match = np.triu(
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator,
                1,
            )
            root_ids[group_rows] = find_local_components(
                doc_ids[group_rows], *np.nonzero(is_match)
            )
            is_unmatched[group_rows] = ~np.isin(
                root_ids[group_rows], root_ids[group_rows][is_centre[group_rows]]
            )
        yield {
            **select_columns(chunk, [*_MEMBER_KEY, "doc_id", "blocks"]),
            "linked_to": root_ids,
            "strays": is_unmatched,
        }


def _assign_blocks(members: DataFrame, texts: DataFrame, block_size: int) -> DataFrame:
    """Join each neighbourhood member to its text, adding its `block` and the neighbourhood's number of `blocks`."""
    members, member_count = checkpoint_and_count(members)
    layout = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum("slots") / block_size).alias("blocks"),
        F.expr("max_by(set_id, struct(tie_count, text_hash)) AS centre"),
    )
    members_with_layout = members.join(lookup(layout), "neighbourhood")
    return checkpoint(
        texts.join(broadcast_within_limit(members_with_layout, member_count), DOC_KEY)
        .dropDuplicates(_MEMBER_KEY)
        .selectExpr(
            *(
                "set_id",
                "doc_rank AS doc_id",
                "text",
                "slots",
                "neighbourhood",
                "blocks",
            ),
            *("pmod(text_hash, blocks) AS block", "set_id = centre AS is_centre"),
        )
    )


def _summarize_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    sets = build_shingle_sets(batch["text"], shingle_words)
    return {
        **select_columns(batch, ["set_id", "clan"]),
        **summarize_sets(sets, batch["neighbourhood"].to_numpy()),
    }


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs in neighbourhoods of `sets` (`set_id`, `DOC_KEY`, `slots`), joining `texts` by key."""

    sets: DataFrame
    texts: DataFrame
    shingle_words: int
    threshold: Fraction
    block_size: int

    def links(
        self, neighbourhoods: DataFrame, may_narrow: bool = True
    ) -> Iterator[DataFrame]:
        """Yield edges (`doc_id`, `linked_to`) with the same connectivity as the true matches in each neighbourhood."""
        members = _assign_blocks(
            neighbourhoods.join(self.sets, "set_id"), self.texts, self.block_size
        )
        assigned_blocks = F.expr(
            "explode(IF(is_centre, sequence(0, blocks - 1), array(block)))"
        )
        is_unmatched = "strays AND blocks > 1"
        block_edges, unmatched_count = checkpoint_and_count(
            self._compared(members.withColumn("block", assigned_blocks)), is_unmatched
        )
        yield block_edges
        if not unmatched_count:
            return

        unmatched = checkpoint(
            members.join(
                lookup(block_edges.where(is_unmatched).select(_MEMBER_KEY)), _MEMBER_KEY
            )
        )
        layout = unmatched.groupBy("neighbourhood").agg(
            F.ceil(F.sum("slots") / self.block_size).alias("parties")
        )
        is_large = f"{may_narrow} AND parties > {_SMALL_CLUSTER_COUNT}"
        layout, large_count = checkpoint_and_count(layout, is_large)
        layout = broadcast_within_limit(layout, unmatched_count)
        small_groups = layout.where(f"NOT ({is_large})")
        yield self._visits(
            unmatched.join(small_groups, "neighbourhood"),
            members.join(small_groups, "neighbourhood"),
        )
        if large_count:
            yield from self._links_in_crowds(
                members.join(layout.where(is_large), "neighbourhood", "left_semi"),
                block_edges,
            )

    def _compared(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        verify = partial(
            _verify_candidates,
            shingle_words=self.shingle_words,
            threshold=self.threshold,
        )
        schema = "set_id bigint, neighbourhood bigint, doc_id bigint, blocks bigint, linked_to bigint, strays boolean"
        return map_groups(
            members, ["neighbourhood", "block", *extra_keys], verify, schema
        )

    def _visits(self, strays: DataFrame, members: DataFrame) -> DataFrame:
        replicated_unmatched = strays.withColumns(
            {
                "party": F.expr("pmod(xxhash64(set_id), parties)"),
                "block": F.expr("explode(sequence(0, blocks - 1))"),
            }
        )
        replicated_members = members.withColumn(
            "party", F.expr("explode(sequence(0, parties - 1))")
        )
        return self._compared(
            replicated_members.unionByName(replicated_unmatched), "party"
        )

    def _links_in_crowds(
        self, members: DataFrame, known_edges: DataFrame
    ) -> Iterator[DataFrame]:
        """Rehash into new blocks to connect the remaining large clusters, then prefix-filter cross-component pairs."""
        rehashed_edges = checkpoint(
            self._compared(
                members.withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
            )
        )
        yield rehashed_edges
        components = find_connected_components(
            known_edges.union(rehashed_edges).where("blocks > 1"), "doc_id"
        )
        members = members.join(components, "doc_id", "left").withColumn(
            "clan", F.coalesce("component_id", "doc_id")
        )
        summarize = partial(_summarize_shingle_sets, shingle_words=self.shingle_words)
        summaries = map_texts(
            members, summarize, f"set_id bigint, clan bigint, {SET_SUMMARY_SCHEMA}"
        )
        neighbourhoods, candidate_count = checkpoint_and_count(
            assign_neighbourhoods(find_candidate_edges(summaries, self.threshold))
        )
        if candidate_count:
            yield from self.links(neighbourhoods, may_narrow=False)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, forest: ChosenPathForest, block_size: int
) -> DataFrame:
    texts = select_with_key(docs, F.col("doc_id").cast("bigint"), text_bytes())
    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, n_shingles bigint, set_digest binary, signature binary"
    sketches = checkpoint(
        map_texts(
            texts, partial(_sketch_documents, shingle_words=shingle_words), schema
        )
    )
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = checkpoint(
        valid_sketches.groupBy("set_digest", "signature", "n_shingles")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
        .selectExpr(
            "set_digest",
            "signature",
            "n_shingles",
            "first.*",
            "monotonically_increasing_id() AS set_id",
        )
    )
    slots = F.greatest(F.col("n_shingles") / _SHINGLES_PER_SLOT, F.lit(1)).alias(
        "slots"
    )
    threshold = Fraction(forest.threshold).limit_denominator(10**6)
    verifier = _CandidateVerifier(
        sets.select("set_id", *DOC_KEY, slots),
        texts,
        shingle_words,
        threshold,
        block_size,
    )
    neighbourhoods = find_neighbourhoods(sets.select("set_id", "signature"), forest)
    near_matches = union_all(verifier.links(neighbourhoods)).select(
        "doc_id", "linked_to"
    )
    exact_matches = valid_sketches.join(
        sets.selectExpr("set_digest", "doc_rank AS linked_to"), "set_digest"
    )
    components = find_connected_components(
        near_matches.union(exact_matches.select("doc_id", "linked_to")), "doc_id"
    )
    return (
        sketches.join(
            components.withColumnRenamed("doc_id", "doc_rank"), "doc_rank", "left"
        )
        .withColumn(
            "component_id",
            F.expr("IF(doc_id IS NULL, NULL, coalesce(component_id, doc_id))"),
        )
        .selectExpr(
            *DOC_KEY,
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
        )
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8),
    block_size: int = 500,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `forest.threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words has one
    shingle. There are no false positives; `forest` controls recall. A task compares at most two blocks of about
    `block_size` typical documents at a time. The block size does not affect the result.

    Returns one row per row of `docs` (`doc_id`, `text`): `doc_id`, `n_shingles`, `component_id` (the lowest id
    in the connected component) and `kept` (whether `doc_id` equals `component_id`).

    Texts that are null or have no words never match. Rows with a null id never match either, and are kept with a
    null component. Rows with the same id are treated as one document, which can match on any of its texts. Texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, shingle_words, forest, block_size).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8),
    block_size: int = 500,
) -> DataFrame:
    """Return the rows of `docs` that `cluster_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    duplicate_keys = lookup(
        _cluster_documents(docs, shingle_words, forest, block_size)
        .groupBy(*DOC_KEY, "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    keyed_docs = nest_with_key(docs)
    repeated_kept_keys = duplicate_keys.where("kept")
    deduplicated = keyed_docs.join(duplicate_keys, DOC_KEY, "left_anti")
    if not repeated_kept_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(repeated_kept_keys, DOC_KEY, "left_semi").dropDuplicates(
                DOC_KEY
            )
        )
    return deduplicated.select("document.*")
