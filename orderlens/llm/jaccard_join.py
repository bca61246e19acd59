"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Documents are deduplicated by n-gram set. Each set is identified by its minimum document id.
2. MinHash bands are computed per set, and a shuffle on the band hashes finds LSH buckets with multiple sets.
3. Buckets with the same minimum set id (their *leader*) form a *cell*, so each text is shuffled once per cell
   rather than once per band. Oversized cells are split into blocks, and each pair of blocks is a *tile* that can
   be processed independently.
4. Each tile verifies its candidate pairs against their full n-gram sets. A pair that shares several buckets is
   verified only in the shared cell with the lowest id.

A large cluster of near-duplicates would still need a quadratic number of tiles. To avoid this, members of an
oversized cell are first compared with its most central member, and sufficiently similar ones form a *core*.
Jaccard distance is a metric, so by the triangle inequality all sets within half the threshold distance of the
centre match each other and need no pairwise comparison.

Bucket sizes are not capped, tasks hold at most two blocks, and candidate pairs are never materialized as rows.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.llm import jaccard_tiles, minhash
from orderlens.llm.components import connected_components
from orderlens.llm.minhash import JaccardSettings
from orderlens.llm.staging import Stage, scratch_tables, staged
from orderlens.llm.tables import select_texts_with_id, replace_invalid_utf8
from orderlens.llm.tasks import map_batches
from orderlens.operators.joins import (
    filter_by_ids,
    join_lookup_tables,
    join_salted_lookup,
)
from orderlens.session import create_local_table

# Fixed overhead added to each set's n-gram count, so the block size also limits the number of sets per block.
_NGRAMS_PER_MEMBER = 500


class JaccardJoin(NamedTuple):
    """Matching set ``pairs`` (``left_id < right_id, similarity``) and set ``membership`` (``doc_id, set_id``)."""

    pairs: DataFrame
    membership: DataFrame


class _JoinPlan(NamedTuple):
    """Document digests, distinct n-gram sets, core members, and tile members partitioned and sorted by tile."""

    digests: DataFrame
    sets: DataFrame
    cores: DataFrame
    tiles: DataFrame


def jaccard_join(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> JaccardJoin:
    """Find all matching pairs of distinct n-gram sets. See ``near_duplicate_classes`` for edge cases.

    The pair count is quadratic in cluster size, so prefer that function if the corpus may have large clusters.
    """
    with scratch_tables(documents.sparkSession) as stage:
        plan = _plan_join(documents, settings, None, stage)
        pairs = map_batches(
            plan.tiles,
            partial(jaccard_tiles.list_pairs, settings),
            jaccard_tiles.PAIR_SCHEMA,
        )
        membership = join_lookup_tables(plan.digests, {"digest": plan.sets}).select(
            "doc_id", "set_id"
        )
        return JaccardJoin(staged(pairs), staged(membership))


def near_duplicate_classes(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id, class_id, n_links`` for each row.

    ``class_id`` is the minimum id in the row's connected component, and ``n_links`` is the number of other rows
    it matches directly.

    Text is lowercased and tokenized on ASCII whitespace. A text shorter than one n-gram only matches texts with
    the same words; null and blank texts form one class. Repeated rows count as duplicates. Rows with a null id
    are excluded, and empty input returns an empty result. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _compute_classes(
        documents, settings, core_similarity=(1 + settings.threshold) / 2
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return the rows with the minimum id in each near-duplicate class, unchanged. Rows with a null id are kept."""
    # Link counts are not needed here, so a core can include every set that matches its centre.
    classes = _compute_classes(documents, settings, core_similarity=settings.threshold)
    return filter_by_ids(
        documents,
        "doc_id",
        staged(classes.where("doc_id != class_id").select("doc_id")),
        "left_anti",
    )


def _compute_classes(
    documents: DataFrame, settings: JaccardSettings, core_similarity: float
) -> DataFrame:
    """Compute each document's class and link count, treating each core as a clique."""
    with scratch_tables(documents.sparkSession) as stage:
        digests, sets, cores, tiles = _plan_join(
            documents, settings, core_similarity, stage
        )
        core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("rows"))
        core_links = join_lookup_tables(cores, {"core": core_sizes}).select(
            "set_id", "core", col("rows") - col("copies")
        )
        tile_links = map_batches(
            tiles,
            partial(jaccard_tiles.tally_links, settings),
            jaccard_tiles.LINK_COUNT_SCHEMA,
        )
        link_counts = stage(tile_links.union(core_links))

        classes = connected_components(
            link_counts.select("set_id", "linked_id"), stage
        ).toDF("set_id", "class_id")
        linked_sets = (
            link_counts.groupBy("set_id")
            .agg(F.sum("links").alias("links"))
            .join(classes, "set_id", "left")
        )
        return staged(
            join_lookup_tables(
                digests, {"digest": sets.join(linked_sets, "set_id", "left")}
            ).select(
                "doc_id",
                coalesce("class_id", "set_id").alias("class_id"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )


def _plan_join(
    documents: DataFrame,
    settings: JaccardSettings,
    core_similarity: float | None,
    stage: Stage,
) -> _JoinPlan:
    texts = replace_invalid_utf8(select_texts_with_id(documents))
    sketches = stage(
        map_batches(
            texts,
            partial(minhash.sketch, settings.ngram, settings.banding),
            minhash.SKETCH_SCHEMA,
        )
    )
    sets = stage(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            first("size").alias("size"),
            first("bands").alias("bands"),
        )
    )
    candidates = stage(_find_candidates(sets, stage))
    texts = stage(
        filter_by_ids(
            texts.toDF("set_id", "text"),
            "set_id",
            candidates.select("set_id"),
            "left_semi",
        )
    )
    members = candidates.withColumn("cell", explode(array_distinct("leaders")))
    centre = F.max(struct("centrality", "set_id"))["set_id"].alias("centre")
    cells = members.groupBy("cell").agg(centre, F.sum("weight").alias("weight"))
    oversized_cells = stage(
        cells.where(col("weight") > settings.block_ngrams).drop("weight")
    )

    cores = create_local_table(
        documents.sparkSession, from_arrow_schema(jaccard_tiles.CORE_MEMBER_SCHEMA)
    )
    if core_similarity is not None and not oversized_cells.isEmpty():
        cores = stage(
            _find_cores(
                candidates,
                oversized_cells,
                texts,
                settings.ngram,
                core_similarity,
                stage,
            )
        )
    tiles = _assign_tiles(
        members, oversized_cells, cores, settings.block_ngrams, stage
    ).join(texts, "set_id")
    tiles = tiles.withColumn("tile", explode("tiles")).select(
        *jaccard_tiles.TILE_COLUMNS
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "set_id")
    return _JoinPlan(
        sketches.select("doc_id", "digest"),
        sets.select("digest", "set_id", "copies"),
        cores,
        tiles,
    )


def _find_candidates(sets: DataFrame, stage: Stage) -> DataFrame:
    """Return the sets that share an LSH bucket, with the ``bands`` and ``leaders`` of their shared buckets.

    ``home`` is the cell of a set's largest bucket, and ``centrality`` is the total size of its shared buckets.
    """
    entries = sets.select(
        "set_id", "copies", "size", posexplode("bands").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("set_id").alias("leader"), count("*").alias("members")
    )
    collisions = join_salted_lookup(
        entries, stage(buckets.where("members > 1")), "bucket"
    )
    buckets_by_set = collisions.groupBy("set_id", "copies", "size").agg(
        collect_list(struct("members", "leader", "band")).alias("buckets"),
        F.sum("members").alias("centrality"),
    )
    return buckets_by_set.select(
        "set_id",
        "copies",
        "centrality",
        (col("size") + _NGRAMS_PER_MEMBER).alias("weight"),
        col("buckets.band").alias("bands"),
        col("buckets.leader").alias("leaders"),
        array_max("buckets")["leader"].alias("home"),
    )


def _find_cores(
    candidates: DataFrame,
    oversized_cells: DataFrame,
    texts: DataFrame,
    ngram: int,
    min_similarity: float,
    stage: Stage,
) -> DataFrame:
    """Return sets with at least ``min_similarity`` to their oversized home cell's centre, whose id is ``core``."""
    centres = stage(
        oversized_cells.toDF("home", "core").join(
            texts.toDF("core", "centre_text"), "core"
        )
    )
    pairs = join_lookup_tables(
        candidates.select("set_id", "copies", "home"), {"home": centres}
    ).join(texts, "set_id")
    filter_by_similarity = partial(
        jaccard_tiles.keep_close_to_centre, ngram, min_similarity
    )
    return map_batches(
        pairs, filter_by_similarity, jaccard_tiles.CORE_MEMBER_SCHEMA
    ).distinct()


def _assign_tiles(
    members: DataFrame,
    oversized_cells: DataFrame,
    cores: DataFrame,
    block_ngrams: int,
    stage: Stage,
) -> DataFrame:
    """Add each cell member's ``block`` and ``tiles``. A tile key is the cell id followed by two block indices.

    The core around a cell's centre is assigned to inner blocks, which are paired only with outer blocks.
    """
    members = members.join(cores.drop("copies"), "set_id", "left")
    is_inner = coalesce(col("core") == col("centre"), lit(False))

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, col("weight"))) / block_ngrams),
            count_if(condition),
        )

    cells = join_lookup_tables(members, {"cell": oversized_cells}).groupBy(
        "cell", "centre"
    )
    block_counts = stage(
        cells.agg(
            count_blocks(is_inner).alias("inner"),
            count_blocks(~is_inner).alias("outer"),
        )
    )
    n_inner = col("inner")
    n_outer = col("outer")
    block = col("block")
    set_hash = xxhash64("set_id")
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + n_inner)

    def build_tile_key(other_block: Column) -> Column:
        return array("cell", least(block, other_block), greatest(block, other_block))

    return (
        join_lookup_tables(members, {"cell": block_counts}, "left")
        .fillna({"inner": 0, "outer": 1})
        .where(n_tiles > 0)
        .withColumn(
            "block",
            when(is_inner, n_outer + pmod(set_hash, n_inner)).otherwise(
                pmod(set_hash, n_outer)
            ),
        )
        .withColumn("tiles", transform(sequence(lit(0), n_tiles - 1), build_tile_key))
    )
