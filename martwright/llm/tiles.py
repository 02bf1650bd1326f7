"""Find near-duplicate links within LSH forest nodes, using size-bounded tiles and without materializing pairs.

A regular node is one tile. An oversized (crowded) node is split into blocks, and each pair of blocks is a tile. Its
texts are first compared with their block's consensus. Texts close enough to the same consensus are provably all
linked, so such a *core* needs no pairwise comparisons: a large cluster of near-duplicates takes linear time, and
only its *fringe*, the texts outside the core, is compared with the rest.

Each tile is prefiltered using sketches, and only candidate texts are fetched for exact comparison.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.llm.lsh_forest import LshForest
from martwright.llm.tasks import slices
from martwright.operators.joins import skew_aware_lookup
from martwright.operators.skew import HotKeys, find_crowd
from martwright.workspace import materialize_narrow

# Target number of shingles and approximate maximum number of texts per block.
BLOCK_SHINGLES = 400_000
BLOCK_TEXTS = 1_000

# Adds the ``text`` column to rows with a ``digest`` and a ``doc_id``.
Fetch = Callable[[DataFrame], DataFrame]


def find_links(
    matched: DataFrame, texts: DataFrame, fetch_texts: Fetch, forest: LshForest
) -> DataFrame:
    """Return rows of a text's ``digest``, a partial count of its ``links`` to other documents, and a connected ``root``.

    ``matched`` (digest, size, tree, node) maps the distinct ``texts`` (digest, doc_id, copies, size, sketch) to nodes.
    Each pair is evaluated once, in its core or else in the first tree that matches it, so link counts can be summed.
    """
    matched = matched.withColumn(
        "load", F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    )
    hot_nodes = find_crowd(matched, ["node"])
    loads = (
        matched.groupBy("node")
        .agg(F.sum("load").alias("node_load"))
        .where(F.col("node_load") > BLOCK_SHINGLES)
    )
    crowded = materialize_narrow(
        skew_aware_lookup(matched, loads, ["node"], crowd=hot_nodes)
    )
    cores = materialize_narrow(_find_cores(crowded, texts, fetch_texts, forest))

    members = _explode_tile_members(
        _assign_placements(matched, crowded, cores, hot_nodes).join(texts, "digest"),
        forest.trees,
    )
    candidates = materialize_narrow(
        _map_tiles(
            members, forest.screen, "sketch", members.drop("size", "sketch").schema
        )
    )
    verified = _map_tiles(
        fetch_texts(candidates),
        forest.verify,
        "text",
        "digest binary, root binary, links long",
    )

    totals = cores.groupBy("core").agg(
        F.min("digest").alias("root"), F.sum("copies").alias("documents")
    )
    core_links = skew_aware_lookup(cores, totals, ["core"]).selectExpr(
        "digest", "root", "documents - copies as links"
    )
    return verified.union(core_links.where("links > 0"))


def _find_cores(
    crowded: DataFrame, texts: DataFrame, fetch_texts: Fetch, forest: LshForest
) -> DataFrame:
    """Find cores, hashing each text to one block of its largest node. Blocks of one cluster yield the same consensus."""
    primary_nodes = crowded.groupBy("digest").agg(
        F.max(F.struct("node_load", "node")).alias("home")
    )
    block = F.pmod(
        F.xxhash64("digest"), F.ceil(F.col("home.node_load") / BLOCK_SHINGLES)
    )
    members = primary_nodes.join(texts, "digest").select(
        F.xxhash64("home.node", block).alias("tile"),
        F.lit(0).alias("side"),
        "digest",
        "doc_id",
        "copies",
    )
    with_texts = fetch_texts(materialize_narrow(members))
    return _map_tiles(
        with_texts, forest.find_cores, "text", "digest binary, copies long, core long"
    )


def _assign_placements(
    matched: DataFrame, crowded: DataFrame, cores: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Return each text's ``core``, if any, and its ``places``: its node in each tree and that node's block layout."""
    cores = cores.select("digest", "core")
    loads_by_core = (
        crowded.join(cores, "digest", "left")
        .groupBy("node", "core")
        .agg(F.sum("load").alias("load"))
    )
    main_core = F.max(F.when(F.isnotnull("core"), F.struct("load", "core")))
    core_load = F.zeroifnull(main_core["load"])
    layouts = loads_by_core.groupBy("node").agg(
        main_core["core"].alias("main_core"),
        F.ceil(core_load / BLOCK_SHINGLES).alias("core_blocks"),
        F.ceil((F.sum("load") - core_load) / BLOCK_SHINGLES).alias("fringe_blocks"),
    )
    with_layouts = skew_aware_lookup(
        matched, layouts, ["node"], "left", hot_nodes
    ).fillna({"core_blocks": 0, "fringe_blocks": 1})
    placement = F.struct("tree", "node", "main_core", "core_blocks", "fringe_blocks")
    return (
        with_layouts.groupBy("digest")
        .agg(F.collect_list(placement).alias("places"))
        .join(cores, "digest", "left")
    )


def _explode_tile_members(placements: DataFrame, trees: int) -> DataFrame:
    """Return one row per text and tile. A node's fringe blocks are numbered first, and no tile pairs two core blocks."""
    node_by_tree = F.map_from_arrays("places.tree", "places.node")
    nodes = F.array(
        *map(
            F.zeroifnull,
            [
                "core",
                *(F.try_element_at(node_by_tree, F.lit(tree)) for tree in range(trees)),
            ],
        )
    )
    passthrough_cols = ["digest", "doc_id", "copies", "size", "sketch"]

    in_core = F.col("core") == F.col("main_core")
    fringe_blocks = F.col("fringe_blocks")
    row_hash = F.xxhash64("digest")
    block = F.when(in_core, fringe_blocks + F.pmod(row_hash, "core_blocks")).otherwise(
        F.pmod(row_hash, fringe_blocks)
    )
    num_tiles = F.when(in_core, fringe_blocks).otherwise(
        fringe_blocks + F.col("core_blocks")
    )
    other_block = F.col("other")
    return (
        placements.select(*passthrough_cols, "core", nodes.alias("nodes"), "places")
        .select(*passthrough_cols, "core", "nodes", F.inline("places"))
        .withColumn(
            "other",
            F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))),
        )
        .select(
            F.xxhash64(
                "node", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.when(block == other_block, 0)
            .when(block < other_block, 1)
            .otherwise(2)
            .alias("side"),
            "tree",
            "nodes",
            *passthrough_cols,
        )
    )


def _map_tiles(
    members: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    payload_col: str,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of whole tiles. Most tiles have two rows, too few to justify a Python call each."""
    sorted_members = members.repartition("tile").sortWithinPartitions(
        "tile", "side", "digest"
    )
    return sorted_members.mapInArrow(
        lambda batches: map(func, _rebatch_by_tile(batches, payload_col)), schema
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, sizing batches by the bytes in ``payload_col``."""
    pending: list[pa.RecordBatch] = []
    for rows in (
        batch[span] for batch in batches for span in slices(batch[payload_col])
    ):
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or (pending and pending[0]["tile"][0].as_py() != tiles[0]):
            yield pa.concat_batches([*pending, rows[:last_tile_start]])
            pending = []
        pending.append(rows[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)
